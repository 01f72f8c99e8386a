"""Find benchmark passages in a corpus using a positional inverted index.

The index is partitioned by document, as in search engines: a *segment* covers a few megabytes of
consecutive documents and stores a posting list of positions for each term. Posting lists are
bounded by the segment size, even for frequent terms, and a search shuffles only its matches.
The index is built once and can be searched for any number of benchmarks.

A phrase query starts from its rarest term: that term's positions, minus its offset in the phrase,
are the candidate starts. These are intersected with the other terms' posting lists, rarest first.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from lokerlens.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    run_start_mask,
    owners,
    concat_ranges,
    slice_batches,
    split_by_weight,
)
from lokerlens.llm.documents import (
    KEY_TYPE,
    document_key,
    normalized_text,
    join_results,
)
from lokerlens.llm.memory import limit_batch_bytes
from lokerlens.llm.words import ALPHANUMERIC, split_words
from lokerlens.llm.workspace import Workspace, write_table
from lokerlens.operators.joins import look_up

WINDOW_WORDS = 10
SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 2 << 20

_SEGMENT_SCHEMA = (
    f"keys array<{KEY_TYPE}>, doc_lengths array<bigint>, "
    "terms array<string>, frequencies array<int>, positions binary"
)
_MATCH_SCHEMA = f"key {KEY_TYPE}, item_id string, first_word bigint, end_word bigint"
_POSITION_TYPE = np.dtype("<u4")
_POSITION_BITS = 32
_CANDIDATE_BATCH_SIZE = 1 << 20
_NO_TERM = -1


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build the inverted index of ``docs`` and write it to ``path``, one segment per row.

    ``positions`` holds the concatenated posting lists, with their lengths in ``frequencies``.
    A position is a word offset within the segment, and ``doc_lengths`` maps it to a document.
    """
    return write_table(_build_segments(docs, segment_bytes), path)


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return (key, item_id, first_word, end_word) for document spans matching a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Each sliding window of ``window_words`` words in an
    item is a phrase; a shorter item is a single phrase, and an item without words never matches.
    With ``slop`` 0, a phrase must match exactly. Otherwise its words must appear in order with at
    most ``slop`` intervening words in total, and the minimal such spans are used. Word offsets are
    zero-based and ``end_word`` is exclusive. Spans may overlap. Item ids are returned as strings.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one index scan per block.
    Only one block is held at a time: its matches are materialized and its broadcast is destroyed
    before the next is collected. The last block is searched lazily, when the result is read.
    """
    items = benchmark.select(
        col("item_id").cast("string"), normalized_text()
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    item_block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    spark = index.sparkSession
    workspace = Workspace(spark, "passages")
    block_matches = []
    for block_id in range(n_blocks):
        broadcast_items = spark.sparkContext.broadcast(
            items.filter(item_block == block_id).toArrow().to_pydict()
        )
        matches = _search_index(index, broadcast_items, window_words, slop)
        if block_id < n_blocks - 1:
            try:
                matches = workspace.store(matches)
            finally:
                broadcast_items.destroy()
        block_matches.append(matches)
    return reduce(DataFrame.unionByName, block_matches)


def compute_contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, n_hit, items) for every indexed row.

    ``n_hit`` counts the words covered by any passage, and ``items`` lists the matched item ids in
    sorted order. An item with a null id contributes to ``n_hit`` but is omitted from ``items``.
    """
    span_window = Window.partitionBy("key").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(col("end_word") - greatest("first_word", prev_max_end), lit(0))
    hits = (
        passages.distinct()
        .withColumn("new_words", new_words)
        .groupBy("key")
        .agg(F.sum("new_words").alias("n_hit"), collect_set("item_id").alias("items"))
    )
    doc_lengths = index.select(inline(arrays_zip("keys", "doc_lengths"))).toDF(
        "key", "n_words"
    )
    return look_up(doc_lengths, hits, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        sort_array(coalesce("items", array())).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows of ``docs`` that match any benchmark phrase, preserving all columns."""
    workspace = Workspace(docs.sparkSession, "decontamination")
    index = workspace.store(_build_segments(docs, SEGMENT_BYTES))
    passages = find_passages(index, benchmark, window_words, slop)
    contaminated_keys = workspace.store(passages.select("key").distinct())
    workspace.discard(index)
    return join_results(docs, contaminated_keys, "left_anti").select("row.*")


def _build_segments(docs: DataFrame, segment_bytes: int) -> DataFrame:
    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, segment_bytes):
            words = split_words(batch["text"], ALPHANUMERIC)
            terms, term_ids = words.numbered()
            postings = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
            yield pa.record_batch(
                {
                    "keys": to_list_array(batch["key"]),
                    "doc_lengths": to_list_array(np.diff(words.bounds)),
                    "terms": to_list_array(terms),
                    "frequencies": to_list_array(
                        np.bincount(term_ids).astype(np.int32)
                    ),
                    "positions": [postings.astype(_POSITION_TYPE).tobytes()],
                }
            )

    limit_batch_bytes(docs.sparkSession)
    return docs.select(document_key(), normalized_text()).mapInArrow(
        index_batches, _SEGMENT_SCHEMA
    )


def _search_index(
    index: DataFrame, broadcast_items: Broadcast, window_words: int, slop: int
) -> DataFrame:
    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, texts = (
            pa.array(broadcast_items.value[name], pa.string())
            for name in ("item_id", "text")
        )
        vocabulary, phrases, phrase_to_item = _encode_phrases(texts, window_words)
        for batch in batches:
            for row in batch.to_struct_array():
                segment = _Segment(row)
                for phrase_idx, starts, ends in segment.matches(
                    vocabulary, phrases, slop
                ):
                    item_idx, starts, ends = _merge_overlaps(
                        phrase_to_item[phrase_idx], starts, ends
                    )
                    doc_idx = segment.document_at(starts)
                    yield pa.record_batch(
                        {
                            "key": row["keys"].values.take(doc_idx),
                            "item_id": item_ids.take(item_idx),
                            "first_word": starts - segment.doc_bounds[doc_idx],
                            "end_word": ends - segment.doc_bounds[doc_idx],
                        }
                    )

    return index.select(
        "keys", "doc_lengths", "terms", "frequencies", "positions"
    ).mapInArrow(search_segments, _MATCH_SCHEMA)


def _encode_phrases(
    texts: pa.Array, window_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, a padded row of term ids per phrase, and each phrase's item index."""
    words = split_words(texts, ALPHANUMERIC)
    vocabulary, term_ids = words.numbered()
    lengths = np.diff(words.bounds)
    n_phrases = np.maximum(lengths - window_words + 1, lengths > 0)
    phrase_to_item = owners(n_phrases)
    positions = concat_ranges(words.bounds[:-1], n_phrases)[:, None] + np.arange(
        window_words
    )
    in_bounds = positions < words.bounds[phrase_to_item + 1, None]
    return (
        vocabulary,
        np.where(in_bounds, term_ids[positions * in_bounds], _NO_TERM),
        phrase_to_item,
    )


def _merge_overlaps(
    item_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Merge the overlapping match intervals of each item."""
    order = np.lexsort((starts, item_idx))
    item_idx, starts = item_idx[order], starts[order]
    item_offset = item_idx << _POSITION_BITS
    running_max_end = np.maximum.accumulate(item_offset + ends[order]) - item_offset
    is_run_start = run_start_mask(item_idx)
    is_run_start[1:] |= starts[1:] >= running_max_end[:-1]
    return (
        item_idx[is_run_start],
        starts[is_run_start],
        running_max_end[np.roll(is_run_start, -1)],
    )


class _Segment:
    """One index row, with its (term, position) postings packed into sorted integers."""

    def __init__(self, row: pa.StructScalar):
        self.doc_bounds = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
        self._terms = row["terms"].values
        self._frequencies = row["frequencies"].values.to_numpy()
        self._list_bounds = lengths_to_offsets(self._frequencies)
        positions = np.frombuffer(row["positions"].as_buffer(), _POSITION_TYPE)
        postings = owners(self._frequencies) << _POSITION_BITS | positions
        self._postings = np.append(postings, (len(self._terms) + 1) << _POSITION_BITS)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, "right") - 1

    def matches(
        self, vocabulary: pa.Array, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple]:
        """Yield batches of (phrase index, start position, exclusive end position)."""
        local_term_ids = (
            pc.index_in(vocabulary, self._terms).fill_null(_NO_TERM).to_numpy()
        )
        is_padding = phrases == _NO_TERM
        terms = np.where(is_padding, _NO_TERM, local_term_ids[phrases])
        candidate_phrases = np.flatnonzero(
            ((terms != _NO_TERM) | is_padding).all(axis=1)
        )
        terms = terms[candidate_phrases].astype(np.int64)
        frequencies = np.append(self._frequencies, len(self._postings))[terms]
        rarest_first = np.argsort(frequencies, axis=1, kind="stable")
        for low, high in split_by_weight(
            frequencies.min(axis=1), _CANDIDATE_BATCH_SIZE // (slop + 1)
        ):
            phrase_idx, first = self._intersect(
                terms[low:high], rarest_first[low:high], slop
            )
            if slop:
                phrase_idx, first, last = self._tighten(
                    terms[low:high], phrase_idx, first, slop
                )
            else:
                last = first + (terms[low:high] != _NO_TERM).sum(axis=1)[phrase_idx] - 1
            in_same_doc = self.document_at(first) == self.document_at(last)
            yield candidate_phrases[low + phrase_idx[in_same_doc]], first[
                in_same_doc
            ], last[in_same_doc] + 1

    def _intersect(
        self, terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple:
        """Return (phrase index, start) where each term is within ``slop`` of its expected offset."""
        rarest = terms[np.arange(len(terms)), rarest_first[:, 0]]
        phrase_idx = owners(self._frequencies[rarest])
        postings = self._postings[
            concat_ranges(self._list_bounds[rarest], self._frequencies[rarest])
        ]
        starts = postings.astype(_POSITION_TYPE) - rarest_first[phrase_idx, 0]
        for offsets in rarest_first.T[1:]:
            term = terms[phrase_idx, offsets[phrase_idx]]
            expected_pos = starts + offsets[phrase_idx]
            is_match = (term == _NO_TERM) | (
                self._next(term, expected_pos - slop) <= expected_pos + slop
            )
            phrase_idx = phrase_idx[is_match]
            starts = starts[is_match]
        return phrase_idx, starts

    def _tighten(
        self, terms: np.ndarray, phrase_idx: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple:
        """Find the minimal spans near ``starts`` that contain the terms in order within ``slop``."""
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        last = (starts[:, None] - np.arange(slop + 1)).ravel() - 1
        for column in terms.T:
            last = np.where(
                column[phrase_idx] == _NO_TERM,
                last,
                self._next(column[phrase_idx], last + 1),
            )
            found = last < self.doc_bounds[-1]
            phrase_idx, last = phrase_idx[found], last[found]
        first = last + 1
        for column in terms.T[::-1]:
            term = column[phrase_idx]
            first = np.where(term == _NO_TERM, first, self._previous(term, first))
        within_slop = last - first < (terms != _NO_TERM).sum(axis=1)[phrase_idx] + slop
        return phrase_idx[within_slop], first[within_slop], last[within_slop]

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after ``position``.

        If there is none, the result lies past the end of the segment.
        """
        base = term << _POSITION_BITS
        return self._postings[np.searchsorted(self._postings, base + position)] - base

    def _previous(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before ``position``, assuming one exists."""
        base = term << _POSITION_BITS
        return (
            self._postings[np.searchsorted(self._postings, base + position) - 1] - base
        )
