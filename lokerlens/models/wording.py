"""Separate informative words from boilerplate using only co-occurrence statistics.

Each text is split into entries, and an entry's *keyword* is its rarest word. A word such as
'kubernetes' co-occurs with the same few keywords in other entries, whereas 'experience' co-occurs
with any of them. No stop word list is needed, regardless of the language of the postings.

Shuffling one row per word occurrence would be expensive, so postings are packed into *blocks* of
one Arrow batch each, with dictionary-encoded words. Only each block's distinct words are joined to
the vocabulary, which remains a distributed table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    log1p,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lokerlens.operators.joins import look_up
from lokerlens.session import materialize

MIN_WORD_POSTINGS = 5

_MIN_LETTERS = 2
_MIN_PAIRS = 50
_ENTRY_DELIMITER = r"[,;|•\n]|\.\s"


def extract_informative_words(postings: DataFrame, text: Column) -> DataFrame:
    """Return (row_id, word) for each distinct informative word in each posting's ``text``."""
    return extract_informative_word_lists(postings, text).select(
        "row_id", explode("words").alias("word")
    )


def extract_informative_word_lists(postings: DataFrame, text: Column) -> DataFrame:
    """Return (row_id, words) with the distinct informative words in each posting's ``text``.

    A word must appear in at least ``MIN_WORD_POSTINGS`` postings, regardless of corpus size. Words
    with low co-occurrence lift are dropped, and postings with no remaining words are omitted.
    """
    blocks = materialize(_build_blocks(postings, text))
    counts = (
        blocks.select(inline(arrays_zip("words", "postings")).alias("word", "postings"))
        .groupBy("word")
        .agg(F.sum("postings").alias("postings"))
    )
    counts = materialize(counts.filter(col("postings") >= MIN_WORD_POSTINGS))
    word_codes = blocks.select("block", posexplode("words").alias("code", "word"))
    word_codes = materialize(look_up(word_codes, counts, ["word"]))

    scored = materialize(
        counts.join(
            _cooccurrence_lift(_with_selected_words(blocks, word_codes)), "word", "left"
        )
    )
    score = log1p("concentration")

    def mean_score(condition: Column) -> Column:
        weight = when(condition, col("postings"))
        return F.sum(score * weight) / F.sum(weight)

    # Boilerplate and informative words form two clusters; set the cutoff midway between the means.
    cutoff = scored.agg(mean_score(score.isNotNull())).first()[0] or 0.0
    cutoff = (
        scored.agg(
            (mean_score(score < cutoff) + mean_score(score >= cutoff)) / 2
        ).first()[0]
        or 0.0
    )
    informative = scored.filter(score.isNull() | (score >= cutoff - 1e-9))
    filtered_blocks = _with_selected_words(
        blocks, look_up(word_codes, informative.select("word"), ["word"], "left_semi")
    )
    return filtered_blocks.mapInArrow(
        _unpack_blocks, f"row_id {_id_type(postings)}, words array<string>"
    )


def _id_type(postings: DataFrame) -> str:
    return postings.schema["row_id"].dataType.simpleString()


def _build_blocks(postings: DataFrame, text: Column) -> DataFrame:
    """Return one row per ``block`` with its ``row_ids``, distinct ``words`` and posting counts.

    For each entry, ``owners`` holds the index of its posting and ``sizes`` its word count.
    ``codes`` holds the dictionary indices of those words, flattened in entry order.
    """

    def clean_and_hash(entry: Column) -> Column:
        words = regexp_replace(entry, r"[^ \p{L}]", " ")
        return struct(xxhash64("row_id", entry).alias("number"), words.alias("words"))

    entries = flatten(transform("texts", lambda x: split(lower(x), _ENTRY_DELIMITER)))
    schema = (
        f"row_ids array<{_id_type(postings)}>, words array<string>, postings array<long>, "
        "owners array<int>, sizes array<int>, codes array<int>"
    )
    return (
        postings.select("row_id", text.alias("text"))
        .repartition("row_id")
        .groupBy("row_id")
        .agg(collect_list("text").alias("texts"))
        .select(
            "row_id",
            sort_array(transform(entries, clean_and_hash))["words"].alias("entries"),
        )
        .mapInArrow(_pack_blocks, schema)
        .withColumn("block", monotonically_increasing_id())
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of postings into one block. Entries must contain only letters and spaces.

    Words are deduplicated within each posting and assigned to the first entry that contains them.
    """
    for batch in batches:
        entries = pc.split_pattern(batch["entries"].flatten(), " ")
        is_word = pc.greater_equal(pc.utf8_length(entries.flatten()), _MIN_LETTERS)
        posting_idx = pc.list_parent_indices(batch["entries"]).to_numpy()
        entry_idx = pc.list_parent_indices(entries).filter(is_word).to_numpy()
        words = entries.flatten().filter(is_word).dictionary_encode()
        codes = words.indices.to_numpy()
        _, first_idx = np.unique(
            posting_idx[entry_idx] * len(words.dictionary) + codes, return_index=True
        )
        first_idx.sort()
        block = {
            "row_ids": batch["row_id"],
            "words": words.dictionary,
            "postings": np.bincount(codes[first_idx]),
            "owners": posting_idx.astype(np.int32),
            "sizes": np.bincount(
                entry_idx[first_idx], minlength=len(posting_idx)
            ).astype(np.int32),
            "codes": codes[first_idx],
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in block.items()
            }
        )


def _with_selected_words(blocks: DataFrame, word_codes: DataFrame) -> DataFrame:
    """Keep blocks with words in ``word_codes`` and add those codes as ``chosen``, rarest first."""
    sorted_codes = sort_array(collect_list(struct("postings", "word", "code")))["code"]
    selected_codes = word_codes.groupBy("block").agg(sorted_codes.alias("chosen"))
    # Force a sort-merge join: Spark underestimates these wide rows and might broadcast them.
    return blocks.join(selected_codes.hint("merge"), "block")


def _iter_selected_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block's row IDs, selected words, and posting/entry/word indices per occurrence."""
    for batch in batches:
        for row in range(batch.num_rows):
            row_ids, words = (batch[name][row].values for name in ("row_ids", "words"))
            posting_idx, sizes, codes, selected = (
                batch[name][row].values.to_numpy()
                for name in ("owners", "sizes", "codes", "chosen")
            )
            index_by_code = np.full(len(words), -1)
            index_by_code[selected] = np.arange(len(selected))
            word_idx = index_by_code[codes]
            entry_idx = np.repeat(np.arange(len(sizes)), sizes)[word_idx >= 0]
            yield row_ids, words.take(selected), posting_idx[
                entry_idx
            ], entry_idx, word_idx[word_idx >= 0]


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last run."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1))


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack blocks into one row of selected words per posting, omitting postings with none."""
    for row_ids, words, posting_idx, _, word_idx in _iter_selected_occurrences(batches):
        offsets = _run_bounds(posting_idx)
        word_lists = pa.ListArray.from_arrays(offsets, words.take(word_idx))
        yield pa.record_batch(
            {"row_id": row_ids.take(posting_idx[offsets[:-1]]), "words": word_lists}
        )


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, per block, co-occurrences of each word with the next entry's frame and keyword.

    A posting's last entry wraps around to its first. Single-entry postings are skipped.
    """
    for _, words, posting_idx, entry_idx, word_idx in _iter_selected_occurrences(
        batches
    ):
        offsets = _run_bounds(entry_idx)
        vocab_size = len(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        keyword_idx = np.minimum.reduceat(word_idx, starts)
        frame_idx = np.where(
            lengths > 1, np.maximum.reduceat(word_idx, starts), vocab_size
        )
        contexts, context_idx = np.unique(
            frame_idx * vocab_size + keyword_idx, return_inverse=True
        )

        current_entry = np.arange(len(starts))
        posting_offsets = _run_bounds(posting_idx[starts])
        next_entry = current_entry + 1
        next_entry[posting_offsets[1:] - 1] = posting_offsets[:-1]
        pair_keys = np.repeat(context_idx[next_entry], lengths) * vocab_size + word_idx
        pairs, n = np.unique(
            pair_keys[np.repeat(next_entry != current_entry, lengths)],
            return_counts=True,
        )

        vocab = pa.concat_arrays([words, pa.array([""], words.type)])
        indices = (
            pairs % vocab_size,
            *np.divmod(contexts[pairs // vocab_size], vocab_size),
        )
        yield pa.record_batch(
            [*map(vocab.take, indices), n], ["word", "frame", "keyword", "n"]
        )


def _cooccurrence_lift(blocks: DataFrame) -> DataFrame:
    """Compute each word's lift: how often two occurrences share a keyword, relative to chance.

    The keyword comes from the next entry. Entries are ordered by hash, so that is a random other
    entry of the posting. Entries are compared only if they share their most frequent word, the
    *frame*; otherwise every word in the minority language would have inflated lift. The result is
    null for words with fewer than ``_MIN_PAIRS`` comparable pairs.
    """
    cooccurrences = materialize(
        blocks.mapInArrow(
            _count_cooccurrences, "word string, frame string, keyword string, n long"
        )
        .groupBy("word", "frame", "keyword")
        .agg(F.sum("n").cast("double").alias("n"))
    )
    n = col("n")
    entry_totals = cooccurrences.groupBy("frame", "keyword").agg(
        F.sum(n).alias("of_entry")
    )
    frame_totals = entry_totals.groupBy("frame").agg(
        F.sum("of_entry").alias("of_frame")
    )
    num_pairs = F.sum("compared")
    # Exclude self-pairs so that rare words do not get spuriously high lift.
    return (
        look_up(
            cooccurrences,
            look_up(entry_totals, frame_totals, ["frame"]),
            ["frame", "keyword"],
        )
        .groupBy("word", "frame")
        .agg(
            F.sum(n * (n - 1) * col("of_frame") / col("of_entry")).alias("agreeing"),
            (F.sum(n) * (F.sum(n) - 1)).alias("compared"),
        )
        .groupBy("word")
        .agg(
            when(num_pairs >= _MIN_PAIRS, F.sum("agreeing") / num_pairs).alias(
                "concentration"
            )
        )
    )
