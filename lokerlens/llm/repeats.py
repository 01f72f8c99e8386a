"""Exact substring deduplication across documents, using distributed prefix doubling.

A suffix's rank identifies its first h bytes. The pairs (rank at i, rank at i + offset) are shuffled
and sorted, and their sorted positions become the ranks for up to 2h bytes: 7, 13, 25 and 50 by
default. A suffix is pruned as soon as part of it is unique, and doubling stops at the length
threshold, where equal ranks mean equal windows. See Manber and Myers, "Suffix Arrays" (1993), and
Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).

Only rank equality matters here, so pairs are hash-partitioned and sorted within each bucket. Each
block of documents deduplicates its pairs before the shuffle, which avoids skew from very common
passages. The texts themselves are shuffled only to join them with their results.

Ranking every byte would shuffle about thirty times the corpus size. ``repeat_sieve`` therefore first
deduplicates identical fragments and filters out those that cannot repeat; the result is the same.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from lokerlens.llm import repeat_sieve
from lokerlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    slice_batches,
)
from lokerlens.llm.documents import document_id, normalized_text
from lokerlens.llm.exchange import (
    Block,
    Distinct,
    apply_responses,
    query_buckets,
    bucket_count,
    assign_buckets,
    byte_width,
    iter_blocks,
)
from lokerlens.llm.words import leading_bytes, mix64
from lokerlens.llm.workspace import Workspace

MIN_BYTES = 50
BLOCK_BYTES = 2 << 20

_FIRST_RANK_BYTES = 7

# ``owners`` holds each doc_id minus the minimum doc_id, and ``bounds`` the documents' byte offsets.
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, owners binary, bounds binary, n_bytes bigint, data binary"
)

# ``open`` and ``repeated`` are bitmasks of the start positions of candidate and duplicate windows.
_STATE_SCHEMA = (
    "block bigint, owners binary, bounds binary, open binary, repeated binary, ranks binary, "
    "n_ranks bigint, top_rank bigint"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    prefilter: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages found in earlier documents and return (doc_id, n_bytes, spans, kept) per row.

    A byte of the UTF-8 text is removed if it lies in a window of ``min_bytes`` bytes that also
    occurs in an input document with a smaller doc_id. ``spans`` lists the maximal removed ranges
    as (start, exclusive end), and ``kept`` is the remaining bytes, which may split a character.

    Repeats within a text or between rows with equal ids are not removed. A row with a null id is
    left unchanged and causes no removals from other rows. A null text is treated as empty. With
    ``prefilter`` disabled, every position is ranked. A task needs memory for about fifty times the
    larger of ``block_bytes`` and the longest text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    workspace = Workspace(docs.sparkSession, "repeats")
    texts = docs.select(document_id(), normalized_text())
    min_id, max_id = (
        bound or 0 for bound in texts.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    owner_bytes = byte_width(max_id - min_id)
    blocks = workspace.store(_pack_blocks(texts, min_id, block_bytes))

    if prefilter and repeat_sieve.anchor_length(min_bytes):
        state = _init_sieved_state(blocks, min_bytes, owner_bytes, workspace)
    else:
        state = workspace.store(_init_full_state(blocks, min_bytes))
    for step in _doubling_steps(min_bytes):
        state = _rerank(state, step, owner_bytes, workspace)

    def deduplicate_block(block: Block, duplicate_bitmask: np.ndarray) -> pa.Table:
        return _remove_windows(block, _unpack_positions(duplicate_bitmask), min_bytes)

    duplicates = state.select(
        "block", lit(0).alias("bucket"), col("repeated").alias("values")
    )
    return apply_responses(blocks, duplicates, deduplicate_block, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _DoublingStep:
    """A step that ranks substrings of ``length + offset`` bytes from ranks for ``length`` bytes.

    ``parts`` holds the offsets within a window of the substrings that later steps combine.
    """

    length: int
    offset: int
    parts: tuple[int, ...]
    is_first: bool
    is_last: bool

    def part_starts(self, is_candidate: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that this step ranks, given the candidate windows."""
        return _dilate_mask(is_candidate, self.parts)


def _doubling_steps(window_size: int) -> list[_DoublingStep]:
    steps, length, parts = [], window_size, (0,)
    while not steps or length > _FIRST_RANK_BYTES:
        half, offset = (length + 1) // 2, length // 2
        steps.append(
            _DoublingStep(half, offset, parts, half <= _FIRST_RANK_BYTES, not steps)
        )
        length, parts = half, (*parts, *(part + offset for part in parts))
    return steps[::-1]


class _RankPairs:
    """A block's rank pairs for one step, with the distinct pairs ordered by bucket."""

    def __init__(self, block: Block, step: _DoublingStep, n_buckets: int):
        self._block = block
        self.is_open = _unpack_mask(block["open"])
        is_ranked = step.part_starts(self.is_open)
        self.at = np.flatnonzero(is_ranked)
        if step.is_first:
            data = np.frombuffer(block["ranks"], np.uint8)
            left, right = leading_bytes(
                data, self.at + [[0], [step.offset]], step.length
            )
        else:
            ranks = np.zeros(len(is_ranked), np.uint64)
            ranks[_dilate_mask(is_ranked, (0, step.offset))] = np.frombuffer(
                block["ranks"], np.uint64
            )
            left = ranks[self.at]
            right = ranks[self.at + step.offset]
        hashes = mix64(mix64(left) + right)
        self.distinct = Distinct.by_hash(hashes, left, right)
        self.buckets = assign_buckets(hashes[self.distinct.first], n_buckets)
        self.fields = [left[self.distinct.first], right[self.distinct.first]]

    def owners(self) -> np.ndarray:
        """Return the owner (relative doc_id) of each ranked position."""
        doc_offsets, owners = _unpack_bounds_and_owners(self._block)
        return np.repeat(owners, np.diff(np.searchsorted(self.at, doc_offsets)))


def _rerank(
    state: DataFrame, step: _DoublingStep, owner_bytes: int, workspace: Workspace
) -> DataFrame:
    """Run one doubling step. The last step flags duplicate windows instead of assigning ranks."""
    n_ranks, max_rank = state.agg(F.sum("n_ranks"), F.max("top_rank")).first()
    if not n_ranks:
        return state
    n_buckets = bucket_count(state.sparkSession, n_ranks)
    widths = [step.length if step.is_first else byte_width(max_rank)] * 2

    def build_queries(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        pairs = _RankPairs(block, step, n_buckets)
        min_owners = [pairs.distinct.least(pairs.owners())] if step.is_last else []
        return pairs.buckets, pairs.fields + min_owners

    def update_ranks(block: Block, responses: np.ndarray) -> pa.Table:
        pairs = _RankPairs(block, step, n_buckets)
        bucket_rank, in_other_block = np.divmod(responses.view(np.uint32), 2)
        is_unique = np.zeros(len(pairs.is_open) + max(step.parts), bool)
        is_unique[pairs.at] = (in_other_block == 0)[
            pairs.distinct.run
        ] & ~pairs.distinct.is_repeated()
        is_candidate = pairs.is_open.copy()
        for part in step.parts:
            is_candidate &= ~is_unique[part : part + len(is_candidate)]
        active_pairs = pairs.distinct.run[step.part_starts(is_candidate)[pairs.at]]
        ranks = (bucket_rank * np.uint64(n_buckets) + pairs.buckets)[active_pairs]
        return _build_state_row(
            block, is_candidate, _unpack_mask(block["repeated"]), ranks
        )

    def mark_duplicates(block: Block, responses: np.ndarray) -> pa.Table:
        pairs = _RankPairs(block, step, n_buckets)
        owners = pairs.owners()
        pair_ids = pairs.distinct.run
        is_duplicate = _unpack_mask(block["repeated"])
        is_duplicate[pairs.at] = responses.view(bool)[pair_ids] | (
            owners > pairs.distinct.least(owners)[pair_ids]
        )
        return _build_state_row(
            block, np.zeros_like(is_duplicate), is_duplicate, np.zeros(0, np.uint64)
        )

    if step.is_last:
        results = query_buckets(
            state, build_queries, [*widths, owner_bytes], _has_earlier_owner
        )
        update_fn = mark_duplicates
    else:
        results = query_buckets(state, build_queries, widths, _encode_pair_ranks)
        update_fn = update_ranks
    responses = workspace.store(results)
    next_state = workspace.store(
        apply_responses(state, responses, update_fn, _STATE_SCHEMA)
    )
    workspace.discard(state, responses)
    return next_state


def _sorted_pairs(left: np.ndarray, right: np.ndarray) -> Distinct:
    return Distinct.along(np.lexsort((right, left)), left, right)


def _encode_pair_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair as twice its dense rank in the bucket, plus 1 if another block has it."""
    pairs = _sorted_pairs(left, right)
    return (2 * pairs.run + pairs.is_repeated()).astype(np.uint32)


def _has_earlier_owner(
    left: np.ndarray, right: np.ndarray, owner: np.ndarray
) -> np.ndarray:
    pairs = _sorted_pairs(left, right)
    return owner > pairs.least(owner)[pairs.run]


def _pack_blocks(texts: DataFrame, min_id: int, block_bytes: int) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, block_bytes):
            data, doc_offsets = flatten_bytes(batch["text"])
            owners = batch["doc_id"].fill_null(min_id).to_numpy() - np.int64(min_id)
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(batch["doc_id"]),
                    "owners": [owners.tobytes()],
                    "bounds": [doc_offsets.tobytes()],
                    "n_bytes": [len(data)],
                    "data": [data.tobytes()],
                }
            )

    return texts.mapInArrow(pack_partition, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def _init_full_state(blocks: DataFrame, window_size: int) -> DataFrame:
    def init_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            is_candidate = _window_start_mask(block, window_size)
            data = np.frombuffer(block["data"], np.uint8)
            yield from _build_state_row(
                block, is_candidate, np.zeros_like(is_candidate), data
            ).to_batches()

    return blocks.mapInArrow(init_partition, _STATE_SCHEMA)


def _init_sieved_state(
    blocks: DataFrame, window_size: int, owner_bytes: int, workspace: Workspace
) -> DataFrame:
    """Build the initial state, leaving only the windows of candidate fragments to be ranked."""
    hashes_per_window = window_size - repeat_sieve.anchor_length(window_size) + 1
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    n_buckets = bucket_count(blocks.sparkSession, 2 * n_bytes // hashes_per_window)

    def split_block(block: Block) -> repeat_sieve.Fragments:
        data = np.frombuffer(block["data"], np.uint8)
        is_window_start = _window_start_mask(block, window_size)
        return repeat_sieve.split_into_fragments(
            data, is_window_start, *_unpack_bounds_and_owners(block), window_size
        )

    def init_block_state(block: Block, responses: np.ndarray) -> pa.Table:
        duplicate_starts, candidate_starts = split_block(block).windows(responses)
        is_duplicate, is_candidate = np.zeros((2, block["n_bytes"]), bool)
        is_duplicate[duplicate_starts], is_candidate[candidate_starts] = True, True
        is_needed = _dilate_mask(is_candidate, range(window_size))
        data = np.frombuffer(block["data"], np.uint8) * is_needed
        return _build_state_row(
            block, is_candidate, is_duplicate, data, np.count_nonzero(is_needed)
        )

    widths = [
        repeat_sieve.ANCHOR_FIELD_BYTES,
        repeat_sieve.CONTENT_FIELD_BYTES,
        owner_bytes,
    ]
    results = query_buckets(
        blocks,
        lambda block: split_block(block).records(n_buckets),
        widths,
        repeat_sieve.judge_fragments,
    )
    responses = workspace.store(results)
    state = workspace.store(
        apply_responses(blocks, responses, init_block_state, _STATE_SCHEMA)
    )
    workspace.discard(responses)
    return state


def _build_state_row(
    block: Block,
    is_candidate: np.ndarray,
    is_duplicate: np.ndarray,
    ranks: np.ndarray,
    n_ranks: int | None = None,
) -> pa.Table:
    """Build a block's state row. Before the first step, the raw bytes serve as the ranks."""
    return pa.table(
        {
            **{name: [block[name]] for name in ("block", "owners", "bounds")},
            "open": [np.packbits(is_candidate).tobytes()],
            "repeated": [np.packbits(is_duplicate).tobytes()],
            "ranks": [ranks.tobytes()],
            "n_ranks": [len(ranks) if n_ranks is None else int(n_ranks)],
            "top_rank": [int(ranks.max(initial=0))],
        }
    )


def _remove_windows(block: Block, starts: np.ndarray, window_size: int) -> pa.Table:
    """Remove the windows at ``starts`` (sorted ascending) and return the block's result rows."""
    doc_offsets, _ = _unpack_bounds_and_owners(block)
    doc_index = np.searchsorted(doc_offsets, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (np.diff(starts) > window_size) | (np.diff(doc_index) > 0)
    span_starts = starts[is_new_span]
    span_ends = starts[np.roll(is_new_span, -1)] + window_size
    doc_index = doc_index[is_new_span]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_offsets[doc_index], span_ends - doc_offsets[doc_index]],
        ["start", "end"],
    )
    span_offsets = np.searchsorted(span_starts, doc_offsets)
    retained_bytes = np.frombuffer(block["data"], np.uint8)[
        ~_range_mask(span_starts, span_ends, block["n_bytes"])
    ]
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_bytes": np.diff(doc_offsets),
            "spans": to_list_array(spans, span_offsets),
            "kept": to_binary_array(
                retained_bytes,
                doc_offsets - lengths_to_offsets(span_ends - span_starts)[span_offsets],
            ),
        }
    )


def _unpack_bounds_and_owners(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(block["bounds"], np.int64), np.frombuffer(
        block["owners"], np.uint64
    )


def _window_start_mask(block: Block, window_size: int) -> np.ndarray:
    """Return a mask of the positions where a full window fits in a document with a non-null id."""
    doc_offsets, _ = _unpack_bounds_and_owners(block)
    has_id = np.array([doc_id is not None for doc_id in block["doc_ids"]])
    n_windows = np.maximum(np.diff(doc_offsets) - window_size + 1, 0) * has_id
    return _range_mask(doc_offsets[:-1], doc_offsets[:-1] + n_windows, doc_offsets[-1])


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask covering the ascending, disjoint ranges from ``starts`` to ``ends``."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _dilate_mask(mask: np.ndarray, offsets) -> np.ndarray:
    """Return the union of ``mask`` shifted forward by each of ``offsets``."""
    dilated = np.zeros(len(mask) + max(offsets), bool)
    for offset in offsets:
        dilated[offset : offset + len(mask)] |= mask
    return dilated[: len(mask)]


def _unpack_mask(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)


def _unpack_positions(packed: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(packed).view(bool))
