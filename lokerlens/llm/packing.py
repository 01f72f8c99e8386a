"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Documents longer than a sequence are first split into full-length chunks and a remainder; other
documents are never split. Chunks are then placed longest first, each in the open window with the
least remaining capacity that fits it. See Ding et al., "Fewer Truncations Improve Language
Modeling" (2024).

Chunks are hash-partitioned into similarly sized pools that are packed independently. The result
depends only on the input rows, not on their partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from lokerlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    owners,
    concat_ranges,
)
from lokerlens.llm.documents import document_id, normalized_text
from lokerlens.llm.tokenization import ID_TYPE, TextEncoder

DOCUMENTS_PER_POOL = 4096

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class OpenWindows:
    """Segment tree of partially filled windows, indexed by remaining capacity.

    Leaf r stores r if any window has exactly r free slots, and 0 otherwise. Each internal node
    stores the maximum of its subtree, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting window and return (window index, offset)."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} ids does not fit {self._capacity} places"
            )
        if self._tree[1] < length:
            window, free_slots = self._opened, self._capacity
            self._opened += 1
        else:
            free_slots = self._tightest_room(length)
            window = self._by_room[free_slots].pop()
            self._refresh(free_slots)
        if free_slots > length:
            self._by_room[free_slots - length].append(window)
            self._refresh(free_slots - length)
        return window, self._capacity - free_slots

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_slots: int) -> None:
        tree, node = self._tree, self._leaves + free_slots
        tree[node] = free_slots if self._by_room[free_slots] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, pad_id: int
) -> DataFrame:
    """Pack ``docs`` into training sequences. See ``assemble_sequences`` for the output schema."""
    chunks = chunk_documents(docs, tokenizer_path, capacity, end_id)
    return assemble_sequences(
        assign_chunks(chunks, capacity, pool_count(docs)), capacity, pad_id
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return (doc_id, start, length, doc_tokens, ids) for each chunk of up to ``capacity`` tokens.

    ``end_id`` is appended to every document, so an empty or null text yields one single-token chunk.
    Duplicate rows yield duplicate chunks. ``ids`` contains little-endian unsigned 32-bit integers.
    """
    encoder = TextEncoder(docs.sparkSession, tokenizer_path, end_id)

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encoder.encode_batches(batches):
            data, byte_offsets = flatten_bytes(batch["ids"])
            doc_tokens = np.diff(byte_offsets) // ID_TYPE.itemsize
            n_chunks = -(-doc_tokens // capacity)
            row_indices = owners(n_chunks)
            starts = concat_ranges(0, n_chunks) * capacity
            lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": to_binary_array(
                        data.view(ID_TYPE), lengths_to_offsets(lengths)
                    ),
                }
            )

    return docs.select(document_id(), normalized_text()).mapInArrow(
        split_into_chunks, _CHUNK_SCHEMA
    )


def pool_count(docs: DataFrame, documents_per_pool: int = DOCUMENTS_PER_POOL) -> int:
    """Return the number of packing pools. Each pool leaves about one partially filled sequence."""
    return max(1, math.ceil(docs.count() / documents_per_pool))


def assign_chunks(chunks: DataFrame, capacity: int, pools: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, overwriting those columns if present.

    ``chunks`` must have ``doc_id``, ``start`` and ``length``; other columns pass through. Ties in
    length are broken by doc_id and start. Sequence ids are unique but not consecutive.
    """
    chunks = chunks.drop("sequence_id", "offset")
    assignment_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    schema = StructType([*chunks.schema, *assignment_fields])

    # The last input column is the pool id, which is also the id of the pool's first sequence.
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool_id, windows = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for pool_id, length in zip(
                batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool_id != current_pool_id:
                    current_pool_id = pool_id
                    windows = OpenWindows(capacity)
                window, offset = windows.place(length)
                sequence_ids.append(pool_id + window * pools)
                offsets.append(offset)
            assignment_columns = [
                pa.array(values, pa.int64()) for values in (sequence_ids, offsets)
            ]
            yield pa.record_batch(
                [*batch.columns[:-1], *assignment_columns], schema.names
            )

    pool_id = pmod(xxhash64("doc_id", "start", "length"), lit(pools))
    return (
        chunks.withColumn("sequence_id", pool_id)
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", desc("length"), "doc_id", "start")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return ``ids`` (padded to ``capacity``), ``n_tokens`` and ``pieces`` per ``sequence_id``.

    ``pieces`` lists each chunk's (offset, length, doc_id, start) in order, for building attention
    masks.
    """
    metadata_columns = ("offset", "length", "doc_id", "start")
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*metadata_columns, "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"]))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
