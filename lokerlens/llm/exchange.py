"""Request/response exchange over Spark's shuffle for large numbers of small integer records.

A table of *blocks* has one row per block, with NumPy arrays as binary columns. Each block sends its
records to buckets, each bucket computes a response per record, and each block receives its
responses in request order. Records are packed into one row per (block, bucket), and fields use only
the bytes they need; one row per record would be several times larger.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lokerlens.llm.batches import to_binary_array, flatten_bytes, run_start_mask

RECORDS_PER_BUCKET = 1 << 19

Block = Mapping[str, object]


@dataclass(frozen=True)
class Distinct:
    """Sort-based grouping of equal rows into runs.

    ``first`` holds the index of each run's first row, and ``run`` holds each row's run id.
    """

    first: np.ndarray
    run: np.ndarray

    @classmethod
    def along(cls, order: np.ndarray, *columns: np.ndarray) -> "Distinct":
        """Group consecutive equal rows of ``columns`` after reordering them by ``order``."""
        is_run_start = run_start_mask(*(column[order] for column in columns))
        run_ids = np.empty(len(order), np.int64)
        run_ids[order] = np.cumsum(is_run_start) - 1
        return cls(order[is_run_start], run_ids)

    @classmethod
    def by_hash(cls, hashes: np.ndarray, *columns: np.ndarray) -> "Distinct":
        """Group equal rows into runs in ascending hash order, consistent across machines."""
        runs = cls.along(np.argsort(hashes), *columns)
        if run_start_mask(hashes[runs.first]).all():
            return runs
        return cls.along(np.lexsort((*columns, hashes)), *columns)

    def least(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum value of each run."""
        min_values = values[self.first]
        np.minimum.at(min_values, self.run, values)
        return min_values

    def is_repeated(self) -> np.ndarray:
        """Return a mask of the rows that have a duplicate."""
        return (np.bincount(self.run) > 1)[self.run]


def bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count high enough to keep buckets small and use all shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * n_partitions, math.ceil(n_records / RECORDS_PER_BUCKET))


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into buckets, preserving hash order."""
    return (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)


def byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store values from 0 to ``max_value``."""
    return max(1, (max_value.bit_length() + 7) // 8)


def query_buckets(
    blocks: DataFrame,
    build_requests: Callable[[Block], tuple[np.ndarray, Sequence[np.ndarray]]],
    widths: Sequence[int],
    compute_responses: Callable[..., np.ndarray],
) -> DataFrame:
    """Shuffle each block's records to buckets and return the responses as (block, bucket, values).

    ``build_requests`` returns a block's bucket ids in ascending order and the records' unsigned
    64-bit fields, which are truncated to ``widths`` bytes for the shuffle. ``compute_responses``
    takes a bucket's fields and returns one value per record.
    """
    field_offsets = np.cumsum([0, *widths]).tolist()

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            buckets, fields = build_requests(block)
            packed_fields = (
                f.view(np.uint8).reshape(-1, 8)[:, :width]
                for f, width in zip(fields, widths)
            )
            starts = np.flatnonzero(run_start_mask(buckets))
            yield pa.record_batch(
                {
                    "block": np.full(len(starts), block["block"], np.int64),
                    "bucket": buckets[starts].astype(np.int64),
                    "values": to_binary_array(
                        np.hstack(list(packed_fields)), np.append(starts, len(buckets))
                    ),
                }
            )

    def process_bucket(requests: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(requests["values"].combine_chunks())
        records = data.reshape(-1, field_offsets[-1])
        fields = np.zeros((len(widths), len(records), 8), np.uint8)
        for field, start, width in zip(fields, field_offsets, widths):
            field[:, :width] = records[:, start : start + width]
        responses = to_binary_array(
            compute_responses(*fields.view("<u8")[:, :, 0]),
            offsets // field_offsets[-1],
        )
        return pa.table(
            {
                "block": requests["block"],
                "bucket": requests["bucket"],
                "values": responses,
            }
        )

    schema = "block bigint, bucket bigint, values binary"
    return (
        blocks.mapInArrow(pack_requests, schema)
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def apply_responses(
    blocks: DataFrame,
    responses: DataFrame,
    apply_fn: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``apply_fn`` with each block and its response bytes, concatenated in bucket order."""

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        values = block_responses.sort_by("bucket")["values"].combine_chunks()
        return apply_fn(block.to_pylist()[0], flatten_bytes(values)[0])

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield each row of a blocks table as a dict."""
    for batch in batches:
        for row in batch.to_struct_array():
            yield row.as_py()
