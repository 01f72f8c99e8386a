"""Structured Streaming helpers for file sources, stateful processing and starting queries."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from lokerlens.functions import payloads
from lokerlens.sources import filesystem

# By default, Spark ignores files with a timestamp more than a week older than the newest file's.
_MAX_FILE_AGE = "36500d"

# State is unbounded without a watermark, so keep it on disk with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Passing a group's state to Python takes milliseconds, so keys are hashed into this many buckets,
# each holding any number of keys. Resuming from a checkpoint requires the same bucket count.
_STATE_SLOTS = 1 << 16


@dataclass(frozen=True)
class MicroBatchOptions:
    """Trigger and input options for a streaming query.

    Without an ``interval``, the query processes all available data and stops. ``tasks``
    repartitions each micro-batch, which helps when there are too few files to parse on all cores.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    tasks: int | None = None


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, options: MicroBatchOptions
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a streaming DataFrame."""
    payloads.allow_duplicate_json_keys(spark)
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    df = reader.parquet(path)
    return df.repartition(options.tasks) if options.tasks else df


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key_columns``, regardless of how late duplicates arrive."""
    return deduplicate_locally(df, key_columns).dropDuplicates(list(key_columns))


def deduplicate_locally(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key in each Arrow batch, sorting by ``order_by`` descending if given.

    Stateful operators have no map-side combine, so without this step every row for a hot key
    would be shuffled to a single task.
    """
    key_names = list(key_columns)
    sort_keys = [(name, "descending") for name in order_by]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.sort_by(sort_keys) if sort_keys else batch
            indexed_keys = pa.table(rows.select(key_names)).append_column(
                "_at", [np.arange(len(rows))]
            )
            first_indices = indexed_keys.group_by(
                key_names, use_threads=False
            ).aggregate([("_at", "min")])
            yield rows.take(first_indices["_at_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def update_state_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    update_fn: Callable[[Any, list[dict]], tuple[Any, list[dict]]],
    output_schema: str,
    slots: int = _STATE_SLOTS,
) -> DataFrame:
    """Update each key's state with its incoming rows.

    ``update_fn(state, rows)`` returns the new state and the rows to emit, which must match
    ``output_schema``. The state is None for a new key. Rows and state are serialized as JSON to
    preserve nulls and 64-bit integers. State is stored by full key in ``slots`` hash buckets, and
    each micro-batch accesses only the buckets that contain its keys.
    """

    def update_bucket(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        rows_by_key = defaultdict(list)
        for pdf in pdf_iter:
            for key, row_json in zip(pdf["key"].tolist(), pdf["json"].tolist()):
                rows_by_key[key].append(json.loads(row_json))
        state_by_key = json.loads(state.get[0]) if state.exists else {}
        serialized_changes = []
        for key, rows in rows_by_key.items():
            state_by_key[key], changes = update_fn(state_by_key.get(key), rows)
            serialized_changes.append(json.dumps(changes))
        state.update((json.dumps(state_by_key),))
        yield pd.DataFrame({"json": serialized_changes})

    bucket = pmod(xxhash64(*key_columns), lit(slots)).alias("slot")
    values_json = to_json(
        struct(*(name for name in df.columns if name not in key_columns))
    )
    return (
        df.select(
            bucket,
            to_json(struct(*key_columns)).alias("key"),
            values_json.alias("json"),
        )
        .groupBy("slot")
        .applyInPandasWithState(
            update_bucket, "json string", "json string", "append", "NoTimeout"
        )
        .select(inline(from_json("json", f"array<struct<{output_schema}>>")))
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    options: MicroBatchOptions,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in ``output``."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _apply_state_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/_checkpoint"
        )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    options: MicroBatchOptions,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent to handle replays."""
    return start(
        df.sparkSession, df.writeStream.foreachBatch(process_batch), output, options
    )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
