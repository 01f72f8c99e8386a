"""Read postings for the cleaning job from stored tables or external Parquet, CSV and JSON files.

Readers fail fast instead of skipping or coercing malformed records. A CSV record with the wrong
column count, invalid JSON or a type mismatch fails the job, leaving its previous output unchanged.
Files that may contain such records go through :mod:`lokerlens.sources.deliveries`, which
quarantines them.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from lokerlens import schemas
from lokerlens.errors import JobError, MissingInput
from lokerlens.sources import filesystem, formats
from lokerlens.sources.stored import StoredTable

_JSON_LEADING_BYTES = "\ufeff \t\r\n".encode()


def read_posting_source(spark: SparkSession, path: str) -> DataFrame:
    """Read one source, applying the declared types to the columns it contains.

    Stored tables record their own format. Otherwise the extension determines it: '.csv' for CSV
    files with a common header, '.json' or '.jsonl' for JSON, and Parquet for anything else. Each
    JSON file may contain a single array or one object per line.
    """
    table = StoredTable(spark, path)
    if table.exists():
        return table.read()
    if not filesystem.exists(spark, path):
        raise MissingInput(f"there are no postings at {path}")
    if path.endswith((".json", ".jsonl")):
        return _read_json(spark, path)
    reader = spark.read.format("parquet")
    if path.endswith(".csv"):
        strict_options = {
            "enforceSchema": False,
            "columnPruning": False,
            "mode": "FAILFAST",
        }
        reader = spark.read.format("csv").options(
            **formats.CSV_DIALECT, **strict_options
        )
    declared_fields = {field.name: field for field in schemas.RAW_POSTING}
    source_schema = reader.load(path).schema
    return reader.schema(
        StructType([declared_fields.get(f.name, f) for f in source_schema])
    ).load(path)


def union_postings(source_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union sources by column name, conforming each to the raw posting schema.

    Missing columns are filled with null and unknown ones are dropped. If all n sources have a
    ``row_id``, the source at index i gets ``row_id * n + i``, which is unique, order-preserving and
    deterministic. Otherwise IDs are assigned in read order.
    """

    def conform_to_schema(source_index: int, source_df: DataFrame) -> DataFrame:
        existing_cols = set(source_df.columns)
        missing_cols = {
            name: lit(None)
            for name in schemas.RAW_POSTING.names
            if name not in existing_cols
        }
        typed_df = source_df.withColumns(missing_cols).select(
            *(col(field.name).cast(field.dataType) for field in schemas.RAW_POSTING)
        )
        return typed_df.withColumn(
            "row_id", col("row_id") * len(source_dfs) + source_index
        )

    combined_df = reduce(
        DataFrame.unionByName,
        (
            conform_to_schema(*indexed_source)
            for indexed_source in enumerate(source_dfs)
        ),
    )
    if all("row_id" in source_df.columns for source_df in source_dfs):
        return combined_df
    return combined_df.withColumn("row_id", monotonically_increasing_id())


def read_postings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all sources at ``paths`` into one DataFrame of raw postings."""
    source_dfs = [read_posting_source(spark, path) for path in paths]
    for path, source_df in zip(paths, source_dfs):
        if "job_title" not in source_df.columns:
            raise JobError(f"{path} holds no postings: it has no column job_title")
    return union_postings(source_dfs)


def _read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read files starting with '[' in multiline mode, and the rest as splittable JSON Lines."""
    files_by_layout = defaultdict(list)
    for file in sorted(map(unquote, spark.read.text(path).inputFiles())):
        files_by_layout[
            filesystem.read_first_byte(spark, file, skipping=_JSON_LEADING_BYTES)
            == b"["
        ].append(file)
    dfs = (
        spark.read.json(files, schemas.POSTING, multiLine=is_array, mode="FAILFAST")
        for is_array, files in (files_by_layout or {False: [path]}).items()
    )
    return reduce(DataFrame.unionByName, dfs)
