"""Readers for the Parquet input tables, using explicit schemas."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lokerlens import schemas
from lokerlens.errors import MissingInput
from lokerlens.functions import payloads
from lokerlens.sources import filesystem

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``. It may be a file or a directory."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema."""
    if not filesystem.exists(spark, path):
        raise MissingInput(f"there is no table at {path}")
    return spark.read.schema(schema).parquet(path)


def read_raw_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw postings produced by the collectors."""
    return read_table(spark, path, schemas.RAW_POSTING)


def read_fetch_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an HTTP fetch log, including response bodies."""
    return _read_documents(spark, path, schemas.FETCH_LOG)


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of delivered posting files, with one file's text per row."""
    return _read_documents(spark, path, schemas.DELIVERED_FILE)


def read_web_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of stored HTML pages."""
    return _read_documents(spark, path, schemas.WEB_PAGE)


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table if ``path`` has too few files to parse on all cores.

    Parquet cannot be split within a row group. Large tables are returned unchanged, so their text
    is parsed in the input partitions without a shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    file_sizes = list(islice(filesystem.iter_file_sizes(spark, path), parallelism))
    is_small = (
        len(file_sizes) < parallelism
        and sum(file_sizes) < parallelism * _ROW_GROUP_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def _read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table whose parsing cost far exceeds its I/O cost, repartitioning it if small."""
    payloads.allow_duplicate_json_keys(spark)
    return repartition_if_small(read_table(spark, path, schema), path)
