"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from lokerlens.session import unique_work_dir
from lokerlens.sources import filesystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows may hold megabytes of arrays, so row groups are small and their size is checked early.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table, clean up its shuffle files, and read the table back."""
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Manages the intermediate tables of one operator run in a directory unique to that run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = unique_work_dir(spark, purpose)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table in this workspace."""
        path = f"{self._folder}/{next(self._numbers)}"
        table = write_table(df, path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            fs, hadoop_path = filesystem.resolve_hadoop_path(
                self._spark, self._paths.pop(table)
            )
            fs.delete(hadoop_path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
