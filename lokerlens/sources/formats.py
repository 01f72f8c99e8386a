"""Read and write CSV, JSON and Parquet with options that let arbitrary text round-trip."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_replace, when
from pyspark.sql.types import StructType

# Quotes are escaped by doubling and backslashes are literal, as in RFC 4180.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FORMAT_OPTIONS = {
    # An explicit lineSep stops the reader from normalising line endings inside cells.
    "csv": {**CSV_DIALECT, "lineSep": "\n", "emptyValue": ""},
    "json": {"ignoreNullFields": False},
    "parquet": {},
}


def write_files(
    df: DataFrame, output_dir: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory. JSON is written with one object per line."""
    if file_format == "csv":
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        df = df.withColumns(
            {name: _format_plain_decimal(col(name)) for name in double_cols}
        )
    writer = df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])
    writer.partitionBy(*partition_by).save(output_dir)


def read_files(
    spark: SparkSession, input_dirs: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by :func:`write_files`. CSV reads both '' and null back as null."""
    reader = spark.read.format(file_format).options(**_FORMAT_OPTIONS[file_format])
    return reader.schema(schema).load(list(input_dirs)).select(*schema.names)


def _format_plain_decimal(value: Column) -> Column:
    """Format a double losslessly, writing large values like salaries as 12500000.0, not 1.25E7."""
    fixed_point = value.try_cast("decimal(38, 10)").cast("string")
    trimmed = regexp_replace(fixed_point, r"(\.[0-9]+?)0*\z", "$1")
    return coalesce(when(F.abs(value) >= 1e7, trimmed), value.cast("string"))
