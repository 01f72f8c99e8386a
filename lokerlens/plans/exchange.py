"""Jobs that import posting files and export postings and rule tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lokerlens import default_rules
from lokerlens.analytics.common import union_all
from lokerlens.errors import JobError
from lokerlens.plans.collect import postings_path
from lokerlens.plans.outcome import JobResult
from lokerlens.schemas import POSTING_FIELDS, RULE_TABLES
from lokerlens.session import run_concurrently, materialize
from lokerlens.sources import deliveries, filesystem, formats
from lokerlens.sources.posting_files import read_postings
from lokerlens.sources.stored import overwrite_table
from lokerlens.sources.tables import read_delivered_files, table_path

TEXT_FORMATS = ("csv", "json")

_LOADERS = {"csv": deliveries.load_csv, "json": deliveries.load_json}


def load_deliveries(
    spark: SparkSession, files: str, output: str, file_format: str = "csv"
) -> JobResult:
    """Load delivered files of one format into ``postings`` and quarantine invalid records."""
    records = materialize(_LOADERS[file_format](read_delivered_files(spark, files)))
    status_counts, *_ = run_concurrently(
        spark,
        lambda: dict(records.groupBy("status").count().collect()),
        lambda: overwrite_table(
            deliveries.select_valid_records(records), postings_path(output)
        ),
        lambda: overwrite_table(deliveries.rejected(records), f"{output}/quarantine"),
    )
    return JobResult(records.drop("reason"), {"records": status_counts})


def export_postings(
    spark: SparkSession, sources: Sequence[str], output: str
) -> JobResult:
    """Export postings as CSV and JSON, then read both exports back and return their union."""
    postings = read_postings(spark, sources).select(*POSTING_FIELDS)

    def export(file_format: str) -> DataFrame:
        exported = overwrite_table(postings, f"{output}/{file_format}", file_format)
        return exported.select(lit(file_format).alias("file_format"), *POSTING_FIELDS)

    exports = run_concurrently(spark, *(partial(export, name) for name in TEXT_FORMATS))
    return JobResult(union_all(exports))


def export_default_rules(spark: SparkSession, output: str) -> JobResult:
    """Write the default rules as three tables that can be edited and passed to ``--rules``."""
    paths = {name: table_path(output, name) for name in RULE_TABLES}
    if any(filesystem.exists(spark, path) for path in paths.values()):
        raise JobError(f"{output} holds rule tables already")
    tables = {
        name: spark.createDataFrame(default_rules.rows(name), schema).coalesce(1)
        for name, schema in RULE_TABLES.items()
    }
    for name, table in tables.items():
        formats.write_files(table, paths[name], "parquet")
    return JobResult(tables["keyword_rules"], {"written": list(paths.values())})
