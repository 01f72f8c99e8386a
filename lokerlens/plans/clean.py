"""Cleaning jobs and access to the cleaned table that all downstream jobs read."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from lokerlens import cleaning, schemas
from lokerlens.errors import MissingInput
from lokerlens.plans.outcome import JobResult, collect_report_rows
from lokerlens.rules import RuleCatalog
from lokerlens.session import run_concurrently, materialize
from lokerlens.sources import deliveries, filesystem
from lokerlens.sources.posting_files import read_postings
from lokerlens.sources.stored import StoredTable, overwrite_table
from lokerlens.sources.tables import read_delivered_files, read_table

_log = logging.getLogger(__name__)


def cleaned_table_path(output: str) -> str:
    """Return the table path used by every cleaning job, so analyses can run after any of them."""
    return f"{output}/table"


def clean_and_store(raw_df: DataFrame, rules: RuleCatalog, output: str) -> DataFrame:
    """Clean ``raw_df`` and overwrite the cleaned table in the ``output`` directory."""
    return overwrite_table(cleaning.clean(raw_df, rules), cleaned_table_path(output))


def read_cleaned(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    """Read a snapshot of the cleaned table from a batch or streaming job's output directory."""
    table = StoredTable(spark, cleaned_table_path(cleaned_dir))
    if table.exists():
        return table.read(schemas.CLEANED_POSTING)
    if filesystem.exists(spark, f"{table.root}/_spark_metadata"):
        return read_table(spark, table.root, schemas.CLEANED_POSTING)
    raise MissingInput(f"{cleaned_dir} holds no cleaned table; run the cleaning job")


def clean_postings(
    spark: SparkSession, sources: Sequence[str], rules: RuleCatalog, output: str
) -> JobResult:
    """Union and clean the sources, and write the result to ``table`` (Parquet) and ``csv``.

    If a source is missing, the remaining ones would misrepresent the market. The job then ignores
    all sources and reprocesses the previous run's table, which also applies any rule changes.
    """
    try:
        raw_df, error_message = read_postings(spark, sources), None
    except MissingInput as error:
        raw_df, error_message = _read_fallback_postings(spark, output, error), str(
            error
        )
        _log.warning("%s; cleaning the stored table again instead", error_message)
    cleaned_df = clean_and_store(raw_df, rules, output)
    audit, _ = run_concurrently(
        spark,
        lambda: collect_report_rows(cleaning.audit(raw_df, cleaned_df)),
        lambda: _export_csv(cleaned_df, output),
    )
    report = {
        "used_fallback": error_message is not None,
        "missing": error_message,
        "audit": audit,
    }
    return JobResult(cleaned_df.drop("collected_at"), report)


def clean_deliveries(
    spark: SparkSession, files: str, rules: RuleCatalog, output: str
) -> JobResult:
    """Clean the valid records of all delivered CSV files and write the rest to ``quarantine``."""
    records = materialize(deliveries.load_csv(read_delivered_files(spark, files)))
    valid_df = deliveries.select_valid_records(records)
    deduped_df = cleaning.clean(valid_df, rules, order=["file_id", "record_no"])
    indexed_df = deduped_df.withColumn("row_id", monotonically_increasing_id())
    cleaned_df, rows_before, _ = run_concurrently(
        spark,
        lambda: overwrite_table(indexed_df, cleaned_table_path(output)).drop("row_id"),
        valid_df.count,
        lambda: overwrite_table(deliveries.rejected(records), f"{output}/quarantine"),
    )
    _export_csv(cleaned_df, output)
    return JobResult(
        cleaned_df, {"rows_before": rows_before, "rows_after": cleaned_df.count()}
    )


def _read_fallback_postings(
    spark: SparkSession, output: str, cause: MissingInput
) -> DataFrame:
    try:
        return read_cleaned(spark, output).select(*schemas.RAW_POSTING.names)
    except MissingInput:
        raise MissingInput(
            f"{cause}, and {output} holds no table to fall back on"
        ) from cause


def _export_csv(cleaned_df: DataFrame, output: str) -> None:
    overwrite_table(cleaned_df.select(*schemas.CLEANED_FIELDS), f"{output}/csv", "csv")
