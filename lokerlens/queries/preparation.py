"""Queries that load, export, filter, clean and upsert postings, plus the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession

from lokerlens import cleaning
from lokerlens.analytics import vacancies
from lokerlens.plans import clean, exchange, incremental, refresh
from lokerlens.queries.inputs import QueryInputs
from lokerlens.session import unique_work_dir
from lokerlens.sources.stored import overwrite_table


def load_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load all delivered CSV records with their validation status, quarantining invalid ones."""
    files_path = QueryInputs(spark, folder).path("export_files")
    return exchange.load_deliveries(
        spark, files_path, unique_work_dir(spark, "loaded"), "csv"
    ).table


def load_json_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load all delivered JSON records with their validation status, quarantining invalid ones."""
    files_path = QueryInputs(spark, folder).path("export_files")
    return exchange.load_deliveries(
        spark, files_path, unique_work_dir(spark, "loaded"), "json"
    ).table


def export_postings_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export all raw postings to CSV and JSON, then read both exports back."""
    source_paths = QueryInputs(spark, folder).paths("raw_postings")
    return exchange.export_postings(
        spark, source_paths, unique_work_dir(spark, "export")
    ).table


def dedupe_postings_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate postings, keeping the first ingested row of each with its occurrence count."""
    return cleaning.deduplicate_by_posting_key(QueryInputs(spark, folder).raw())


def completeness_filter(
    spark: SparkSession, folder: str, min_filled: int = cleaning.DEFAULT_MIN_FILLED
) -> DataFrame:
    """Return raw postings with at least ``min_filled`` populated fields."""
    return cleaning.filter_by_completeness(
        QueryInputs(spark, folder).raw(), min_filled
    ).drop("collected_at")


def keyword_search(spark: SparkSession, folder: str, keyword: str = "SQL") -> DataFrame:
    """Return raw postings with ``keyword`` in their title, company, location or description."""
    return cleaning.search(QueryInputs(spark, folder).raw(), keyword).drop(
        "collected_at"
    )


def clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw postings and write the result as Parquet and CSV."""
    inputs = QueryInputs(spark, folder)
    output_dir = unique_work_dir(spark, "cleaned")
    return clean.clean_postings(
        spark, inputs.paths("raw_postings"), inputs.rules, output_dir
    ).table


def clean_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cleaned table from the delivered CSV files."""
    inputs = QueryInputs(spark, folder)
    output_dir = unique_work_dir(spark, "cleaned")
    return clean.clean_deliveries(
        spark, inputs.path("export_files"), inputs.rules, output_dir
    ).table


def clean_fallback_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the cleaning job with a missing source, so it falls back to its previous output."""
    inputs = QueryInputs(spark, folder)
    output_dir = inputs.stored_cleaned()
    source_paths = [
        inputs.path("raw_postings"),
        unique_work_dir(spark, "never-delivered"),
    ]
    return clean.clean_postings(spark, source_paths, inputs.rules, output_dir).table


def clean_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report table sizes before and after cleaning, missing derived values and education levels."""
    inputs = QueryInputs(spark, folder)
    return cleaning.audit(inputs.raw(), inputs.cleaned())


def postings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert postings in monthly batches, replaying the last batch to exercise idempotency."""
    table = incremental.CurrentPostings(
        spark, unique_work_dir(spark, "current-postings")
    )
    batches = list(
        incremental.split_into_monthly_batches(QueryInputs(spark, folder).raw())
    )
    for batch_df, month in batches + batches[-1:]:
        table.merge(batch_df, month)
    return table.read()


def report_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh skill demand and salaries by month, replaying the last to exercise idempotency."""
    inputs = QueryInputs(spark, folder)
    summary = incremental.SkillSummary(
        spark, unique_work_dir(spark, "skill-summary"), inputs.rules
    )
    batches = list(incremental.split_into_monthly_batches(inputs.raw()))
    for batch_df, month in batches + batches[-1:]:
        summary.refresh(batch_df, month)
    return summary.read()


def posting_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the change history of each posting's salary and requirements."""
    history_df = vacancies.build_change_history(QueryInputs(spark, folder).raw())
    return overwrite_table(history_df, unique_work_dir(spark, "history"))


def market_refresh_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run all jobs from the fetch logs; return posting counts and salaries per board and city."""
    rules = QueryInputs(spark, folder).rules
    return refresh.refresh_market(
        spark, folder, rules, unique_work_dir(spark, "market")
    ).table
