"""Queries for data profiling, data quality audits, and chart and dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from lokerlens.analytics import quality, reports
from lokerlens.plans import explore, report
from lokerlens.queries.inputs import QueryInputs
from lokerlens.session import unique_work_dir


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the cleaned table's shape, nulls, duplicates and value distributions."""
    return explore.profile_postings(
        spark, QueryInputs(spark, folder).stored_cleaned()
    ).table


def chart_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the static chart datasets, each under its own name."""
    inputs = QueryInputs(spark, folder)
    output_dir = unique_work_dir(spark, "charts")
    return report.publish_charts(
        spark, inputs.stored_cleaned(), inputs.rules, output_dir
    ).table


def dashboard_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard's KPIs and widget datasets from a single snapshot."""
    inputs = QueryInputs(spark, folder)
    output_dir = unique_work_dir(spark, "dashboard")
    return report.publish_dashboard(
        spark, inputs.stored_cleaned(), inputs.rules, output_dir
    ).table


def dashboard_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard's table of all cleaned postings."""
    return reports.build_postings_table(QueryInputs(spark, folder).cleaned())


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each keyword rule matches and takes precedence, plus unmatched postings."""
    inputs = QueryInputs(spark, folder)
    return quality.rule_coverage(inputs.cleaned(), inputs.rules)


def rule_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find all location, education and experience values that match no keyword rule."""
    inputs = QueryInputs(spark, folder)
    return quality.rule_gaps(inputs.cleaned(), inputs.rules)


def experience_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the experience text variants and flag those that the rules misclassify."""
    return quality.experience_text_audit(QueryInputs(spark, folder).cleaned())


def salary_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find postings with salaries misparsed due to units, decimals or bonuses, with corrections."""
    return quality.salary_corrections(QueryInputs(spark, folder).cleaned())


def salary_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the salary text formats per board and flag those that parse to implausible values."""
    return quality.audit_salary_text(QueryInputs(spark, folder).cleaned())


def source_quality_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate, complete, undated and stale raw rows per board and week."""
    return quality.compute_weekly_source_quality(QueryInputs(spark, folder).raw())
