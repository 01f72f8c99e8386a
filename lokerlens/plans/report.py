"""Jobs that publish the chart and dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from lokerlens.analytics import reports, salary, skills
from lokerlens.analytics.common import EXPERIENCE_GROUPS, aggregate_skill_stats
from lokerlens.plans.clean import read_cleaned
from lokerlens.plans.outcome import JobResult
from lokerlens.rules import (
    CHART_PATTERNS,
    DASHBOARD_CITY_RULES,
    DASHBOARD_PATTERNS,
    SKILL_VOCABULARY,
    RuleCatalog,
)
from lokerlens.session import run_concurrently, materialize
from lokerlens.sources.stored import overwrite_table


def publish_charts(
    spark: SparkSession, cleaned: str, rules: RuleCatalog, output: str
) -> JobResult:
    """Write the datasets for the static charts, each under its own name."""
    postings = read_cleaned(spark, cleaned)
    vocabulary = rules.vocabulary(SKILL_VOCABULARY)
    patterns = rules.patterns(CHART_PATTERNS)
    salary_counts, skill_stats = run_concurrently(
        spark,
        lambda: salary.count_salaries_by_experience(postings),
        lambda: materialize(
            aggregate_skill_stats(postings, patterns, ["experience_group"])
        ),
    )
    datasets, *_ = run_concurrently(
        spark,
        lambda: _publish_datasets(
            reports.chart_datasets(
                postings, salary_counts, skill_stats, vocabulary, patterns
            ),
            output,
        ),
        lambda: overwrite_table(
            salary.build_histogram(salary_counts), f"{output}/salary_histogram"
        ),
        lambda: publish_box_plot(postings, salary_counts, output),
        lambda: overwrite_table(
            skills.compute_share_by_experience(skill_stats, patterns),
            f"{output}/skill_share_by_experience",
        ),
    )
    return JobResult(datasets)


def publish_box_plot(
    postings: DataFrame, salary_counts: DataFrame, output: str
) -> DataFrame:
    """Write the box plot statistics and outlier postings, and return the statistics."""
    fences = salary.compute_quartiles_and_fences(salary_counts, EXPERIENCE_GROUPS)
    box_stats, _ = run_concurrently(
        postings.sparkSession,
        lambda: overwrite_table(
            salary.compute_box_plot_stats(salary_counts, fences),
            f"{output}/salary_box_numbers",
        ),
        lambda: overwrite_table(
            salary.find_outliers(postings, fences), f"{output}/salary_outliers"
        ),
    )
    return box_stats


def publish_dashboard(
    spark: SparkSession, cleaned: str, rules: RuleCatalog, output: str
) -> JobResult:
    """Write the dashboard metrics and full listing from a single snapshot of the cleaned table."""
    snapshot = read_cleaned(spark, cleaned)
    city_rules = rules.ladder(DASHBOARD_CITY_RULES)
    patterns = rules.patterns(DASHBOARD_PATTERNS)
    datasets, _ = run_concurrently(
        spark,
        lambda: _publish_datasets(
            reports.dashboard_datasets(snapshot, city_rules, patterns), output
        ),
        lambda: overwrite_table(
            reports.build_postings_table(snapshot), f"{output}/listing"
        ),
    )
    return JobResult(datasets)


def _publish_datasets(datasets: DataFrame, output: str) -> DataFrame:
    """Overwrite all datasets atomically, partitioned by dataset name."""
    return overwrite_table(datasets, f"{output}/datasets", partition_by=["dataset"])
