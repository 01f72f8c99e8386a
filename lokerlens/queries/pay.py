"""Salary analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from lokerlens.analytics import salary, sketches, trends
from lokerlens.analytics.common import EXPERIENCE_GROUPS, SALARY
from lokerlens.plans import analyse, report
from lokerlens.queries.inputs import QueryInputs
from lokerlens.rules import SALARY_PATTERNS
from lokerlens.session import materialize, unique_work_dir


def salary_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return salaries by experience group and by education; also write them by skill."""
    inputs = QueryInputs(spark, folder)
    output = unique_work_dir(spark, "salaries")
    return analyse.analyse_salaries(
        spark, inputs.stored_cleaned(), inputs.rules, output
    ).table


def salary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of the cleaned postings include a salary."""
    return salary.salary_coverage(QueryInputs(spark, folder).cleaned())


def salary_skill_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean salary with and without each skill, ranked by the difference."""
    inputs = QueryInputs(spark, folder)
    return salary.compute_skill_premium(
        inputs.cleaned(), inputs.rules.patterns(SALARY_PATTERNS)
    )


def skill_premium_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each skill's salary premium, controlling for city, seniority and education."""
    inputs = QueryInputs(spark, folder)
    patterns = inputs.rules.patterns(SALARY_PATTERNS)
    return salary.compute_adjusted_skill_premium(
        inputs.cleaned(), inputs.cities(), patterns
    )


def salary_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a 20-bin histogram of advertised salaries."""
    return salary.build_histogram(
        salary.count_salaries_by_experience(QueryInputs(spark, folder).cleaned())
    )


def salary_box_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return quartiles, whiskers and outlier counts per experience group; write the outliers."""
    salaried = _load_postings_with_salary(spark, folder)
    salary_counts = salary.count_salaries_by_experience(salaried)
    return report.publish_box_plot(
        salaried, salary_counts, unique_work_dir(spark, "box-plot")
    )


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return postings with a salary outside the box plot fences for their experience group."""
    salaried = _load_postings_with_salary(spark, folder)
    fences = salary.compute_quartiles_and_fences(
        salary.count_salaries_by_experience(salaried), EXPERIENCE_GROUPS
    )
    return salary.find_outliers(salaried, fences)


def salary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of salary benchmarks by city, experience and education, including subtotals."""
    inputs = QueryInputs(spark, folder)
    return salary.cube(inputs.cleaned(), inputs.cities())


def salary_peer_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each salary within its city and experience group."""
    inputs = QueryInputs(spark, folder)
    return salary.rank_within_peer_group(inputs.cleaned(), inputs.cities())


def salary_index_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each month's typical salary and a salary index adjusted for changes in job mix."""
    inputs = QueryInputs(spark, folder)
    return trends.compute_monthly_pay_index(inputs.cleaned(), inputs.cities())


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate salary percentiles per city and overall."""
    inputs = QueryInputs(spark, folder)
    return sketches.estimate_salary_percentiles(inputs.cleaned(), inputs.cities())


def _load_postings_with_salary(spark: SparkSession, folder: str) -> DataFrame:
    salaried = salary.filter_salaried(QueryInputs(spark, folder).cleaned())
    return materialize(salaried.select("row_id", "experience_group", SALARY))
