"""Skill, salary and geographic analysis jobs. Each writes three result tables as CSV."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from lokerlens.analytics import geography, salary, skills
from lokerlens.plans.clean import read_cleaned
from lokerlens.plans.outcome import JobResult, collect_report_rows
from lokerlens.rules import (
    CITY_PATTERNS,
    CITY_RULES,
    SALARY_PATTERNS,
    SKILL_VOCABULARY,
    RuleCatalog,
)
from lokerlens.session import run_concurrently, materialize
from lokerlens.sources.stored import overwrite_table

MAX_REPORTED_SKILLS = 10
MIN_REPORTED_SALARIES = 3


def analyse_skills(
    spark: SparkSession, cleaned: str, rules: RuleCatalog, output: str
) -> JobResult:
    """Write the skill matrices by experience and education, and the hard-to-soft skill ratio."""
    vocabulary = rules.vocabulary(SKILL_VOCABULARY)
    counts = materialize(skills.count_skills(read_cleaned(spark, cleaned), vocabulary))
    ranked = skills.top_skills_per_group(counts)
    top_skills, ratio, *_ = run_concurrently(
        spark,
        lambda: collect_report_rows(
            _sort_into_single_partition(ranked, "dimension", "group_name", "skill_rank")
        ),
        _make_write_action(
            skills.hard_soft_ratio(counts), f"{output}/hard_soft_ratio", "total"
        ),
        _make_write_action(
            skills.build_experience_matrix(counts),
            f"{output}/skill_experience_matrix",
            "total",
        ),
        _make_write_action(
            skills.build_education_matrix(counts),
            f"{output}/skill_education_matrix",
            "total",
        ),
    )
    return JobResult(ratio, {"top_skills": top_skills})


def analyse_salaries(
    spark: SparkSession, cleaned: str, rules: RuleCatalog, output: str
) -> JobResult:
    """Write salary statistics by experience group, minimum education and skill."""
    postings = read_cleaned(spark, cleaned)
    by_skill = salary.compute_skill_premium(postings, rules.patterns(SALARY_PATTERNS))
    by_group, by_skill, (coverage,) = run_concurrently(
        spark,
        lambda: materialize(salary.compute_pay_by_group(postings)),
        _make_write_action(by_skill, f"{output}/salary_by_skill", "salary_diff"),
        lambda: collect_report_rows(salary.salary_coverage(postings)),
    )

    def get_stats(dimension: str) -> DataFrame:
        groups = by_group.filter(col("dimension") == dimension).drop("dimension")
        return groups.withColumnRenamed("group_name", dimension)

    top_skills, *_ = run_concurrently(
        spark,
        lambda: collect_report_rows(
            by_skill.orderBy("diff_rank").limit(MAX_REPORTED_SKILLS)
        ),
        _make_write_action(
            get_stats("experience_group"),
            f"{output}/salary_by_experience",
            "avg_salary",
        ),
        _make_write_action(
            get_stats("education_min"), f"{output}/salary_by_education", "avg_salary"
        ),
    )
    return JobResult(by_group, {"coverage": coverage, "top_skills": top_skills})


def analyse_geography(
    spark: SparkSession, cleaned: str, rules: RuleCatalog, output: str
) -> JobResult:
    """Write posting counts and salaries per city, and the top skills of the largest cities."""
    postings = read_cleaned(spark, cleaned)
    city_rules = rules.ladder(CITY_RULES)
    top_skills = geography.top_city_skills(
        postings, city_rules, rules.patterns(CITY_PATTERNS)
    )
    city_stats, _ = run_concurrently(
        spark,
        lambda: materialize(geography.compute_city_stats(postings, city_rules)),
        lambda: overwrite_table(
            _sort_into_single_partition(top_skills, "city", "skill_rank"),
            f"{output}/top_city_skills",
            "csv",
        ),
    )
    salary_stats = city_stats.select("city", "avg_salary", "median_salary", "salaried")
    reportable = salary_stats.filter(col("salaried") >= MIN_REPORTED_SALARIES)
    salaries, *_ = run_concurrently(
        spark,
        lambda: collect_report_rows(
            _sort_into_single_partition(reportable, desc("avg_salary"), "city")
        ),
        _make_write_action(
            city_stats.select("city", "postings"),
            f"{output}/postings_per_city",
            "postings",
        ),
        _make_write_action(
            salary_stats.filter(col("salaried") > 0),
            f"{output}/salary_by_city",
            "avg_salary",
        ),
    )
    return JobResult(city_stats, {"salaries": salaries})


def _sort_into_single_partition(
    summary: DataFrame, *order_cols: Column | str
) -> DataFrame:
    """Sort a small summary (one row per rule-defined skill, city or group) into one partition."""
    return summary.repartition(1).sortWithinPartitions(*order_cols)


def _make_write_action(
    summary: DataFrame, path: str, order_col: str
) -> Callable[[], DataFrame]:
    """Return an action that writes a CSV sorted by ``order_col`` descending, then first column."""
    sorted_df = _sort_into_single_partition(
        summary, desc(order_col), summary.columns[0]
    )
    return lambda: overwrite_table(sorted_df, path, "csv")
