"""Constants and transformations shared by the analytics modules."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, explode, try_divide, when

from lokerlens.functions import arrays, numbers
from lokerlens.rules import SkillPatterns

SALARY = "salary_avg_numeric"
ALL = "(all)"
PAY_TOTAL_COLUMNS = ("postings", "salaried", "pay")

# Stratification columns: pay is comparable between postings that match on all of them.
STRATUM_COLUMNS = ("city", "experience_group", "education_min")

# Categories listed explicitly in reports, in ascending order.
EXPERIENCE_GROUPS = ("Fresh Graduate", "Junior", "Mid", "Senior")
EDUCATION_LEVELS = ("SMA/SMK", "D3", "S1", "S2")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_dimension_df(
    spark: SparkSession, name: str, values: Iterable[str]
) -> DataFrame:
    """Create one row per value, so reports can include ``values`` that have no postings."""
    return spark.range(1, numPartitions=1).select(
        explode(arrays.string_array(values)).alias(name)
    )


def aggregate_skill_stats(
    postings: DataFrame, patterns: SkillPatterns, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts and pay per group and skill in one scan, including unmatched skills.

    ``postings`` and ``salaried`` count the whole group; ``holders`` and ``salaried_holders`` count
    postings that mention the skill. ``pay_with`` and ``pay_without`` sum salaries with and without
    it. Postings are pre-aggregated by skill set before being exploded to one row per skill.
    """
    skill_indices = arrays.collection_literal(
        list(range(len(patterns.skills))), "array<int>"
    )
    has_skill = array_contains("held_skills", col("skill_no"))
    pay = col("pay")
    return (
        aggregate_pay_totals(
            postings,
            [*group_cols, patterns.numbers_in("job_requirements").alias("held_skills")],
        )
        .withColumn("skill_no", explode(skill_indices))
        .groupBy(*group_cols, "skill_no")
        .agg(
            numbers.total("postings").alias("postings"),
            numbers.total("salaried").alias("salaried"),
            numbers.total("postings", where=has_skill).alias("holders"),
            numbers.total("salaried", where=has_skill).alias("salaried_holders"),
            F.sum(when(has_skill, pay)).alias("pay_with"),
            F.sum(when(~has_skill, pay)).alias("pay_without"),
        )
        .withColumn("skill", patterns.label("skill_no"))
    )


def aggregate_pay_totals(
    postings: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Compute additive metrics per group: ``postings``, ``salaried`` and total ``pay``."""
    return postings.groupBy(*group_cols).agg(
        count("*").alias("postings"),
        count(SALARY).alias("salaried"),
        F.sum(SALARY).alias("pay"),
    )


def merge_pay_totals(
    totals: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Sum partial results of :func:`aggregate_pay_totals` by ``group_cols``."""
    sums = (F.sum(name).alias(name) for name in PAY_TOTAL_COLUMNS)
    return totals.groupBy(*group_cols).agg(*sums)


def with_mean_pay(totals: DataFrame) -> DataFrame:
    """Replace the ``pay`` sum from :func:`aggregate_pay_totals` with ``avg_salary``."""
    return totals.withColumn("avg_salary", try_divide("pay", "salaried")).drop("pay")
