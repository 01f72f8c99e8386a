"""Posting volume, pay and skill demand by city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide

from lokerlens.analytics.common import (
    SALARY,
    aggregate_pay_totals,
    aggregate_skill_stats,
    with_mean_pay,
)
from lokerlens.analytics.salary import rounded_mean_and_median
from lokerlens.functions import numbers
from lokerlens.operators import quantiles
from lokerlens.operators.selection import top_n_per_group
from lokerlens.rules import OrderedRuleSet, SkillPatterns

TOP_CITIES = 5
TOP_SKILLS_PER_CITY = 8


def compute_city_stats(cleaned: DataFrame, city_rules: OrderedRuleSet) -> DataFrame:
    """Compute total and salaried posting counts, and mean and median salary, per city."""
    counts = quantiles.value_counts(cleaned, [city_rules.city()], SALARY)
    return (
        quantiles.rank_values(counts, ["city"])
        .groupBy("city")
        .agg(
            quantiles.row_count().alias("postings"),
            quantiles.value_count().alias("salaried"),
            *rounded_mean_and_median(),
        )
    )


def compute_platform_city_stats(
    cleaned: DataFrame, city_rules: OrderedRuleSet
) -> DataFrame:
    """Compute posting counts and mean pay per platform and city."""
    return with_mean_pay(
        aggregate_pay_totals(cleaned, ["source_platform", city_rules.city()])
    )


def top_city_skills(
    cleaned: DataFrame,
    city_rules: OrderedRuleSet,
    patterns: SkillPatterns,
    top_cities: int = TOP_CITIES,
    top_skills: int = TOP_SKILLS_PER_CITY,
) -> DataFrame:
    """Return the top skills in the cities with most postings, breaking ties by pattern order."""
    skill_stats = aggregate_skill_stats(
        cleaned.withColumn("city", city_rules.city()), patterns, ["city"]
    )
    # Every skill has a row for every city, so ranking per skill selects the same cities for each.
    top_city_stats = top_n_per_group(
        skill_stats, ["skill_no"], [desc("postings"), "city"], top_cities
    )
    requested_skills = top_city_stats.filter(col("holders") > 0)
    order_by = [desc("holders"), "skill_no"]
    return top_n_per_group(
        requested_skills, ["city"], order_by, top_skills, rank="skill_rank"
    ).select(
        "city",
        "skill_rank",
        "skill",
        col("holders").alias("postings"),
        numbers.percentage(col("holders"), col("postings")).alias("percentage"),
    )


def compute_skill_specialisation(
    cleaned: DataFrame, city_rules: OrderedRuleSet, patterns: SkillPatterns
) -> DataFrame:
    """Compute location quotients: a skill's share of a city's postings over its overall share."""
    skill_window = Window.partitionBy("skill")
    share = col("holders") / col("postings")
    overall_share = F.sum("holders").over(skill_window) / F.sum("postings").over(
        skill_window
    )
    return aggregate_skill_stats(
        cleaned.withColumn("city", city_rules.city()), patterns, ["city"]
    ).select(
        "city",
        "skill",
        col("postings").alias("city_postings"),
        "holders",
        share.alias("share"),
        try_divide(share, overall_share).alias("location_quotient"),
    )
