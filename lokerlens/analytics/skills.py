"""Skill demand by experience group and education level."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lokerlens.analytics.common import (
    EDUCATION_LEVELS,
    EXPERIENCE_GROUPS,
    create_dimension_df,
)
from lokerlens.functions import arrays, numbers
from lokerlens.operators.selection import top_n_per_group
from lokerlens.rules import UNKNOWN, SkillPatterns, Vocabulary
from lokerlens.schemas import HARD_SKILL, SOFT_SKILL

TOP_SKILLS = 10

# Pivot values for the two skill matrices.
EXPERIENCE_COLUMNS = (*EXPERIENCE_GROUPS, UNKNOWN)
EDUCATION_COLUMNS = ("Apa Saja", "SD", *EDUCATION_LEVELS, UNKNOWN)


def posting_skills(cleaned: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per posting and vocabulary skill found in its requirements."""
    skills = explode(vocabulary.terms_in("job_requirements"))
    return cleaned.withColumn("skill", skills).select(
        "row_id",
        "skill",
        vocabulary.skill_type(col("skill")).alias("skill_type"),
        "experience_group",
        "education_min",
    )


def count_skills(cleaned: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count ``postings`` per skill, experience group and education level.

    The rules bound the size of this table, and the other analyses here are derived from it.
    """
    return (
        posting_skills(cleaned, vocabulary)
        .groupBy("skill", "experience_group", "education_min")
        .agg(count("*").alias("postings"))
        .withColumn("skill_type", vocabulary.skill_type(col("skill")))
    )


def top_skills_per_group(counts: DataFrame, limit: int = TOP_SKILLS) -> DataFrame:
    """Return the most requested skills for each known experience group and education level."""
    known_groups = {
        "experience_group": EXPERIENCE_GROUPS,
        "education_min": EDUCATION_LEVELS,
    }
    is_known_group = arrays.any_of(
        (col("dimension") == dimension) & col("group_name").isin(*names)
        for dimension, names in known_groups.items()
    )
    group_cols = ["dimension", "group_name"]
    group_counts = (
        counts.unpivot(["skill", "postings"], list(known_groups), *group_cols)
        .filter(is_known_group)
        .groupBy(*group_cols, "skill")
        .agg(F.sum("postings").alias("postings"))
    )
    ranked = top_n_per_group(
        group_counts, group_cols, [desc("postings"), "skill"], limit, "skill_rank"
    )
    return ranked.select(*group_cols, "skill_rank", "skill", "postings")


def build_experience_matrix(counts: DataFrame) -> DataFrame:
    """Pivot posting counts per skill into one column per experience group."""
    return _pivot_skill_counts(counts, "experience_group", EXPERIENCE_COLUMNS)


def build_education_matrix(counts: DataFrame) -> DataFrame:
    """Pivot posting counts per skill into one column per minimum education level."""
    return _pivot_skill_counts(counts, "education_min", EDUCATION_COLUMNS)


def hard_soft_ratio(counts: DataFrame) -> DataFrame:
    """Compute hard and soft skill mention counts and percentages per experience group.

    If either type has no mentions in any group, the percentages are uninformative and left null.
    """

    def count_mentions(skill_type: str) -> Column:
        return numbers.total("postings", where=col("skill_type") == skill_type)

    hard = col("hard_skill")
    soft = col("soft_skill")
    group_counts = counts.groupBy("experience_group").agg(
        count_mentions(HARD_SKILL).alias("hard_skill"),
        count_mentions(SOFT_SKILL).alias("soft_skill"),
    )
    collected_groups = group_counts.agg(
        collect_list(struct("*")).alias("groups"),
        ((F.sum(hard) > 0) & (F.sum(soft) > 0)).alias("has_both"),
    )
    denominator = when(col("has_both"), hard + soft)
    return collected_groups.select(inline("groups"), "has_both").select(
        *group_counts.columns,
        (hard + soft).alias("total"),
        numbers.percentage(hard, denominator).alias("hard_pct"),
        numbers.percentage(soft, denominator).alias("soft_pct"),
    )


def compute_share_by_experience(
    skill_stats: DataFrame, patterns: SkillPatterns
) -> DataFrame:
    """Compute each skill's share of postings per known experience group, zero-filling gaps.

    ``skill_stats`` holds the skill statistics aggregated by experience group.
    """
    groups = create_dimension_df(
        skill_stats.sparkSession, "experience_group", EXPERIENCE_GROUPS
    )
    grid = groups.withColumn("skill", explode(arrays.string_array(patterns.labels)))
    percentage = numbers.percentage(col("holders"), col("group_postings"))
    return (
        grid.unionByName(skill_stats, allowMissingColumns=True)
        .groupBy("experience_group", "skill")
        .agg(
            numbers.total("postings").alias("group_postings"),
            numbers.total("holders").alias("holders"),
            bool_or(col("postings").isNull()).alias("is_on_grid"),
        )
        .filter("is_on_grid")
        .drop("is_on_grid")
        .withColumn("percentage", coalesce(percentage, lit(0.0)))
    )


def _pivot_skill_counts(
    counts: DataFrame, dimension: str, values: Sequence[str]
) -> DataFrame:
    pivot_exprs = (
        numbers.total("postings", where=col(dimension) == value).alias(
            re.sub(r"\W", "_", value.lower())
        )
        for value in values
    )
    return counts.groupBy("skill").agg(
        *pivot_exprs, numbers.total("postings").alias("total")
    )
