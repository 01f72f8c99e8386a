"""Salary analytics: group statistics, skill premiums, distributions and peer comparisons.

Medians and quartiles are exact, and implausible values are not filtered out.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
)

from lokerlens.analytics.common import (
    ALL,
    SALARY,
    STRATUM_COLUMNS,
    aggregate_skill_stats,
)
from lokerlens.functions import numbers
from lokerlens.functions.offers import MILLION
from lokerlens.operators import quantiles
from lokerlens.operators.joins import look_up
from lokerlens.operators.selection import filter_without_pushdown
from lokerlens.rules import OrderedRuleSet, SkillPatterns
from lokerlens.session import materialize

MIN_HOLDERS = 3
HISTOGRAM_BINS = 20
IQR_MULTIPLIER = 1.5


def filter_salaried(cleaned: DataFrame) -> DataFrame:
    """Return postings with a non-null salary."""
    return filter_without_pushdown(cleaned, col(SALARY).isNotNull())


def salary_coverage(cleaned: DataFrame) -> DataFrame:
    """Return one row with the ``postings`` and ``salaried`` counts and the percentage salaried."""
    counts = cleaned.agg(count("*").alias("postings"), count(SALARY).alias("salaried"))
    return counts.withColumn(
        "percentage", numbers.percentage(col("salaried"), col("postings"))
    )


def rounded_mean_and_median() -> list[Column]:
    """Return the mean and median of ranked salary counts, rounded half to even to whole rupiah."""
    return [
        rint(quantiles.mean()).alias("avg_salary"),
        rint(quantiles.median()).alias("median_salary"),
    ]


def compute_pay_by_group(
    cleaned: DataFrame,
    dimensions: Sequence[str] = ("experience_group", "education_min"),
) -> DataFrame:
    """Compute mean and median pay of salaried postings per value of each of the ``dimensions``."""
    group_cols = ["dimension", "group_name"]
    unpivoted = filter_salaried(cleaned).unpivot(SALARY, list(dimensions), *group_cols)
    return (
        quantiles.rank_values(
            quantiles.value_counts(unpivoted, group_cols, SALARY), group_cols
        )
        .groupBy(*group_cols)
        .agg(*rounded_mean_and_median(), quantiles.value_count().alias("salaried"))
    )


def compute_skill_premium(
    cleaned: DataFrame, patterns: SkillPatterns, min_holders: int = MIN_HOLDERS
) -> DataFrame:
    """Compute mean pay with and without each skill, ranked by the difference."""
    count_with = col("salaried_holders")
    count_without = col("salaried") - count_with
    mean_with = try_divide("pay_with", count_with)
    mean_without = try_divide("pay_without", count_without)
    difference = rint(mean_with - mean_without) + 0.0
    row = struct(
        "skill",
        rint(mean_with).alias("avg_salary_with"),
        rint(mean_without).alias("avg_salary_without"),
        difference.alias("salary_diff"),
        count_with.alias("count_with"),
        count_without.alias("count_without"),
    )
    # There is only one row per skill in the pattern set, so they can be ranked in a single array.
    sorted_rows = sort_array(
        collect_list(struct(difference.isNull(), 0.0 - difference, row.alias("line")))
    )
    return (
        aggregate_skill_stats(filter_salaried(cleaned), patterns)
        .filter(count_with >= min_holders)
        .agg(sorted_rows["line"].alias("lines"))
        .select(posexplode("lines").alias("at", "line"))
        .select("line.*", (col("at") + 1).alias("diff_rank"))
    )


def compute_adjusted_skill_premium(
    cleaned: DataFrame,
    city_rules: OrderedRuleSet,
    patterns: SkillPatterns,
    min_holders: int = MIN_HOLDERS,
) -> DataFrame:
    """Compute each skill's pay premium, stratified by city, experience and education.

    Uses only strata with postings both with and without the skill, weighted by the count with it.
    """
    count_with = col("salaried_holders")
    count_without = col("salaried") - count_with
    with_city = filter_salaried(cleaned).withColumn("city", city_rules.city())
    return (
        aggregate_skill_stats(with_city, patterns, STRATUM_COLUMNS)
        .filter((count_with > 0) & (count_without > 0))
        .groupBy("skill")
        .agg(
            count("*").alias("strata"),
            F.sum(count_with).alias("holders"),
            (F.sum("pay_with") / F.sum(count_with)).alias("avg_salary_with"),
            (
                F.sum(col("pay_without") / count_without * count_with)
                / F.sum(count_with)
            ).alias("avg_salary_peers"),
        )
        .filter(col("holders") >= min_holders)
        .withColumn("premium_ratio", try_divide("avg_salary_with", "avg_salary_peers"))
    )


def count_salaries_by_experience(cleaned: DataFrame) -> DataFrame:
    """Count each salary value per experience group, as input for the histogram and box plot."""
    return materialize(
        quantiles.value_counts(filter_salaried(cleaned), ["experience_group"], SALARY)
    )


def build_histogram(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build equal-width bins over the full range of salary ``counts``. The last bin is closed."""
    value = col("value")
    is_finite = F.abs(value) < math.inf
    min_value, max_value = (
        counts.filter(is_finite).agg(F.min(value), F.max(value)).first()
    )
    edges = _bin_edges(min_value or 0.0, max_value or 0.0, bins)
    at_or_above_edge = [
        lit(True),
        *(value >= _ceil_to_double(edge) for edge in edges[1:-1]),
        lit(False),
    ]
    bin_rows = (
        struct(
            lit(i + 1).alias("bin_no"),
            lit(float(edges[i] / MILLION)).alias("lower_millions"),
            lit(float(edges[i + 1] / MILLION)).alias("upper_millions"),
            numbers.total(
                "n", where=at_or_above_edge[i] & ~at_or_above_edge[i + 1]
            ).alias("postings"),
        )
        for i in range(bins)
    )
    histogram = counts.agg(when(count("*") > 0, array(*bin_rows)).alias("bins"))
    return histogram.select(inline("bins"))


def compute_quartiles_and_fences(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute quartiles and IQR outlier fences for each experience group in ``groups``."""
    group_counts = counts.filter(col("experience_group").isin(*groups))
    fence_offset = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return materialize(
        quantiles.rank_values(group_counts, ["experience_group"])
        .groupBy("experience_group")
        .agg(
            quantiles.quantile(0.25).alias("q1"),
            quantiles.median().alias("median"),
            quantiles.quantile(0.75).alias("q3"),
        )
        .withColumns(
            {
                "low_fence": col("q1") - fence_offset,
                "high_fence": col("q3") + fence_offset,
            }
        )
    )


def compute_box_plot_stats(counts: DataFrame, fences: DataFrame) -> DataFrame:
    """Compute box plot stats in millions per experience group. ``fences`` has one row per group."""
    value = col("value")
    low = col("low_fence")
    high = col("high_fence")
    stats = {
        "whisker_low": least(F.min(when(value >= low, value)), F.min("q1")),
        "q1": F.min("q1"),
        "median": F.min("median"),
        "q3": F.min("q3"),
        "whisker_high": greatest(F.max(when(value <= high, value)), F.min("q3")),
    }
    return (
        counts.join(broadcast(fences), "experience_group")
        .groupBy("experience_group")
        .agg(
            numbers.total("n").alias("salaried"),
            *((stat / MILLION).alias(name) for name, stat in stats.items()),
            numbers.total("n", where=~value.between(low, high)).alias("outliers"),
        )
    )


def find_outliers(cleaned: DataFrame, fences: DataFrame) -> DataFrame:
    """Return postings whose salary is outside the ``fences`` of their experience group."""
    return (
        filter_salaried(cleaned)
        .join(broadcast(fences), "experience_group")
        .filter(~col(SALARY).between(col("low_fence"), col("high_fence")))
        .select("row_id", "experience_group", col(SALARY).alias("salary"))
    )


def cube(cleaned: DataFrame, city_rules: OrderedRuleSet) -> DataFrame:
    """Compute pay benchmarks by city, experience and education, with all subtotals."""
    base_counts = quantiles.value_counts(
        cleaned.withColumn("city", city_rules.city()), STRATUM_COLUMNS, SALARY
    )
    # Derive subtotals by exploding the pre-aggregated counts rather than the postings.
    for name in STRATUM_COLUMNS:
        base_counts = base_counts.withColumn(name, explode(array(name, lit(ALL))))
    counts = base_counts.groupBy(*STRATUM_COLUMNS, "value").agg(F.sum("n").alias("n"))
    return (
        quantiles.rank_values(counts, STRATUM_COLUMNS)
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            quantiles.row_count().alias("postings"),
            quantiles.value_count().alias("salaried"),
            quantiles.mean().alias("avg_salary"),
            quantiles.quantile(0.25).alias("p25"),
            quantiles.median().alias("median_salary"),
            quantiles.quantile(0.75).alias("p75"),
        )
    )


def rank_within_peer_group(cleaned: DataFrame, city_rules: OrderedRuleSet) -> DataFrame:
    """Compute each salary's percent rank and median ratio within its city and experience group."""
    peer_cols = ["city", "experience_group"]
    salaries = materialize(
        filter_salaried(cleaned).select(
            "row_id", city_rules.city(), "experience_group", col(SALARY).alias("value")
        )
    )
    ranked = quantiles.rank_values(
        quantiles.value_counts(salaries, peer_cols, "value"), peer_cols
    )
    # Safe to broadcast: the rules enumerate all cities and experience groups, bounding the size.
    medians = ranked.groupBy(*peer_cols).agg(quantiles.median().alias("peer_median"))
    peer_stats = ranked.join(broadcast(medians), peer_cols)
    return look_up(salaries, peer_stats, [*peer_cols, "value"]).select(
        "row_id",
        *peer_cols,
        col("value").alias("salary"),
        col("total").alias("peers"),
        coalesce(try_divide("preceding", col("total") - 1), lit(0.0)).alias(
            "share_below"
        ),
        "peer_median",
        try_divide("value", "peer_median").alias("median_ratio"),
    )


def _bin_edges(min_value: float, max_value: float, bins: int) -> list[Fraction]:
    """Return exact bin edges. Equal bounds give a range of one million centred on that value."""
    margin = MILLION // 2 if min_value == max_value else 0
    start = Fraction(min_value) - margin
    end = Fraction(max_value) + margin
    return [start + (end - start) * step / bins for step in range(bins + 1)]


def _ceil_to_double(edge: Fraction) -> float:
    """Return the smallest double >= ``edge``, so comparisons against it are exact."""
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)
