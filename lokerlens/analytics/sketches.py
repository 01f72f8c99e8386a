"""Approximate aggregations using bounded-size sketches, for when exact results cost too much."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    spark_partition_id,
)

from lokerlens.analytics.common import ALL, SALARY
from lokerlens.analytics.salary import filter_salaried
from lokerlens.functions import dates, text
from lokerlens.operators.selection import filter_without_pushdown
from lokerlens.rules import OrderedRuleSet

PERCENTILES = (10, 25, 50, 75, 90)
RANK_ERROR = 0.001

# 2^14 HyperLogLog registers give a standard error of 0.8% in about 8 KB.
DISTINCT_PRECISION = 14

MIN_PHRASE_SHARE = 0.001

_MERGE_TASKS = 64


def estimate_salary_percentiles(
    cleaned: DataFrame,
    city_rules: OrderedRuleSet,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate pay percentiles per city and overall, within relative rank error ``RANK_ERROR``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        filter_salaried(cleaned)
        .select(SALARY, explode(array(city_rules.city(), lit(ALL))).alias("city"))
        .groupBy("city")
        .agg(
            count("*").alias("salaried"),
            percentile_approx(SALARY, probabilities, math.ceil(1 / RANK_ERROR)).alias(
                "salaries"
            ),
        )
        .select("city", "salaried", posexplode("salaries").alias("at", "salary"))
        .select(
            "city",
            get(lit(list(percentiles)), "at").alias("percentile"),
            "salaried",
            "salary",
        )
    )


def build_company_sketches(cleaned: DataFrame, city_rules: OrderedRuleSet) -> DataFrame:
    """Count postings and build an HLL ``sketch`` of company names per city and collection month."""
    month = dates.utc_month("collected_at").alias("collected_month")
    return (
        filter_without_pushdown(cleaned, col("company_name").isNotNull())
        .groupBy(city_rules.city(), month)
        .agg(
            count("*").alias("postings"),
            hll_sketch_agg("company_name", DISTINCT_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_companies(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct employers per city and month, with all totals."""
    group_cols = ["city", "collected_month"]
    return (
        sketches.cube(*group_cols)
        .agg(
            F.sum("postings").alias("postings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("companies"),
        )
        .fillna(ALL, group_cols)
    )


def find_frequent_phrases(
    cleaned: DataFrame, min_share: float = MIN_PHRASE_SHARE
) -> DataFrame:
    """Find bigrams that make up at least ``min_share`` of all bigrams in the job requirements.

    Tasks shuffle a frequent-items sketch instead of every rare bigram. The count error is at most
    10% of the threshold and the reporting cutoff is 90% of it, so no bigram at the threshold is
    missed and none below 80% of it is reported.
    """
    max_error = min_share / 10
    # A sketch with m counters has an error of at most 3.5 / m of the total count.
    num_counters = lit(math.ceil(3.5 / max_error))
    top_k = lit(math.ceil(1 / (min_share - 2 * max_error)))

    tokens = col("tokens")
    phrases = (
        cleaned.select(text.tokens("job_requirements").alias("tokens"))
        .select("tokens", posexplode_outer(tokens).alias("at", "token"))
        .filter(col("at") > 0)
        .select(concat_ws(" ", get(tokens, col("at") - 1), "token").alias("phrase"))
    )
    sketch = call_function("approx_top_k_accumulate", col("phrase"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    # Merge in two stages so the final task does not read one sketch per input partition.
    return (
        phrases.groupBy((spark_partition_id() % _MERGE_TASKS).alias("merger"))
        .agg(sketch.alias("sketch"), count("*").alias("phrases"))
        .groupBy(lit(ALL))
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("phrases").alias("total_phrases"),
        )
        .select(inline("top").alias("phrase", "occurrences"), "total_phrases")
        .filter(col("occurrences") >= col("total_phrases") * (min_share - max_error))
    )
