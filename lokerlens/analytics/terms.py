"""Term analysis of job requirements: token frequencies, top skill terms and emerging terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    desc,
    explode,
    try_divide,
    unix_date,
)

from lokerlens.functions import dates, numbers, text
from lokerlens.operators.selection import top_n_per_group, filter_without_pushdown
from lokerlens.rules import Vocabulary
from lokerlens.session import materialize

TOP_TERMS = 20

RECENT_DAYS = 28
MIN_RECENT_POSTINGS = 3
MIN_GROWTH = 2


def token_counts(cleaned: DataFrame) -> DataFrame:
    """Count token occurrences across all requirement texts, including repeats within a posting."""
    return (
        cleaned.select(explode(text.tokens("job_requirements")).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )


def get_top_terms(
    cleaned: DataFrame, vocabulary: Vocabulary, limit: int = TOP_TERMS
) -> DataFrame:
    """Return the ``limit`` most frequent vocabulary terms for each skill type."""
    token = col("token")
    mentions = (
        token_counts(cleaned)
        .filter(token.isin(vocabulary.terms))
        .withColumns({"skill_type": vocabulary.skill_type(token), "term": token})
    )
    order = [desc("occurrences"), "term"]
    ranked = top_n_per_group(mentions, ["skill_type"], order, limit, rank="skill_rank")
    return ranked.select("skill_type", "skill_rank", "term", "occurrences")


def find_emerging_terms(
    cleaned: DataFrame,
    vocabulary: Vocabulary,
    recent_days: int = RECENT_DAYS,
    min_recent_postings: int = MIN_RECENT_POSTINGS,
    min_growth: int = MIN_GROWTH,
) -> DataFrame:
    """Find out-of-vocabulary tokens whose share of postings rose in the last days of collection.

    The earlier share uses add-one smoothing, so previously unseen terms have finite growth.
    """
    day = col("day")
    token = col("token")
    n = col("count")
    # Append a null sentinel token to each posting so the same aggregation yields daily totals.
    tokens = array_append(
        array_distinct(text.tokens(text.or_empty("job_requirements"))), None
    )
    daily_counts = materialize(
        cleaned.withColumn("day", unix_date(dates.utc_day("collected_at")))
        .select(day, explode(tokens).alias("token"))
        .groupBy(day, token)
        .count()
    )
    daily_totals = daily_counts.filter(token.isNull())
    (last_day,) = daily_totals.agg(F.max(day)).first()
    is_recent = day > (last_day or 0) - recent_days
    period_aggs = [
        numbers.total(n, where=is_recent).alias("recent_postings"),
        numbers.total(n, where=~is_recent).alias("earlier_postings"),
    ]
    recent_total, earlier_total = daily_totals.agg(*period_aggs).first()
    counts = daily_counts.groupBy(token).agg(*period_aggs)

    # The numerator and denominator are integers, so the threshold comparison is exact.
    numerator = col("recent_postings").cast("decimal(18,0)") * (earlier_total + 1)
    denominator = (col("earlier_postings") + 1).cast("decimal(18,0)") * recent_total
    is_emerging = (
        (col("recent_postings") >= min_recent_postings)
        & (numerator >= denominator * min_growth)
        & token.rlike("[a-z]")
        & ~token.isin(vocabulary.terms)
    )
    growth = try_divide(numerator.cast("double"), denominator.cast("double"))
    return filter_without_pushdown(counts, is_emerging).withColumn("growth", growth)
