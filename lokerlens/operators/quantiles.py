"""Exact quantiles and ranks for groups of any size.

Spark's built-in exact percentile buffers a group's values in one task's memory. This module first
computes value counts and ranks them with a distributed running total, so that a quantile becomes
an ordinary aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, try_divide, when

from lokerlens.functions import numbers
from lokerlens.operators.ordered import running_total


def value_counts(
    df: DataFrame, group_cols: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per group, including nulls."""
    return df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        count("*").alias("n")
    )


def rank_values(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the counts of smaller (``preceding``) and of all (``total``) non-null values per group.

    Group the result by ``group_cols`` again to apply the aggregates below.
    """
    weight = when(col("value").isNotNull(), col("n")).otherwise(0)
    return running_total(counts, group_cols, ["value"], weight)


def row_count() -> Column:
    """Return the number of rows, including those with a null value."""
    return numbers.total("n")


def value_count() -> Column:
    """Return the number of non-null values."""
    return numbers.total("n", where=col("value").isNotNull())


def mean() -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return try_divide(F.sum(col("value") * col("n")), value_count())


def quantile(share: float) -> Column:
    """Return the interpolated value at sorted index ``share * (count - 1)``, or null if empty."""
    position = (col("total") - 1) * share
    lower, upper = (
        F.max(when(col("preceding") <= round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def median() -> Column:
    """Return the interpolated median of the non-null values, or null if there are none."""
    return quantile(0.5)
