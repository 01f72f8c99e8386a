"""Numeric helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, struct, try_divide, when


def percentage(part: Column, whole: Column) -> Column:
    """Compute ``100 * part / whole`` for two counts, or null if ``whole`` is 0.

    The result is rounded half to even to one decimal place. Decimal arithmetic is used because a
    double cannot represent ties such as 37.45 exactly.
    """
    ratio = try_divide((part * 100).cast("decimal(19,0)"), whole.cast("decimal(19,0)"))
    return bround(ratio, 1).cast("double")


def total(counts: Column | str, where: Column | None = None) -> Column:
    """Sum ``counts`` over the rows matching ``where``, returning 0 instead of null if none do."""
    counts = col(counts) if isinstance(counts, str) else counts
    return coalesce(F.sum(counts if where is None else when(where, counts)), lit(0))


def report_line(section: str, item: Column | str, n: Column | int) -> Column:
    """Build a (section, item, n) struct for one row of an audit or profile report."""
    return struct(
        lit(section).alias("section"),
        lit(item).alias("item"),
        lit(n).cast("bigint").alias("n"),
    )
