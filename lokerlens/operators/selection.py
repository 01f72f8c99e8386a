"""Row selection: filtering on computed columns, deduplication by key and top N per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

Columns = Sequence[Column | str]


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    Spark pushes an ordinary filter below a projection by inlining the column's expression at every
    reference. For parsed text, this multiplies the cost without pruning any data. Exploding an
    array of at most one element selects the same rows and is not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(1))))).drop(
        "_kept"
    )


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns in a separate plan node that Spark does not collapse into the next one.

    Use this for Python UDF arguments built from nested higher-order array functions, because Spark
    cannot plan a UDF call that contains such an expression.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(computed)))


def top_n_per_group(
    rows: DataFrame,
    group_cols: Columns,
    order_cols: Columns,
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark also applies limits of up to 1,000 before the shuffle (a partial WindowGroupLimit), so
    each task shuffles at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn(rank, row_number).filter(col(rank) <= limit)


def deduplicate_by_key(
    rows: DataFrame, key_cols: Columns, order_cols: Columns
) -> DataFrame:
    """Return the first row per key. See :func:`top_n_per_group` for why hot keys cause no skew."""
    return top_n_per_group(rows, key_cols, order_cols, limit=1, rank="_position").drop(
        "_position"
    )
