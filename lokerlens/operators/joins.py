"""Join helpers for tables with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# The bitmap stores one 64-bit word per row, which caps it at about two million rows.
_BITMAP_BITS = 1 << 27


def look_up(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with one row per key.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small at runtime, and otherwise
    splits the skewed partitions of ``rows`` across tasks. Splitting requires both sides to read
    directly from a shuffle, which is not the case when ``table`` was just aggregated by the join
    key. Also joining on the key's hash forces a new shuffle on both sides. Unless the session is
    configured otherwise, skewed partitions are split even if that adds a downstream shuffle.
    """
    if rows.sparkSession.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        rows.sparkSession.conf.set(_FORCE_SKEW_JOIN_CONF, "true")
    hashed_dfs = (df.withColumn("_route", F.hash(*key)) for df in (rows, table))
    return DataFrame.join(*hashed_dfs, [*key, "_route"], how).drop("_route")


def prefilter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, key_col: Column
) -> DataFrame:
    """Drop most ``rows`` whose integer ``key_col`` is not in ``keys_df``, without shuffling them.

    The keys are broadcast as a bitmap of bounded size. Matching rows are always retained, but false
    positives occur once the key range exceeds the bitmap size, so an exact filter must follow.
    """
    bit_index = pmod(key_col, lit(_BITMAP_BITS))
    word_index = shiftright(bit_index, 6)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi")
