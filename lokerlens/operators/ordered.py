"""Running totals and run-length encoding for groups too large for one task.

A window function sends an entire group to one task. Here the rows are first range-partitioned by
(group, order) into blocks of similar size, so a large group spans many blocks. Windows run within
each block, and a summary of a few rows per block corrects groups that cross block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lokerlens.session import materialize


def running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Sum ``weight`` per group over earlier rows (``preceding``) and over all rows (``total``).

    ``group_cols`` must be non-null, and ``order_cols`` must uniquely identify rows within a group.
    """
    weighted = df.withColumn("_weight", weight.cast("bigint"))
    blocks = materialize(_range_partition(weighted, group_cols, order_cols))

    group_window = Window.partitionBy(*group_cols)
    weights = col("_weight")
    offsets = (
        blocks.groupBy(*group_cols, "_block")
        .agg(F.sum(weights).alias("_weight"))
        .select(
            *group_cols,
            "_block",
            (F.sum(weights).over(group_window.orderBy("_block")) - weights).alias(
                "_earlier"
            ),
            (F.sum(weights).over(group_window) - weights).alias("_others"),
        )
        .filter(col("_others") != 0)
    )

    block_window = Window.partitionBy(*group_cols, "_block")
    running_window = block_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Only a block's first and last groups can span blocks, so at most two rows each are broadcast.
    return (
        blocks.join(broadcast(offsets), [*group_cols, "_block"], "left")
        .withColumns(
            {
                "preceding": F.sum(weights).over(running_window)
                - weights
                + coalesce("_earlier", lit(0)),
                "total": F.sum(weights).over(block_window)
                + coalesce("_others", lit(0)),
            }
        )
        .drop("_block", "_weight", "_earlier", "_others")
    )


def value_runs(
    df: DataFrame, group_col: str, time_col: str, id_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of equal ``value_cols`` in each group, ordered by (time_col, id_col).

    Each run has the group's ``lowest_row_id``, a 1-based ``run_no``, the ``value_cols``, its start
    time (``starts``), the next run's start time or null (``ends``), and its ``length`` in rows.
    """
    blocks = _range_partition(
        df.select(
            col(group_col).alias("group"),
            col(time_col).alias("starts"),
            col(id_col).alias("row_id"),
            struct(*value_cols).alias("value"),
        ),
        ["group"],
        ["starts", "row_id"],
    )
    runs = materialize(_runs_in_blocks(blocks))
    # Both broadcast tables are bounded by two groups per block and two runs for each of them.
    boundary_groups = runs.groupBy("_block").agg(
        explode(array(F.min("group"), F.max("group"))).alias("group")
    )
    candidate_runs = runs.join(
        broadcast(boundary_groups.select("group")), "group", "left_semi"
    )
    boundary_runs = materialize(
        _number_runs_across_blocks(candidate_runs.filter("is_outer"))
    )

    merged_runs = boundary_runs.groupBy(
        "group", "lowest_row_id", "run_no", "value"
    ).agg(
        F.min("starts").alias("starts"),
        max_by("ends", "_block").alias("ends"),
        F.sum("length").alias("length"),
    )
    offsets = boundary_runs.filter(col("run_in_block") == 1).select(
        "group", "_block", "lowest_row_id", (col("run_no") - 1).alias("shift")
    )
    interior_runs = (
        runs.join(broadcast(offsets), ["group", "_block"], "left")
        .filter(col("shift").isNull() | ~col("is_outer"))
        .withColumns(
            {
                "lowest_row_id": coalesce("lowest_row_id", "lowest_in_block"),
                "run_no": col("run_in_block") + coalesce("shift", lit(0)),
            }
        )
    )
    columns = ["lowest_row_id", "run_no", "value.*", "starts", "ends", "length"]
    return interior_runs.select(*columns).unionByName(merged_runs.select(*columns))


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition by the group and order columns, and add the partition ID as ``_block``.

    Spark resamples the range boundaries for each job, so materialize any result that is reused.
    """
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_block", spark_partition_id()
    )


def _runs_in_blocks(blocks: DataFrame) -> DataFrame:
    """Find the runs in each block; ``is_outer`` flags a group's first and last run in the block."""
    ordered_window = Window.partitionBy("group", "_block").orderBy("starts", "row_id")
    block_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = blocks.withColumns(
        {
            "opens": ~col("value").eqNullSafe(lag("value").over(ordered_window)),
            "position": row_number().over(ordered_window),
            "past_end": count("*").over(block_window) + 1,
            "lowest_in_block": F.min("row_id").over(block_window),
        }
    ).filter("opens")
    next_position = lead("position").over(ordered_window)
    return run_starts.withColumns(
        {
            "run_in_block": row_number().over(ordered_window),
            "ends": lead("starts").over(ordered_window),
            "length": coalesce(next_position, "past_end") - col("position"),
            "is_outer": (col("position") == 1) | next_position.isNull(),
        }
    ).drop("row_id", "opens", "position", "past_end")


def _number_runs_across_blocks(boundary_runs: DataFrame) -> DataFrame:
    """Assign the final ``run_no`` to boundary runs; fragments of a split run share one number."""
    group_window = Window.partitionBy("group")
    ordered_window = group_window.orderBy("_block", "run_in_block")
    run = col("run_in_block")
    new_run_count = (
        when(run > 1, run - 1).when(
            col("value") == lag("value").over(ordered_window), 0
        )
    ).otherwise(1)
    return boundary_runs.withColumn("runs_opened", new_run_count).withColumns(
        {
            "run_no": F.sum("runs_opened").over(ordered_window),
            "ends": coalesce("ends", lead("starts").over(ordered_window)),
            "lowest_row_id": F.min("lowest_in_block").over(group_window),
        }
    )
