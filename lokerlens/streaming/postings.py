"""Streaming jobs over raw postings: cleaning, skill demand and per-city metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    floor,
    lit,
    log10,
    sequence,
    unix_micros,
)

from lokerlens import cleaning
from lokerlens.analytics import common
from lokerlens.functions import dates, offers, postings
from lokerlens.plans.clean import cleaned_table_path, read_cleaned
from lokerlens.rules import DASHBOARD_CITY_RULES, DASHBOARD_PATTERNS, RuleCatalog
from lokerlens.schemas import CLEANED_FIELDS, RAW_POSTING
from lokerlens.session import materialize
from lokerlens.sources.stored import StoredTable
from lokerlens.streaming import runtime
from lokerlens.streaming.runtime import MicroBatchOptions, RunningStream

WINDOW_DAYS = 7

_OBSERVATION_ORDER = ("seen", "row_id")


def clean_continuously(
    spark: SparkSession,
    raw: str,
    rules: RuleCatalog,
    output: str,
    pace: MicroBatchOptions = MicroBatchOptions(),
) -> RunningStream:
    """Clean incoming postings and append them to a Parquet table, dropping exact duplicates.

    Only row fingerprints are kept in state. Analytics jobs can read ``output`` at any time, just
    as they read the batch job's output.
    """
    raw_df = runtime.read_parquet_stream(spark, raw, RAW_POSTING, pace)
    deduplicated_df = runtime.deduplicate_stream(
        cleaning.with_fingerprint(raw_df), ["fingerprint"]
    )
    cleaned_df = cleaning.standardise(deduplicated_df.drop("fingerprint"), rules)
    writer = cleaned_df.writeStream.format("parquet").option(
        "path", cleaned_table_path(output)
    )
    query = runtime.start(spark, writer, output, pace)
    return RunningStream(
        query, lambda: read_cleaned(spark, output).select(*CLEANED_FIELDS)
    )


def track_skill_demand(
    spark: SparkSession,
    raw: str,
    rules: RuleCatalog,
    output: str,
    pace: MicroBatchOptions = MicroBatchOptions(),
    window_days: int = WINDOW_DAYS,
) -> RunningStream:
    """Maintain observation counts per skill over multi-day windows with a one-day slide.

    State holds one count per day and skill, and window totals are recomputed after each
    micro-batch. An observation is therefore counted in state once rather than once per window,
    and a late observation updates every window that contains it.
    """
    patterns = rules.patterns(DASHBOARD_PATTERNS)
    daily_counts_df = (
        runtime.read_parquet_stream(spark, raw, RAW_POSTING, pace)
        .withColumn("day", dates.utc_day("collected_at"))
        .withColumn("skill_no", explode(patterns.numbers_in("job_requirements")))
        .groupBy("day", patterns.label("skill_no").alias("skill"))
        .count()
    )
    table = StoredTable(spark, f"{output}/windows")

    def write_window_counts(counts_df: DataFrame, _batch_id: int) -> None:
        day_offsets = explode(sequence(lit(0), lit(window_days - 1)))
        table.replace(
            counts_df.withColumn("age", day_offsets)
            .groupBy(date_sub("day", col("age")).alias("window_start"), "skill")
            .agg(F.sum("count").alias("sightings"))
        )

    writer = daily_counts_df.writeStream.outputMode("complete").foreachBatch(
        write_window_counts
    )
    return RunningStream(runtime.start(spark, writer, output, pace), table.read)


def track_city_pay(
    spark: SparkSession,
    raw: str,
    rules: RuleCatalog,
    output: str,
    pace: MicroBatchOptions = MicroBatchOptions(),
) -> RunningStream:
    """Maintain posting counts and mean pay per city, using each posting's latest observation.

    State holds each posting's contribution to the totals. A newer observation retracts that
    contribution and adds its own. Only the state buckets for incoming postings are read.
    """
    observations_df = (
        runtime.read_parquet_stream(spark, raw, RAW_POSTING, pace)
        .withColumn("posting_key", postings.posting_key())
        .transform(cleaning.markers_as_nulls, ["location"])
        .transform(cleaning.trim_cells, ["location"])
        .select(
            "posting_key",
            unix_micros("collected_at").alias("seen"),
            "row_id",
            rules.ladder(DASHBOARD_CITY_RULES).city(),
            offers.average_pay("salary_range").alias(common.SALARY),
        )
    )
    latest_df = runtime.deduplicate_locally(
        observations_df, ["posting_key"], _OBSERVATION_ORDER
    )
    schema = f"sign: int, city: string, {common.SALARY}: double"
    changes_df = runtime.update_state_by_key(
        latest_df, ["posting_key"], _update_latest_observation, schema
    )
    totals_table = StoredTable(spark, f"{output}/cities")

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed micro-batches too: the state store only updates when they are evaluated.
        deltas_df = materialize(_aggregate_city_totals(batch_df))
        if not totals_table.version().has_batch(batch_id):
            dfs = (
                [deltas_df, totals_table.read()]
                if totals_table.exists()
                else [deltas_df]
            )
            updated_df = common.merge_pay_totals(
                common.union_all(dfs), ["city", "magnitude"]
            )
            totals_table.replace(
                updated_df.filter(col("postings") > 0), batches=[batch_id]
            )

    def read_metrics() -> DataFrame:
        return common.with_mean_pay(
            common.merge_pay_totals(totals_table.read(), ["city"])
        )

    return RunningStream(
        runtime.start_foreach_batch(changes_df, update_totals, output, pace),
        read_metrics,
    )


def _update_latest_observation(
    counted: dict | None, arrived: list[dict]
) -> tuple[dict, list[dict]]:
    """Return a posting's latest observation and any insertion (+1) and retraction (-1) rows."""
    previous_rows = [counted] if counted else []
    latest = max(
        previous_rows + arrived,
        key=lambda row: [row.get(name, 0) for name in _OBSERVATION_ORDER],
    )
    if latest is counted:
        return counted, []
    return latest, [
        {**latest, "sign": 1},
        *({**row, "sign": -1} for row in previous_rows),
    ]


def _aggregate_city_totals(changes_df: DataFrame) -> DataFrame:
    """Aggregate signed pay totals by city and salary order of magnitude.

    Grouping by magnitude keeps a retracted outlier from leaving rounding error in the totals.
    """
    magnitude = floor(log10(common.SALARY)).alias("magnitude")
    totals_df = common.aggregate_pay_totals(changes_df, ["city", magnitude, "sign"])
    signed_columns = {
        name: col(name) * col("sign") for name in common.PAY_TOTAL_COLUMNS
    }
    return totals_df.withColumns(signed_columns).drop("sign")
