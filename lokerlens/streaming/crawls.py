"""Streaming jobs over fetch logs: API ingestion, card-to-detail joins and crawl health metrics."""

from bisect import bisect_left
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    unix_micros,
)

from lokerlens.analytics.common import union_all
from lokerlens.collectors import api_board, api_items, card_board, fetches
from lokerlens.functions import dates, postings
from lokerlens.operators.merging import MergeRule
from lokerlens.schemas import FETCH_LOG, FETCH_LOG_NAMES, POSTING_FIELDS
from lokerlens.session import run_concurrently, materialize
from lokerlens.sources.keyed import PERIOD, KeyedTable
from lokerlens.sources.stored import StoredTable
from lokerlens.sources.tables import table_path
from lokerlens.streaming import runtime
from lokerlens.streaming.runtime import MicroBatchOptions, RunningStream

DETAIL_WAIT_SECONDS = 3_600

# HTTP statuses indicating that a job board is blocking or rate-limiting the collector.
BLOCKED_STATUSES = (403, 429)
ALERT_MIN_FAILURES = 3
ALERT_FAILURE_RATE_DENOMINATOR = 10

_POSTING_MERGE_RULE = MergeRule(
    key=["posting_key"],
    order=["fetch_id", "item_no"],
    keep="first",
    totals={"sightings": "sum", "last_seen": "max"},
)

_RESPONSE_MERGE_RULE = MergeRule(key=["fetch_id"], order=["fetched_at"])

_DETAIL_WAIT_MICROS = DETAIL_WAIT_SECONDS * 1_000_000
_JOIN_KEY = ("crawl_id", "job_url", "hour")
_CARD_COLUMNS = ("fetch_id", "card_no", "job_title")
_DETAIL_COLUMNS = ("detail_fetch_id", "job_type", "experience_level")
_CARD_DETAIL_SCHEMA = (
    f"{PERIOD}: string, fetch_id: bigint, card_no: int, job_title: string, "
    "detail_fetch_id: bigint, job_type: string, experience_level: string"
)
_CARD_DETAIL_MERGE_RULE = MergeRule(
    key=["fetch_id", "card_no"], order=["paired_in_batch"]
)


def collect_api_continuously(
    spark: SparkSession,
    responses: str,
    output: str,
    pace: MicroBatchOptions = MicroBatchOptions(),
) -> RunningStream:
    """Upsert postings from incoming API responses and quarantine rejected responses.

    Each posting keeps the fields from its lowest ``fetch_id``, regardless of arrival order.
    Responses are parsed in their input partitions, so only rejected response bodies are shuffled.
    """
    postings_table = KeyedTable(spark, f"{output}/postings", _POSTING_MERGE_RULE)
    quarantine_table = KeyedTable(spark, f"{output}/quarantine", _RESPONSE_MERGE_RULE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        items_df, rejected_df = api_board.split_outcomes(materialize(batch_df))
        observations_df = items_df.withColumn(
            "source_platform", lit(api_items.PLATFORM)
        ).select(
            postings.posted_month().alias(PERIOD),
            postings.posting_key().alias("posting_key"),
            "fetch_id",
            "item_no",
            *POSTING_FIELDS,
            lit(1).cast("bigint").alias("sightings"),
            col("fetched_at").alias("last_seen"),
        )
        quarantine_df = rejected_df.withColumn(PERIOD, dates.utc_month("fetched_at"))
        run_concurrently(
            batch_df.sparkSession,
            lambda: quarantine_table.upsert(quarantine_df, batch_id),
            lambda: postings_table.upsert(observations_df, batch_id),
        )

    outcomes_df = api_board.outcomes(
        runtime.read_parquet_stream(spark, responses, FETCH_LOG, pace)
    )
    deduplicated_df = runtime.deduplicate_stream(outcomes_df, ["fetch_id", "item_no"])
    query = runtime.start_foreach_batch(deduplicated_df, upsert_batch, output, pace)
    return RunningStream(
        query, lambda: postings_table.read().drop(PERIOD, "posting_key")
    )


def pair_cards_with_details(
    spark: SparkSession,
    listings: str,
    details: str,
    output: str,
    pace: MicroBatchOptions = MicroBatchOptions(),
    base_url: str = card_board.BASE_URL,
) -> RunningStream:
    """Left join each result card to the first detail page its crawl fetched in the next hour.

    A native stream-stream outer join requires a watermark, which would drop late rows and delay
    the final unmatched cards. Instead, both sides are stored in state keyed by crawl, URL and hour,
    so a card is emitted immediately and updated when its detail page arrives. Each micro-batch
    reads only the state buckets that contain its join keys.
    """
    cards_df = _prepare_cards(
        runtime.read_parquet_stream(spark, listings, FETCH_LOG, pace), base_url
    )
    details_df = _prepare_detail_pages(
        runtime.read_parquet_stream(spark, details, FETCH_LOG, pace)
    )
    combined_df = cards_df.unionByName(details_df, allowMissingColumns=True)
    deduplicated_df = runtime.deduplicate_locally(
        combined_df, ["hour", "fetch_id", "card_no", "detail_fetch_id"]
    )
    joined_df = runtime.update_state_by_key(
        deduplicated_df, _JOIN_KEY, _update_join_state, _CARD_DETAIL_SCHEMA
    )
    cards_table = KeyedTable(spark, f"{output}/cards", _CARD_DETAIL_MERGE_RULE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumn(
            "paired_in_batch", lit(batch_id).cast("bigint")
        )
        cards_table.upsert(materialize(updates_df), batch_id)

    query = runtime.start_foreach_batch(joined_df, upsert_batch, output, pace)
    return RunningStream(
        query, lambda: cards_table.read().select(*_CARD_COLUMNS, *_DETAIL_COLUMNS)
    )


def watch_crawl_health(
    spark: SparkSession,
    logs: str,
    output: str,
    pace: MicroBatchOptions = MicroBatchOptions(),
) -> RunningStream:
    """Maintain daily fetch counts, failure counts and an alert flag for each log under ``logs``."""
    status = col("http_status")
    failures = col("failures")
    fetches_df = union_all(
        runtime.read_parquet_stream(
            spark, table_path(logs, name), FETCH_LOG, pace
        ).select(
            lit(name).alias("log_name"),
            "fetch_id",
            dates.utc_day("fetched_at").alias("fetch_day"),
            status,
        )
        for name in FETCH_LOG_NAMES
    )
    has_high_failure_rate = failures * ALERT_FAILURE_RATE_DENOMINATOR > col("fetches")
    daily_metrics_df = (
        runtime.deduplicate_stream(fetches_df, ["log_name", "fetch_id"])
        .groupBy("log_name", "fetch_day")
        .agg(
            count("*").alias("fetches"),
            count_if(~fetches.is_successful_fetch()).alias("failures"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(status.isin(*BLOCKED_STATUSES)).alias("blocked"),
        )
        .withColumn("alert", (failures >= ALERT_MIN_FAILURES) & has_high_failure_rate)
    )
    table = StoredTable(spark, f"{output}/daily")

    def write_metrics(metrics_df: DataFrame, _batch_id: int) -> None:
        table.replace(metrics_df)

    writer = daily_metrics_df.writeStream.outputMode("complete").foreachBatch(
        write_metrics
    )
    return RunningStream(runtime.start(spark, writer, output, pace), table.read)


def _update_join_state(
    known: dict | None, arrived: list[dict]
) -> tuple[dict, list[dict]]:
    """Add new rows to a join key's state. Return the state and any new or rematched cards."""
    known = known or {"cards": {}, "details": {}}
    for row in arrived:
        if "card_no" in row:
            known["cards"].setdefault(f"{row['fetch_id']}/{row['card_no']}", row)
        else:
            known["details"][str(row["detail_fetch_id"])] = row
    details = sorted(known["details"].values(), key=itemgetter("at", "detail_fetch_id"))
    updated_cards = []
    for card in known["cards"].values():
        match_idx = bisect_left(details, card["at"], key=itemgetter("at"))
        is_in_window = (
            match_idx < len(details)
            and details[match_idx]["at"] <= card["at"] + _DETAIL_WAIT_MICROS
        )
        detail = details[match_idx] if is_in_window else {"detail_fetch_id": None}
        if card.get("paired_with", "nothing yet") != detail["detail_fetch_id"]:
            card["paired_with"] = detail["detail_fetch_id"]
            updated_cards.append(card | detail)
    return known, updated_cards


def _prepare_cards(listings: DataFrame, base_url: str) -> DataFrame:
    return (
        card_board.parse_titled_cards(listings, base_url)
        .withColumns(
            {PERIOD: dates.utc_month("fetched_at"), "at": unix_micros("fetched_at")}
        )
        .withColumn("hour", floor(col("at") / _DETAIL_WAIT_MICROS))
        .select(*_JOIN_KEY, "at", PERIOD, *_CARD_COLUMNS)
    )


def _prepare_detail_pages(details: DataFrame) -> DataFrame:
    """Emit each detail page for its own and the previous hour, as cards from either can match."""
    hour = floor(col("at") / _DETAIL_WAIT_MICROS)
    return (
        details.filter(col("url") != "")
        .transform(card_board.detail_pages)
        .transform(card_board.with_stated_fields)
        .withColumnsRenamed({"url": "job_url", "fetch_id": "detail_fetch_id"})
        .withColumn("at", unix_micros("fetched_at"))
        .withColumn("hour", explode(array(hour - 1, hour)))
        .select(*_JOIN_KEY, "at", *_DETAIL_COLUMNS)
    )
