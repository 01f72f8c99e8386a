"""Shared collector helpers: fetch filtering, embedded JSON extraction and posting deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from lokerlens.functions import markup, postings
from lokerlens.operators.joins import prefilter_by_bitmap
from lokerlens.operators.selection import deduplicate_by_key

MIN_ERROR_STATUS = 400


def is_successful_fetch() -> Column:
    """Return whether the fetch has a non-error HTTP status. Timeouts have a null status."""
    status = col("http_status")
    return status.isNotNull() & (status < MIN_ERROR_STATUS)


def filter_successful_fetches(fetch_log: DataFrame) -> DataFrame:
    """Keep only successful fetches. A failed fetch may contain a parseable but stale page."""
    return fetch_log.filter(is_successful_fetch())


def get_latest_fetch_ids(fetch_log: DataFrame, *page_key: Column | str) -> DataFrame:
    """Return the latest successful ``fetch_id`` per ``page_key`` without reading response bodies."""
    return (
        filter_successful_fetches(fetch_log)
        .groupBy(*page_key)
        .agg(F.max("fetch_id").alias("fetch_id"))
    )


def prefilter_fetches(fetch_log: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    """Keep the successful fetches in ``fetch_ids``. Very large logs may yield false positives."""
    return prefilter_by_bitmap(
        filter_successful_fetches(fetch_log), fetch_ids, col("fetch_id")
    )


def extract_page_state(page: Column) -> Column:
    """Return the contents of the page's application state script (``__NEXT_DATA__``), or null."""
    return get(markup.scripts(page, "id", "__NEXT_DATA__"), 0)


def extract_json_ld_scripts(page: Column) -> Column:
    """Return the contents of the page's JSON-LD scripts."""
    return markup.scripts(page, "type", "application/ld+json")


def deduplicate_postings(
    candidates: DataFrame,
    platform: str,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``source_platform`` and keep the first row by ``order`` per posting key and ``within`` group."""
    keyed = candidates.withColumn("source_platform", lit(platform)).withColumn(
        "posting_key", postings.posting_key()
    )
    return deduplicate_by_key(keyed, [*within, "posting_key"], order).drop(
        "posting_key"
    )
