"""Collector jobs that extract postings from fetch logs.

Each writes the eleven posting fields to the ``postings`` table in its output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lokerlens.cleaning import DEFAULT_MIN_FILLED
from lokerlens.collectors import (
    api_board,
    api_routes,
    card_board,
    public_pages,
    state_board,
)
from lokerlens.plans.outcome import JobResult
from lokerlens.schemas import POSTING_FIELDS
from lokerlens.session import run_concurrently, materialize
from lokerlens.sources.stored import overwrite_table
from lokerlens.sources.tables import read_fetch_log


def postings_path(output: str) -> str:
    """Return the path of a collector's postings table, which is the input to the cleaning job."""
    return f"{output}/postings"


def collect_state_board(
    spark: SparkSession,
    listings: str,
    details: str,
    output: str,
    file_format: str = "csv",
) -> JobResult:
    """Extract postings from the page-state board's listing and detail pages."""
    logs = read_fetch_log(spark, listings), read_fetch_log(spark, details)
    postings = materialize(state_board.collect(*logs))
    return JobResult(
        postings, {"postings": _write_postings(postings, output, file_format)}
    )


def validate_api_responses(
    spark: SparkSession, responses: str, output: str
) -> JobResult:
    """Validate API responses and write the rejected ones, with their bodies, to ``quarantine``."""
    log = read_fetch_log(spark, responses)
    results = api_board.judge(log).select(
        "fetch_id", "crawl_id", "verdict", "item_count"
    )
    rejected_counts = _count_verdicts(
        _write_quarantine(api_board.rejected(log), output)
    )
    return JobResult(results.distinct(), {"rejected": rejected_counts})


def collect_api_board(
    spark: SparkSession, responses: str, output: str, file_format: str = "csv"
) -> JobResult:
    """Extract postings from API search responses and write rejected responses to ``quarantine``."""
    postings, rejected = api_board.collect_with_rejections(
        read_fetch_log(spark, responses)
    )
    posting_count, rejected_counts = run_concurrently(
        spark,
        lambda: _write_postings(postings, output, file_format),
        lambda: _count_verdicts(_write_quarantine(rejected, output)),
    )
    return JobResult(postings, {"postings": posting_count, "rejected": rejected_counts})


def collect_public_pages(
    spark: SparkSession,
    sitemaps: str,
    pages: str,
    output: str,
    file_format: str = "csv",
    keyword: str = "",
    target: int | None = None,
    host: str = public_pages.HOST,
) -> JobResult:
    """Extract postings from the API board's sitemaps and public pages for each crawl."""
    urls = public_pages.extract_job_urls(read_fetch_log(spark, sitemaps), host)
    log = read_fetch_log(spark, pages)
    postings, malformed_count = public_pages.collect_with_malformed_count(
        urls, log, keyword, target
    )
    posting_count = _write_postings(postings, output, file_format)
    return JobResult(
        postings, {"postings": posting_count, "unreadable_payloads": malformed_count}
    )


def collect_api_with_fallback(
    spark: SparkSession,
    responses: str,
    sitemaps: str,
    pages: str,
    output: str,
    file_format: str = "csv",
    keyword: str = "",
    target: int | None = None,
    host: str = public_pages.HOST,
) -> JobResult:
    """Extract API board postings, falling back to public pages for crawls with no API results.

    Crawls with no postings on either route are written to ``failed_crawls`` with their last error.
    """
    logs = [read_fetch_log(spark, path) for path in (responses, sitemaps, pages)]
    results, rejected, malformed_count = api_routes.collect(
        *logs, keyword, target, host
    )
    route_counts, *_ = run_concurrently(
        spark,
        lambda: dict(results.groupBy("route").count().collect()),
        lambda: _write_quarantine(rejected, output),
        lambda: overwrite_table(
            api_routes.failed_crawls(results, rejected),
            f"{output}/failed_crawls",
            "csv",
        ),
    )
    failed_count = route_counts.pop(api_routes.FAILED, 0)
    postings = results.filter(col("route") != api_routes.FAILED)
    posting_count = (
        _write_postings(postings, output, file_format) if route_counts else 0
    )
    report = {
        "postings": posting_count,
        "by_route": route_counts,
        "failed_crawls": failed_count,
        "unreadable_payloads": malformed_count,
    }
    return JobResult(
        results, report, None if posting_count else "no crawl yielded a posting"
    )


def collect_card_board(
    spark: SparkSession,
    listings: str,
    details: str,
    output: str,
    file_format: str = "csv",
    min_filled: int = DEFAULT_MIN_FILLED,
    ignore_details: bool = False,
    base_url: str = card_board.BASE_URL,
) -> JobResult:
    """Extract postings from the HTML card board's search result and detail pages."""
    detail_log = None if ignore_details else read_fetch_log(spark, details)
    postings = materialize(
        card_board.collect(
            read_fetch_log(spark, listings), detail_log, min_filled, base_url
        )
    )
    posting_count = (
        0 if postings.isEmpty() else _write_postings(postings, output, file_format)
    )
    failure = None if posting_count else f"no posting has {min_filled} filled fields"
    return JobResult(
        postings, {"postings": posting_count, "min_filled": min_filled}, failure
    )


def list_fetch_backlog(
    spark: SparkSession,
    sitemaps: str,
    pages: str,
    output: str,
    host: str = public_pages.HOST,
) -> JobResult:
    """Write each crawl's pending job URLs as the backlog for the next run."""
    logs = read_fetch_log(spark, sitemaps), read_fetch_log(spark, pages)
    return JobResult(
        overwrite_table(
            public_pages.get_fetch_backlog(*logs, host), f"{output}/backlog"
        )
    )


def _write_postings(postings: DataFrame, output: str, file_format: str) -> int:
    """Write the posting fields of materialized ``postings`` and return the row count."""
    output_df = postings.select(*POSTING_FIELDS)
    posting_count, _ = run_concurrently(
        postings.sparkSession,
        postings.count,
        lambda: overwrite_table(output_df, postings_path(output), file_format),
    )
    return posting_count


def _write_quarantine(rejected: DataFrame, output: str) -> DataFrame:
    return overwrite_table(rejected, f"{output}/quarantine")


def _count_verdicts(rejected: DataFrame) -> dict[str, int]:
    return dict(rejected.groupBy("verdict").count().collect())
