"""Per-crawl fallback from the API board's search responses to its public pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from lokerlens.collectors import api_board, public_pages
from lokerlens.operators.joins import look_up
from lokerlens.operators.selection import deduplicate_by_key
from lokerlens.schemas import POSTING_FIELDS
from lokerlens.session import materialize

API, PUBLIC, FAILED = "api", "public", "failed"


def collect(
    responses: DataFrame,
    sitemaps: DataFrame,
    pages: DataFrame,
    keyword: str = "",
    target: int | None = None,
    host: str = public_pages.HOST,
) -> tuple[DataFrame, DataFrame, int]:
    """Return each crawl's postings from its first non-empty ``route``, or a single 'failed' row.

    Also return the rejected responses and the number of malformed scripts in public pages.
    ``keyword`` and ``target`` only restrict the public route; the API applied them at request time.
    """

    def with_route(route: str, postings: DataFrame) -> DataFrame:
        return postings.select("crawl_id", lit(route).alias("route"), *POSTING_FIELDS)

    def exclude_collected_crawls(df: DataFrame, postings: DataFrame) -> DataFrame:
        return look_up(
            df, postings.select("crawl_id").distinct(), ["crawl_id"], "left_anti"
        )

    accepted, rejected = api_board.collect_with_rejections(
        responses, within=["crawl_id"]
    )
    api_postings = with_route(API, accepted)
    urls = exclude_collected_crawls(
        public_pages.extract_job_urls(sitemaps, host), api_postings
    )
    page_postings, malformed_count = public_pages.collect_with_malformed_count(
        urls, pages, keyword, target
    )
    collected = api_postings.unionByName(with_route(PUBLIC, page_postings))

    crawls = responses.select("crawl_id").union(sitemaps.select("crawl_id")).distinct()
    failed = materialize(exclude_collected_crawls(crawls, collected)).withColumn(
        "route", lit(FAILED)
    )
    return (
        collected.unionByName(failed, allowMissingColumns=True),
        rejected,
        malformed_count,
    )


def failed_crawls(routed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return crawls with no postings, each with its latest rejected API response, if any."""
    errors = rejected.select(
        "crawl_id", "fetch_id", "http_status", "verdict", "message"
    )
    last_error = deduplicate_by_key(errors, ["crawl_id"], [desc("fetch_id")])
    failed = routed.filter(col("route") == FAILED).select("crawl_id")
    return failed.join(last_error, "crawl_id", "left")
