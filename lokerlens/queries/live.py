"""Queries that run the streaming jobs until all available input in the folder is processed."""

from pyspark.sql import DataFrame, SparkSession

from lokerlens.queries.inputs import QueryInputs
from lokerlens.session import unique_work_dir
from lokerlens.streaming import crawls, postings


def stream_clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and append postings as they arrive, dropping exact duplicates."""
    inputs = QueryInputs(spark, folder)
    raw_path = inputs.path("raw_postings")
    output = unique_work_dir(spark, "live-cleaned")
    return postings.clean_continuously(spark, raw_path, inputs.rules, output).result()


def stream_skill_demand_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count observations of each skill in seven-day windows that slide daily."""
    inputs = QueryInputs(spark, folder)
    raw_path = inputs.path("raw_postings")
    output = unique_work_dir(spark, "live-skills")
    return postings.track_skill_demand(spark, raw_path, inputs.rules, output).result()


def stream_city_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Track posting counts and mean salary per city, using the latest record for each posting."""
    inputs = QueryInputs(spark, folder)
    raw_path = inputs.path("raw_postings")
    output = unique_work_dir(spark, "live-cities")
    return postings.track_city_pay(spark, raw_path, inputs.rules, output).result()


def stream_api_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert distinct API board postings and track their observations as responses arrive."""
    log_path = QueryInputs(spark, folder).path("api_responses")
    output = unique_work_dir(spark, "live-api")
    return crawls.collect_api_continuously(spark, log_path, output).result()


def stream_card_detail_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each result card to the detail page fetched for it within one hour."""
    log_paths = QueryInputs(spark, folder).paths("card_list_pages", "card_detail_pages")
    return crawls.pair_cards_with_details(
        spark, *log_paths, unique_work_dir(spark, "live-cards")
    ).result()


def stream_crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily fetches, failures, timeouts and blocked requests per log, with an alert."""
    return crawls.watch_crawl_health(
        spark, folder, unique_work_dir(spark, "live-health")
    ).result()
