"""Queries that run the collectors and expose their intermediate steps for debugging."""

from pyspark.sql import DataFrame, SparkSession

from lokerlens.collectors import (
    api_board,
    card_board,
    descriptions,
    public_pages,
    state_board,
)
from lokerlens.functions import markup
from lokerlens.plans import collect
from lokerlens.queries.inputs import QueryInputs
from lokerlens.session import unique_work_dir
from lokerlens.sources.tables import read_web_pages


def collect_state_board(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the deduplicated postings from the page-state board."""
    log_paths = QueryInputs(spark, folder).paths(
        "state_list_pages", "state_detail_pages"
    )
    return collect.collect_state_board(
        spark, *log_paths, unique_work_dir(spark, "state-board")
    ).table


def state_listing_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first listing per job ID, with company, location, type, education and skills."""
    return state_board.get_distinct_listed_jobs(
        QueryInputs(spark, folder).log("state_list_pages")
    ).select(
        "job_id",
        "fetch_id",
        "item_no",
        "job_title",
        "company_name",
        "location",
        "job_type",
        "education_req",
        "job_requirements",
    )


def state_item_offer_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing item's experience, salary and date, formatted as posting fields."""
    items = state_board.parse_listing_items(
        QueryInputs(spark, folder).log("state_list_pages")
    )
    fields = ["experience_level", "salary_range", "posted_date"]
    return items.select("fetch_id", "item_no", *fields).distinct()


def state_detail_responsibilities(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the responsibilities section from each valid detail page of the page-state board."""
    return state_board.extract_responsibilities(
        QueryInputs(spark, folder).log("state_detail_pages")
    ).distinct()


def collect_api_board(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the deduplicated postings from all valid API responses."""
    log_path = QueryInputs(spark, folder).path("api_responses")
    return collect.collect_api_board(
        spark, log_path, unique_work_dir(spark, "api-board")
    ).table


def api_response_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each API response and quarantine rejected responses."""
    log_path = QueryInputs(spark, folder).path("api_responses")
    return collect.validate_api_responses(
        spark, log_path, unique_work_dir(spark, "verdicts")
    ).table


def api_item_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title, company, job type, salary and posting date of each API job item."""
    fields = ["job_title", "company_name", "job_type", "salary_range", "posted_date"]
    return _load_api_items(spark, folder, fields)


def api_item_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location, education, requirements and responsibilities of each API job item."""
    fields = ["location", "education_req", "job_requirements", "job_responsibilities"]
    return _load_api_items(spark, folder, fields)


def api_item_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum required experience for each API job item."""
    return _load_api_items(spark, folder, ["experience_level"])


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the field paths and value types of API items per month to detect schema drift."""
    return api_board.schema_drift(QueryInputs(spark, folder).log("api_responses"))


def collect_public_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each crawl's deduplicated postings from sitemaps and public pages."""
    log_paths = QueryInputs(spark, folder).paths("sitemap_files", "public_pages")
    return collect.collect_public_pages(
        spark, *log_paths, unique_work_dir(spark, "public-pages")
    ).table


def collect_api_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each crawl's API postings, falling back to public pages, and report failed crawls."""
    log_paths = QueryInputs(spark, folder).paths(
        "api_responses", "sitemap_files", "public_pages"
    )
    return collect.collect_api_with_fallback(
        spark, *log_paths, unique_work_dir(spark, "api-routes")
    ).table


def sitemap_job_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each crawl's distinct, normalised job URLs in sitemap order."""
    return public_pages.extract_numbered_job_urls(
        QueryInputs(spark, folder).log("sitemap_files")
    )


def sitemap_fetch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the backlog of job URLs that each crawl has yet to fetch."""
    log_paths = QueryInputs(spark, folder).paths("sitemap_files", "public_pages")
    return collect.list_fetch_backlog(
        spark, *log_paths, unique_work_dir(spark, "backlog")
    ).table


def embedded_json_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the page state and JSON-LD objects embedded in valid public pages."""
    return public_pages.extract_embedded_payloads(
        QueryInputs(spark, folder).log("public_pages")
    ).distinct()


def public_job_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Extract job-like objects at any nesting depth from the JSON of valid public pages."""
    return public_pages.extract_job_objects(
        QueryInputs(spark, folder).log("public_pages")
    ).distinct()


def collect_card_board(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the deduplicated card board postings that pass the completeness check."""
    log_paths = QueryInputs(spark, folder).paths("card_list_pages", "card_detail_pages")
    return collect.collect_card_board(
        spark, *log_paths, unique_work_dir(spark, "card-board")
    ).table


def listing_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title, company, location, link and posting date of each result card."""
    cards = card_board.parse_cards(QueryInputs(spark, folder).log("card_list_pages"))
    return cards.drop("crawl_id", "fetched_at").distinct()


def card_detail_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract posting fields from each detail page's JSON-LD and criteria list."""
    fields = [
        "company_name",
        "posted_date",
        "salary_range",
        "job_type",
        "experience_level",
    ]
    pages = card_board.detail_pages(QueryInputs(spark, folder).log("card_detail_pages"))
    return card_board.with_stated_fields(pages).select("fetch_id", *fields).distinct()


def description_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer education levels and salary from the free text of each job description."""
    pages = descriptions.with_inferred_terms(_load_descriptions(spark, folder))
    return pages.select("fetch_id", "education_req", "salary_text").distinct()


def description_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the lines of each job description as requirements or responsibilities."""
    return descriptions.explode_section_lines(
        _load_descriptions(spark, folder), "fetch_id"
    ).distinct()


def description_bullets(spark: SparkSession, folder: str) -> DataFrame:
    """Extract requirement and responsibility lists without bullets, boilerplate or overlap."""
    pages = descriptions.with_bullet_lists(_load_descriptions(spark, folder))
    return pages.select(
        "fetch_id", "job_requirements", "job_responsibilities"
    ).distinct()


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each stored web page to plain text with one line per block element."""
    pages = read_web_pages(spark, QueryInputs(spark, folder).path("pages"))
    return pages.select("page_id", markup.block_text("html").alias("text"))


def _load_api_items(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    items = api_board.job_items(QueryInputs(spark, folder).log("api_responses"))
    return items.select("fetch_id", "item_no", *fields).distinct()


def _load_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    pages = card_board.detail_pages(QueryInputs(spark, folder).log("card_detail_pages"))
    return card_board.with_description(pages)
