"""Collector for the API board's public site: sitemaps and pages with jobs in embedded JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    flatten,
    from_json,
    json_object_keys,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lokerlens.collectors import api_items, fetches
from lokerlens.functions import arrays, numbers, payloads, postings, text
from lokerlens.operators.joins import look_up
from lokerlens.operators.ordered import running_total
from lokerlens.operators.selection import filter_without_pushdown, with_computed
from lokerlens.schemas import POSTING_FIELDS
from lokerlens.session import materialize

JOB_PATH = "/opportunities/"
HOST = "apiboard.example"

_ORDER = ("first_appears", "object_no")


def extract_job_urls(sitemaps: DataFrame, host: str = HOST) -> DataFrame:
    """Return each crawl's distinct job URLs with their first sitemap position, ``first_appears``."""
    # A <loc> tag that is not closed on the same line is skipped, along with the rest of that line.
    locations = regexp_extract_all("body", lit(r"<loc>(?:([^\n]*?)</loc>|[^\n]*+)"), 1)
    https_url = replace("location", lit("http://"), lit("https://"))
    url = replace(https_url, lit(f"https://www.{host}"), lit(f"https://{host}"))
    return (
        fetches.filter_successful_fetches(sitemaps)
        .select("crawl_id", "fetch_id", posexplode(locations).alias("at", "location"))
        .filter(col("location").contains(JOB_PATH))
        .groupBy("crawl_id", url.alias("url"))
        .agg(F.min(struct("fetch_id", "at")).alias("first_appears"))
    )


def extract_numbered_job_urls(sitemaps: DataFrame, host: str = HOST) -> DataFrame:
    """Return each crawl's distinct job URLs, numbered from 1 in sitemap order."""
    numbered = running_total(
        extract_job_urls(sitemaps, host), ["crawl_id"], ["first_appears"], lit(1)
    )
    return numbered.select(
        "crawl_id", (col("preceding") + 1).cast("int").alias("url_no"), "url"
    )


def extract_embedded_payloads(pages: DataFrame) -> DataFrame:
    """Return one row per JSON object embedded in a successful fetch: page state, then JSON-LD."""
    valid_payloads = array_compact(_extract_payloads(col("body")))
    return (
        fetches.filter_successful_fetches(pages)
        .select("fetch_id", posexplode(valid_payloads).alias("at", "found"))
        .select(
            "fetch_id",
            (col("at") + 1).alias("payload_no"),
            "found.kind",
            sort_array(array_distinct(json_object_keys("found.payload"))).alias(
                "top_keys"
            ),
            "found.payload",
        )
    )


def extract_job_objects(pages: DataFrame) -> DataFrame:
    """Return one row per job in a successful fetch, with its payload number, depth and title."""
    return (
        _with_jobs(fetches.filter_successful_fetches(pages))
        .select("fetch_id", posexplode("jobs").alias("at", "job"))
        .select(
            "fetch_id",
            (col("at") + 1).alias("object_no"),
            "job.payload_no",
            "job.depth",
            api_items.job_title(api_items.parse(col("job.json"))).alias("job_title"),
        )
    )


def collect(
    urls: DataFrame, pages: DataFrame, keyword: str = "", target: int | None = None
) -> DataFrame:
    """Return each crawl's deduplicated postings from the latest successful fetch of each job URL.

    ``urls`` is the output of :func:`extract_job_urls`. ``keyword`` keeps only the postings that
    mention it, and ``target`` limits each crawl to its first ``target`` postings.
    """
    return _select_postings(_build_parse_results(urls, pages, keyword), target)


def collect_with_malformed_count(
    urls: DataFrame, pages: DataFrame, keyword: str = "", target: int | None = None
) -> tuple[DataFrame, int]:
    """Return the :func:`collect` result and the number of malformed JSON scripts in a single pass.

    A malformed script is invalid, truncated or nested beyond the parser's limit; its jobs are lost.
    """
    parse_results = materialize(_build_parse_results(urls, pages, keyword))
    malformed_count = parse_results.agg(
        numbers.total("unreadable", where=_is_page_row())
    ).first()[0]
    return _select_postings(parse_results, target), malformed_count


def get_fetch_backlog(
    sitemaps: DataFrame, pages: DataFrame, host: str = HOST
) -> DataFrame:
    """Return each crawl's job URLs that still lack a page with a job, and the reason for each."""
    page_key = ["crawl_id", "url"]
    is_successful = fetches.is_successful_fetch()
    attempts = (
        _with_jobs(pages.withColumn("body", when(is_successful, col("body"))))
        .select(
            *page_key,
            "fetch_id",
            "fetched_at",
            when(is_successful, col("fetch_id")).alias("good_fetch_id"),
            (size("jobs") > 0).alias("has_job"),
        )
        .distinct()
        .groupBy(*page_key)
        .agg(
            count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            max_by("has_job", "good_fetch_id").alias("has_job"),
        )
    )
    reason = (
        when(col("attempts").isNull(), "never_fetched")
        .when(col("has_job").isNull(), "failed")
        .when(~col("has_job"), "no_job")
    )
    return (
        extract_numbered_job_urls(sitemaps, host)
        .join(attempts, page_key, "left")
        .select(
            "crawl_id",
            "url_no",
            "url",
            reason.alias("reason"),
            coalesce("attempts", lit(0)).alias("attempts"),
            "last_attempt_at",
        )
        .filter(col("reason").isNotNull())
    )


def _build_parse_results(urls: DataFrame, pages: DataFrame, keyword: str) -> DataFrame:
    """Return each crawl's deduplicated postings, plus one row per page with malformed scripts."""
    page_key = ["crawl_id", "url"]
    latest_fetch_ids = fetches.get_latest_fetch_ids(pages, *page_key)
    selected_fetches = latest_fetch_ids.join(urls, page_key).select(
        "fetch_id", "first_appears"
    )
    page_and_jobs = posexplode(array_prepend("jobs.json", lit(None).cast("string")))
    items = (
        _with_jobs(fetches.prefilter_fetches(pages, selected_fetches))
        .select(
            "crawl_id",
            "fetch_id",
            "unreadable",
            page_and_jobs.alias("object_no", "item_json"),
        )
        .filter(~_is_page_row() | (col("unreadable") > 0))
        .withColumn("item", api_items.parse(col("item_json")))
        .withColumn("page_id", when(_is_page_row(), col("fetch_id")))
    )
    should_keep = _is_page_row() | postings.mentions_keyword(keyword)
    filtered = filter_without_pushdown(
        api_items.with_posting_fields(items), should_keep
    )
    joined = look_up(filtered, selected_fetches, ["fetch_id"])
    deduplicated = fetches.deduplicate_postings(
        joined, api_items.PLATFORM, _ORDER, within=["crawl_id", "page_id"]
    )
    return deduplicated.select(
        "crawl_id", "fetch_id", *_ORDER, "unreadable", *POSTING_FIELDS
    )


def _is_page_row() -> Column:
    """Return whether a parse result is a page-level row. Job rows are numbered from 1."""
    return col("object_no") == 0


def _select_postings(parse_results: DataFrame, target: int | None) -> DataFrame:
    job_rows = parse_results.filter(~_is_page_row())
    if target is not None:
        numbered = running_total(job_rows, ["crawl_id"], list(_ORDER), lit(1))
        job_rows = numbered.filter(col("preceding") < target)
    return job_rows.select("crawl_id", "fetch_id", "object_no", *POSTING_FIELDS)


def _extract_payloads(page: Column) -> Column:
    """Return a (kind, payload) struct per JSON object in a page, and a null per malformed script."""

    def extract_objects(script: Column, allow_arrays: bool) -> Column:
        def to_object_array(parsed: Column) -> Column:
            array_objects = zip_with(
                from_json(script, "array<string>"),
                parsed["objects"],
                lambda element, parsed_element: when(
                    parsed_element.isNotNull(), element
                ),
            )
            return (
                when(parsed["object"].isNotNull(), array(script))
                .when(
                    parsed["objects"].isNotNull() & lit(allow_arrays),
                    array_compact(array_objects),
                )
                .when(parsed.isNull() & script.isNotNull(), array(lit(None)))
                .otherwise(arrays.string_array([]))
            )

        object_schema = payloads.ANY_OBJECT_SCHEMA
        field_specs = {
            "object": ("$", object_schema),
            "objects": ("$", f"array<{object_schema}>"),
        }
        return arrays.bind_once(
            payloads.read_json(script, **field_specs), to_object_array
        )

    def build_entries(kind: str, scripts: Column, allow_arrays: bool) -> Column:
        def tag_payload(payload: Column) -> Column:
            entry = struct(lit(kind).alias("kind"), payload.alias("payload"))
            return when(payload.isNotNull(), entry)

        objects = flatten(
            transform(scripts, lambda script: extract_objects(script, allow_arrays))
        )
        return transform(objects, tag_payload)

    return concat(
        build_entries(
            "state", array(fetches.extract_page_state(page)), allow_arrays=False
        ),
        build_entries("ld", fetches.extract_json_ld_scripts(page), allow_arrays=True),
    )


def _with_jobs(pages: DataFrame) -> DataFrame:
    """Add ``jobs`` as (payload_no, depth, json) structs and ``unreadable``, the malformed script count."""
    candidates = payloads.find_objects_with_keys(
        col("documents"), api_items.SIGNAL_KEYS, api_items.WRAPPER_KEY
    )
    scripts = with_computed(
        pages, scripts=_extract_payloads(text.or_empty("body"))["payload"]
    )
    documents = array_compact("scripts")
    malformed_count = size("scripts") - size(documents)
    jobs = F.filter(candidates, lambda entry: api_items.has_title(entry["json"]))
    parsed = with_computed(scripts, documents=documents, unreadable=malformed_count)
    return with_computed(parsed, jobs=jobs)
