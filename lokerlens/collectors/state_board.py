"""Collector for the board that embeds its jobs as JSON state in listing and detail pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    get,
    lit,
    lower,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    upper,
)

from lokerlens.collectors.fetches import (
    deduplicate_postings,
    filter_successful_fetches,
    get_latest_fetch_ids,
    extract_page_state,
    prefilter_fetches,
)
from lokerlens.functions import arrays, dates, offers, payloads, text
from lokerlens.operators.selection import deduplicate_by_key, filter_without_pushdown
from lokerlens.schemas import POSTING_FIELDS

PLATFORM = "StateBoard"

# Headings that start the responsibilities section.
RESPONSIBILITY_HEADINGS = (
    "tanggung jawab",
    "job description",
    "jobdesc",
    "job desk",
    "deskripsi pekerjaan",
    "uraian tugas",
)

# Province and city levels in the board's location hierarchy.
_LOCATION_LEVELS = (2, 3)

_LISTED_JOBS_PATH = "$.props.pageProps.initialJobs.jobsInPage"
_LISTED_JOB_SCHEMA = """struct<
    id: string,
    title: string,
    company: struct<name: string>,
    location: struct<
        formattedName: string, parents: array<struct<level: int, formattedName: string>>
    >,
    type: string,
    minYearsOfExperience: string,
    maxYearsOfExperience: string,
    educationLevel: string,
    salaries: array<struct<salaryType: string, minAmount: double, maxAmount: double>>,
    skills: array<struct<skill: struct<name: string>>>,
    updatedAt: string
>"""


def parse_listing_items(listings: DataFrame) -> DataFrame:
    """Return one row per job object on the listing pages, with the posting fields available there."""
    jobs = payloads.json_value(
        extract_page_state(col("body")),
        _LISTED_JOBS_PATH,
        f"array<{_LISTED_JOB_SCHEMA}>",
    )
    job, salary = col("job"), col("pay")
    base_salary = arrays.first_where(
        job["salaries"], lambda entry: entry["salaryType"] == "BASIC"
    )
    experience_range = offers.years_range_text(
        job["minYearsOfExperience"], job["maxYearsOfExperience"]
    )
    return (
        filter_successful_fetches(listings)
        .select("fetch_id", posexplode(jobs).alias("at", "job"))
        .filter(job.isNotNull())
        .withColumn("pay", coalesce(base_salary, get(job["salaries"], 0)))
        .select(
            "fetch_id",
            (col("at") + 1).alias("item_no"),
            text.strip(text.or_empty(job["id"])).alias("job_id"),
            text.strip(text.or_empty(job["title"])).alias("job_title"),
            text.or_empty(job["company"]["name"]).alias("company_name"),
            _format_location(job["location"]).alias("location"),
            _code_to_label(job["type"]).alias("job_type"),
            experience_range.alias("experience_level"),
            _code_to_label(job["educationLevel"]).alias("education_req"),
            offers.pay_range_text(salary["minAmount"], salary["maxAmount"]).alias(
                "salary_range"
            ),
            _join_distinct(job["skills"]["skill"]["name"]).alias("job_requirements"),
            dates.written_day(job["updatedAt"]).alias("posted_date"),
        )
    )


def get_distinct_listed_jobs(listings: DataFrame) -> DataFrame:
    """Return the first listing item per job ID, skipping items with no ID or no title."""
    is_valid_job = (col("job_id") != "") & (col("job_title") != "")
    items = filter_without_pushdown(parse_listing_items(listings), is_valid_job)
    return deduplicate_by_key(items, ["job_id"], ["fetch_id", "item_no"])


def extract_responsibilities(details: DataFrame) -> DataFrame:
    """Return the job ID (from the URL) and responsibilities for each successful detail fetch."""
    cache = payloads.json_value(
        extract_page_state(col("body")),
        "$.props.apolloCache",
        "map<string, struct<descriptionJsonString: string>>",
    )
    entry = try_element_at(cache, concat(lit("Job:"), "job_id"))
    blocks = payloads.json_value(
        entry["descriptionJsonString"], "$.blocks", "array<struct<text: string>>"
    )
    return (
        filter_successful_fetches(details)
        .withColumn("job_id", _job_id_from_url())
        .select(
            "fetch_id",
            "job_id",
            _extract_responsibility_section(blocks["text"]).alias(
                "job_responsibilities"
            ),
        )
    )


def collect(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Return deduplicated postings with their ``job_id`` and latest fetched responsibilities."""
    prefiltered = prefilter_fetches(
        details, get_latest_fetch_ids(details, _job_id_from_url())
    )
    latest_details = deduplicate_by_key(
        extract_responsibilities(prefiltered), ["job_id"], [desc("fetch_id")]
    )
    jobs = get_distinct_listed_jobs(listings).join(
        latest_details.drop("fetch_id"), "job_id", "left"
    )
    filled = jobs.fillna("", ["job_responsibilities"])
    deduplicated = deduplicate_postings(filled, PLATFORM, order=["fetch_id", "item_no"])
    return deduplicated.select("job_id", *POSTING_FIELDS)


def _job_id_from_url() -> Column:
    """Extract the job ID from the last path segment of a detail page URL."""
    path = regexp_extract("url", r"\A(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)", 1)
    return text.or_empty(substring_index(rtrim(path, lit("/")), "/", -1))


def _join_distinct(names: Column) -> Column:
    return text.or_empty(
        array_join(array_distinct(arrays.filter_non_empty(names)), ", ")
    )


def _format_location(location: Column) -> Column:
    parents = F.filter(
        location["parents"], lambda parent: parent["level"].isin(*_LOCATION_LEVELS)
    )
    parent_names = coalesce(parents["formattedName"], arrays.string_array([]))
    return _join_distinct(concat(array(location["formattedName"]), parent_names))


def _code_to_label(code: Column) -> Column:
    """Convert 'FULL_TIME' to 'Full Time', treating any non-letter as a word boundary."""
    spaced = replace(text.or_empty(code), lit("_"), lit(" "))
    tokens = regexp_extract_all(spaced, lit(r"\p{L}+|\P{L}+"), 0)

    def capitalize(token: Column) -> Column:
        return concat(upper(substring(token, 1, 1)), lower(substr(token, lit(2))))

    return array_join(transform(tokens, capitalize), "")


def _extract_responsibility_section(block_texts: Column) -> Column:
    """Concatenate the blocks between the first responsibilities heading and the next unrelated one."""
    blocks = transform(block_texts, lambda block: text.strip(text.or_empty(block)))

    def is_responsibility_heading(block: Column) -> Column:
        return text.contains_any(block, RESPONSIBILITY_HEADINGS)

    after_heading = arrays.after_first(blocks, is_responsibility_heading)
    content = F.filter(after_heading, lambda block: ~is_responsibility_heading(block))
    section = arrays.before_first(content, lambda block: block.endswith(":"))
    bullet_chars = lit(text.DIGITS + " -•.)")
    responsibilities = transform(
        section, lambda block: ltrim(text.squeeze(block), bullet_chars)
    )
    return text.or_empty(
        array_join(arrays.filter_non_empty(responsibilities), text.LIST_SEPARATOR)
    )
