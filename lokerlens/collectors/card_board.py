"""Collector for the plain HTML board: result cards on listing pages and one detail page per job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    flatten,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from lokerlens import cleaning
from lokerlens.collectors import descriptions, fetches
from lokerlens.functions import arrays, dates, markup, payloads, text
from lokerlens.operators.joins import look_up
from lokerlens.operators.selection import (
    deduplicate_by_key,
    filter_without_pushdown,
    with_computed,
)
from lokerlens.schemas import POSTING_FIELDS

PLATFORM = "CardBoard"
BASE_URL = "https://cardboard.example"
DEFAULT_JOB_TYPE = "Tidak Disebutkan"

# CSS selectors for the listing and detail pages.
CARD_SELECTORS = ("div.base-card",)
CARD_TEXT_SELECTORS = {
    "job_title": ("h3.base-search-card__title",),
    "company_name": ("h4.base-search-card__subtitle", "a.hidden-nested-link"),
    "location": ("span.job-search-card__location",),
}
CARD_LINK_SELECTORS = ("a.base-card__full-link",)
CARD_DATE_SELECTORS = ("time",)
DESCRIPTION_SELECTORS = (
    "div.show-more-less-html__markup",
    "section.show-more-less-html",
    "div.description__text",
)
CRITERION_SELECTORS = ("li.description__job-criteria-item",)
CRITERION_LABEL_SELECTORS = ("h3", "span.description__job-criteria-subheader")
CRITERION_VALUE_SELECTORS = ("span.description__job-criteria-text",)

_JOB_POSTING_SCHEMA = """struct<
    `@type`: string,
    employmentType: string,
    datePosted: string,
    description: string,
    hiringOrganization: struct<name: string>,
    baseSalary: struct<value: struct<minValue: string, maxValue: string>>
>"""
_FETCH_COLUMNS = ("fetch_id", "crawl_id", "fetched_at")


def parse_cards(listings: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Parse cards from successful listing fetches, resolving relative dates against the fetch date."""
    card, date = col("card"), col("date")
    element_cols = {
        name: _first_match_or_self(card, selectors)
        for name, selectors in CARD_TEXT_SELECTORS.items()
    }
    element_cols["link"] = markup.first_element(card, *CARD_LINK_SELECTORS)
    element_cols["date"] = markup.first_element(card, *CARD_DATE_SELECTORS)
    date_text = text.first_non_empty(
        markup.attribute(date, "datetime"), markup.replace_tags_with_spaces(date)
    )
    return (
        fetches.filter_successful_fetches(listings)
        .select(
            *_FETCH_COLUMNS,
            posexplode(
                markup.elements(
                    markup.strip_comments_and_scripts("body"), *CARD_SELECTORS
                )
            ).alias("at", "card"),
        )
        .transform(with_computed, **element_cols)
        .select(
            *_FETCH_COLUMNS,
            (col("at") + 1).alias("card_no"),
            *(
                markup.inline_text(col(name)).alias(name)
                for name in CARD_TEXT_SELECTORS
            ),
            markup.resolve_link(markup.attribute(col("link"), "href"), base_url).alias(
                "job_url"
            ),
            text.squeeze(markup.decode_entities(date_text)).alias("age"),
        )
        .withColumn(
            "posted_date",
            dates.parse_relative_date(col("age"), dates.utc_day("fetched_at")),
        )
        .drop("age")
    )


def parse_titled_cards(listings: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return the :func:`parse_cards` rows that have a title. Untitled cards are not jobs."""
    return filter_without_pushdown(
        parse_cards(listings, base_url), col("job_title") != ""
    )


def detail_pages(details: DataFrame) -> DataFrame:
    """Return successful detail fetches with their ``page`` HTML and JSON-LD JobPosting ``node``."""
    return fetches.filter_successful_fetches(details).select(
        *_FETCH_COLUMNS,
        "url",
        markup.strip_comments_and_scripts("body").alias("page"),
        _job_posting_node(col("body")).alias("node"),
    )


def with_description(pages: DataFrame) -> DataFrame:
    """Add the HTML ``description`` to :func:`detail_pages` rows, falling back to the JSON-LD node."""
    page_description = markup.inner_markup(
        markup.first_element(col("page"), *DESCRIPTION_SELECTORS)
    )
    return with_computed(
        pages, description=coalesce(page_description, "node.description", lit(""))
    )


def with_stated_fields(pages: DataFrame) -> DataFrame:
    """Add the explicit fields of :func:`detail_pages`: company, date, salary, job type and seniority."""
    node = col("node")
    salary = node["baseSalary"]["value"]

    def clean_node_value(value: Column) -> Column:
        return text.squeeze(text.or_empty(value))

    def extract_criteria_texts(selectors: tuple[str, ...]) -> Column:
        return transform(
            "criteria",
            lambda entry: markup.replace_tags_with_spaces(
                _first_match_or_self(entry, selectors)
            ),
        )

    def parse_criterion(label: Column, value: Column) -> Column:
        heading = lower(text.squeeze(label))
        field = when(heading.contains("employment type"), "job_type").when(
            heading.contains("seniority level"), "experience_level"
        )
        return struct(field.alias("field"), text.squeeze(value).alias("value"))

    def get_last_criterion_value(field: str) -> Column:
        return arrays.last_where(
            col("criteria"),
            lambda entry: (entry["field"] == field) & (entry["value"] != ""),
        )["value"]

    criteria_cols = {
        "labels": extract_criteria_texts(CRITERION_LABEL_SELECTORS),
        "values": extract_criteria_texts(CRITERION_VALUE_SELECTORS),
    }
    labels, values = (
        markup.decode_entities_in_array(col(name)) for name in criteria_cols
    )
    fields = {
        "company_name": clean_node_value(node["hiringOrganization"]["name"]),
        "posted_date": regexp_extract(
            clean_node_value(node["datePosted"]), rf"\A{dates.DATE_PATTERN}", 0
        ),
        "salary_range": clean_node_value(
            concat(salary["minValue"], lit(" - "), salary["maxValue"])
        ),
        "job_type": coalesce(
            get_last_criterion_value("job_type"),
            clean_node_value(node["employmentType"]),
        ),
        "experience_level": text.or_empty(get_last_criterion_value("experience_level")),
    }
    return (
        pages.withColumn("criteria", markup.elements(col("page"), *CRITERION_SELECTORS))
        .transform(with_computed, **criteria_cols)
        .withColumn("criteria", zip_with(labels, values, parse_criterion))
        .withColumns(fields)
    )


def collect(
    listings: DataFrame,
    details: DataFrame | None,
    min_filled: int = cleaning.DEFAULT_MIN_FILLED,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Return deduplicated postings that meet the completeness threshold.

    If ``details`` is None, only the listing cards are used.
    """
    latest_details = _parse_latest_details(
        listings.limit(0) if details is None else details
    )
    detail = col("detail")
    fields = {
        "company_name": text.first_non_empty(detail["company_name"], "company_name"),
        "job_type": text.first_non_empty(detail["job_type"], lit(DEFAULT_JOB_TYPE)),
        "experience_level": text.or_empty(detail["experience_level"]),
        "education_req": text.or_empty(detail["education_req"]),
        "salary_range": text.first_non_empty(
            detail["salary_range"], detail["salary_text"]
        ),
        "job_requirements": text.or_empty(detail["job_requirements"]),
        "job_responsibilities": text.or_empty(detail["job_responsibilities"]),
        "posted_date": text.first_non_empty(detail["posted_date"], "posted_date"),
    }
    # The join key is skewed: a promoted job's URL appears on a large share of all listing pages.
    joined = look_up(
        parse_titled_cards(listings, base_url), latest_details, ["job_url"], "left"
    )
    order_cols = ["fetch_id", "card_no"]
    deduplicated = fetches.deduplicate_postings(
        joined.withColumns(fields), PLATFORM, order_cols
    )
    return cleaning.filter_by_completeness(deduplicated, min_filled).select(
        *order_cols, *POSTING_FIELDS
    )


def _parse_latest_details(details: DataFrame) -> DataFrame:
    """Parse the latest successful fetch of each ``job_url`` into a ``detail`` struct."""
    details = details.filter(col("url") != "")
    pages = detail_pages(
        fetches.prefilter_fetches(details, fetches.get_latest_fetch_ids(details, "url"))
    )
    parsed = (
        pages.transform(with_stated_fields)
        .transform(with_description)
        .transform(descriptions.with_inferred_terms)
        .transform(descriptions.with_bullet_lists)
    )
    detail_cols = [
        name for name in parsed.columns if name in (*POSTING_FIELDS, "salary_text")
    ]
    latest = deduplicate_by_key(
        parsed.select("url", "fetch_id", *detail_cols), ["url"], [desc("fetch_id")]
    )
    return latest.select(
        col("url").alias("job_url"), struct(*detail_cols).alias("detail")
    )


def _first_match_or_self(element: Column, selectors: tuple[str, ...]) -> Column:
    return coalesce(markup.first_element(element, *selectors), element)


def _job_posting_node(page: Column) -> Column:
    """Return the page's first JSON-LD object with a JobPosting type, or null."""
    # Quote salary amounts to report them as written; parsing would turn 5000000.0 into 5000000.
    salary_pattern = (
        rf'([{{,]\s*"(?:minValue|maxValue)"\s*:\s*)({payloads.NUMBER_PATTERN})'
    )

    def parse_nodes(script: Column) -> Column:
        parsed_json = payloads.read_json(
            regexp_replace(script, salary_pattern, '$1"$2"'),
            one=("$", _JOB_POSTING_SCHEMA),
            many=("$", f"array<{_JOB_POSTING_SCHEMA}>"),
        )
        return arrays.bind_once(
            parsed_json, lambda parsed: coalesce(parsed["many"], array(parsed["one"]))
        )

    all_nodes = flatten(transform(fetches.extract_json_ld_scripts(page), parse_nodes))
    return arrays.first_where(
        all_nodes, lambda node: lower(node["@type"]).contains("jobposting")
    )
