"""Deduplication keys, company normalisation, completeness and keyword search for job postings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from lokerlens.functions import cells, dates, text
from lokerlens.schemas import POSTING_FIELDS

# Placeholders for missing values in spreadsheets and DataFrame exports.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "nan",
    "NaN",
    "None",
)

# Legal forms that job boards include inconsistently in company names.
LEGAL_FORMS = ("pt", "cv", "tbk")

POSTING_KEY_FIELDS = ("job_title", "company_name", "location", "posted_date")
SEARCH_FIELDS = (
    "job_title",
    "company_name",
    "location",
    "job_requirements",
    "job_responsibilities",
)
CONTENT_FIELDS = tuple(name for name in POSTING_FIELDS if name != "source_platform")


def fingerprint(*values: Column | str) -> Column:
    """Hash a tuple of strings to a 32-byte SHA-256 digest, to avoid shuffling long strings.

    The null marker and the value terminator are bytes that never occur in UTF-8, so different
    tuples never produce the same hash input.
    """
    null_marker = expr("string(X'FE')")
    terminator = expr("string(X'FF')")
    hash_input = concat(
        *(
            part
            for value in values
            for part in (coalesce(value, null_marker), terminator)
        )
    )
    # A non-nullable result stops joins from recomputing the hash in an inferred null filter.
    return coalesce(unhex(sha2(hash_input, 256)), lit(b""))


def posting_key() -> Column:
    """Build a deduplication key from platform and case-insensitive title, company, location, date."""
    return fingerprint(
        text.or_empty("source_platform"), *map(cells.comparable, POSTING_KEY_FIELDS)
    )


def posted_month() -> Column:
    """Return the month of ``posted_date``, or 'undated'. It is constant within a posting key."""
    posted_date = dates.exact_day(cells.strip_whitespace("posted_date"))
    return coalesce(dates.month_label(posted_date), lit("undated"))


def company_key(name: Column | str = "company_name") -> Column:
    """Normalise a company name so that 'PT X', 'PT. X Tbk.' and 'X, PT' share one key.

    The key is null if the name contains only a legal form.
    """
    non_alphanumeric = r"[^\p{L}\p{N}]"
    separator_pattern = f"(?:{non_alphanumeric}++(?:{text.build_phrase_pattern(LEGAL_FORMS)}(?={non_alphanumeric}))?)++"
    padded = concat(lit(" "), lower(name), lit(" "))
    return text.empty_as_null(trim(regexp_replace(padded, separator_pattern, " ")))


def count_filled_fields() -> Column:
    """Count how many of the ten content fields are non-blank."""
    return cells.count_non_blank(CONTENT_FIELDS)


def mentions_keyword(keyword: str) -> Column:
    """Check whether title, company, location or description contains ``keyword``, ignoring case."""
    search_term = keyword.strip(text.WHITE_SPACE).lower()
    if not search_term:
        return lit(True)
    return lower(concat_ws(" ", *map(text.or_empty, SEARCH_FIELDS))).contains(
        search_term
    )
