"""Date parsing and truncation functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    lit,
    lower,
    regexp_extract,
    substring_index,
    trunc,
    try_multiply,
    unix_seconds,
    when,
)

from lokerlens.functions import arrays, text

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_SECONDS_PER_DAY = 86_400
_HOUR = "(?:[01][0-9]|2[0-3])"
_SIXTY = "[0-5][0-9]"
_TIME_PATTERN = f"{_HOUR}:{_SIXTY}(?::{_SIXTY}(?:[.,][0-9]+)?)?"
_TIMEZONE_PATTERN = f"(?:Z|[+-]{_HOUR}(?::?{_SIXTY})?)"

# Relative date terms used by job boards, in English and Indonesian.
_SAME_DAY_PHRASES = ("today", "hari ini", "just now", "baru saja")
_UNIT_DAYS = {"day": 1, "hari": 1, "week": 7, "minggu": 7, "month": 30, "bulan": 30}


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def month_label(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(date.cast("string"), "-", 2)


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as yyyy-MM."""
    return month_label(utc_day(timestamp))


def exact_day(value: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, returning null if it is invalid."""
    return _parse_date_prefix(value, rest="")


def written_day(value: Column) -> Column:
    """Extract the date part of an ISO date or datetime, ignoring its time zone; '' if invalid."""
    return text.or_empty(
        _parse_date_prefix(
            value, rest=f"(?:[T ]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?"
        ).cast("string")
    )


def parse_relative_date(date_text: Column, reference_date: Column) -> Column:
    """Resolve text like '3 days ago' or 'baru saja' against ``reference_date``; '' if invalid."""
    age_pattern = f"([0-9]+) ?({text.build_phrase_pattern(_UNIT_DAYS)})"
    count, unit = (
        regexp_extract(lower(date_text), age_pattern, group) for group in (1, 2)
    )
    days_ago = when(text.contains_any(date_text, _SAME_DAY_PHRASES), 0).otherwise(
        try_multiply(count.try_cast("int"), arrays.map_lookup(unit, _UNIT_DAYS, "int"))
    )
    is_in_range = days_ago <= datediff(reference_date, lit("0001-01-01").cast("date"))
    return text.or_empty(
        when(is_in_range, date_sub(reference_date, days_ago)).cast("string")
    )


def _parse_date_prefix(value: Column | str, rest: str) -> Column:
    date_text = regexp_extract(value, rf"\A(?!0000)({DATE_PATTERN}){rest}\z", 1)
    return text.empty_as_null(date_text).try_cast("date")
