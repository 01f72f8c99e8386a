"""Job offer functions: salary parsing, and formatting of salaries and years of experience."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    format_number,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    translate,
    when,
)

from lokerlens.functions import arrays, text

# Monthly pay outside this rupiah range is treated as a parsing error.
MIN_PLAUSIBLE_PAY = 500_000
MAX_PLAUSIBLE_PAY = 100_000_000
MILLION = 1_000_000

# An amount in free text: currency, number and an optional k or m suffix.
_AMOUNT_PATTERN = "(?i)(?:rp|idr) ?[0-9.,]+(?: ?[km])?"

# Unit suffix multipliers, and a number with optional thousands separators, decimals and unit.
_UNIT_MULTIPLIERS = {
    "juta": MILLION,
    "jt": MILLION,
    "m": MILLION,
    "ribu": 1_000,
    "rb": 1_000,
    "k": 1_000,
}
_NUMBER_PATTERN = rf"([0-9]+(?:[.,][0-9]{{3}})*+)(?:[.,]([0-9]+))?(?: ?({'|'.join(_UNIT_MULTIPLIERS)})(?![a-z]))?"

# A number or range. The second number is matched only after a range separator such as '-' or 'to'.
_RANGE_SEPARATOR_PATTERN = (
    r"(?:,-)?\s*(?:[-–—~]|s[./]?d\.?|sampai(?: dengan)?|hingga|to)\s*(?:rp\.?|idr)?\s*"
)
_NUMBER_OR_RANGE_PATTERN = (
    f"{_NUMBER_PATTERN}(?:{_RANGE_SEPARATOR_PATTERN}{_NUMBER_PATTERN})?"
)


def format_rupiah(amount: Column) -> Column:
    """Format an integer amount as 'Rp 1.234.567'."""
    return concat(lit("Rp "), replace(format_number(amount, 0), lit(","), lit(".")))


def pay_range_text(low: Column, high: Column) -> Column:
    """Format a range as 'Rp a - Rp b' without decimals. Equal or single bounds give one amount."""
    bounds = array_distinct(array(low, high))
    return array_join(
        transform(bounds, lambda bound: format_rupiah(bound.try_cast("bigint"))), " - "
    )


def extract_pay_text(plain_text: Column) -> Column:
    """Extract the first two rupiah amounts verbatim, joined by ' - '; '' if there are none."""
    return array_join(
        F.slice(regexp_extract_all(plain_text, lit(_AMOUNT_PATTERN), 0), 1, 2), " - "
    )


def average_pay(salary_range: Column | str) -> Column:
    """Return the mean of the first two numbers in a salary string, its only number, or null.

    Dots and commas are both treated as thousands separators and units are ignored, so '5jt - 6jt'
    gives 5.5. The salary text audit shows which formats are affected.
    """
    cleaned_text = replace(replace(salary_range, lit(".")), lit(","))
    numbers = regexp_extract_all(cleaned_text, lit("[0-9]+"), 0)
    first, second = (get(numbers, index).cast("double") for index in (0, 1))
    return (first + coalesce(second, first)) / 2


def intended_pay(salary_range: Column | str) -> Column:
    """Return the first amount, or the midpoint of the first range, in a salary string.

    Unlike :func:`average_pay`, this parses units and decimals. In '4-6 jt' the unit of the upper
    bound also applies to the lower bound.
    """

    def parse_amount(amount_text: Column) -> Column:
        integer_part, decimal_part, unit = (
            regexp_extract(amount_text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
        )
        number = concat(translate(integer_part, ".,", ""), lit("."), decimal_part).cast(
            "double"
        )
        multiplier = arrays.map_lookup(unit, _UNIT_MULTIPLIERS, "int")
        return struct(number.alias("number"), multiplier.alias("unit"))

    def compute_midpoint(amounts: Column) -> Column:
        low = get(amounts, 0)
        high = coalesce(get(amounts, 1), low)
        low_multiplier = coalesce(
            low["unit"], when(low["number"] < 1_000, high["unit"]), lit(1)
        )
        return (
            low["number"] * low_multiplier
            + high["number"] * coalesce(high["unit"], lit(1))
        ) / 2

    base_pay = regexp_extract(lower(salary_range), _NUMBER_OR_RANGE_PATTERN, 0)
    return arrays.bind_once(
        transform(regexp_extract_all(base_pay, lit(_NUMBER_PATTERN), 0), parse_amount),
        compute_midpoint,
    )


def plausible_pay(salary: Column) -> Column:
    """Return ``salary`` if it is within the plausible monthly range, otherwise null."""
    return when(salary.between(MIN_PLAUSIBLE_PAY, MAX_PLAUSIBLE_PAY), salary)


def format_years(years: Column) -> Column:
    """Format a number or range of years as 'n tahun', preserving nulls."""
    return concat(years.cast("string"), lit(" tahun"))


def years_range_text(least: Column, most: Column) -> Column:
    """Format optional bounds as 'a-b tahun', 'a tahun', '>= a tahun', '<= b tahun' or ''."""
    prefix = when(least.isNull(), "<= ").when(most.isNull(), ">= ").otherwise("")
    bounds = array_join(
        array_distinct(arrays.filter_non_empty(array(least, most))), "-"
    )
    return text.or_empty(format_years(concat(prefix, text.empty_as_null(bounds))))
