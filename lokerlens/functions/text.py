"""Text functions: Unicode whitespace handling, tokenisation and bullet list cleaning."""

import re
import string
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    btrim,
    coalesce,
    concat,
    contains,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    transform,
    trim,
    when,
)

from lokerlens.functions import arrays

# Characters with the Unicode White_Space property. By default, Spark's trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
DIGITS = "0123456789"
BULLET_MARKS = "-•●*.()"
LIST_SEPARATOR = " | "

# Letters, numbers and the underscore. U+10400 is already a letter, but is listed because Java's
# lookbehind works on whole code points only if the pattern contains a non-BMP character.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010400]"
_WORD_BOUNDARY = "(?:(?<={0})(?!{0})|(?<!{0})(?={0}))".format(WORD_CHARACTER)

# Token characters; the symbols keep terms such as node.js and ui/ux intact. Java matches an
# enumerated character class up to five times faster than the equivalent ranges.
_ALPHANUMERIC_CHARS = string.ascii_lowercase + DIGITS
_TOKEN_SYMBOLS = "+#./"
_TOKEN = f"[{_ALPHANUMERIC_CHARS}{_TOKEN_SYMBOLS}]+"


def strip(value: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(value, lit(WHITE_SPACE))


def squeeze(value: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(value, r"(?U)\s(?:\s+|(?<! ))", " "))


def or_empty(value: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(value, lit(""))


def empty_as_null(value: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(value, lit(""))


def first_non_empty(*values: Column | str) -> Column:
    """Return the first value that is neither null nor empty, or '' if there is none."""
    return coalesce(*map(empty_as_null, values), lit(""))


def build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the literal ``phrases``, preferring earlier ones.

    Phrases are grouped by first character so the engine need not try each one at every position.
    """
    suffixes_by_initial: dict[str, list[str]] = {}
    for phrase in filter(None, phrases):
        suffixes_by_initial.setdefault(re.escape(phrase[0]), []).append(
            re.escape(phrase[1:])
        )
    branches = "|".join(
        f"{initial}(?:{'|'.join(suffixes)})"
        for initial, suffixes in suffixes_by_initial.items()
    )
    return (
        f"(?=[{''.join(suffixes_by_initial)}])(?:{branches})"
        if suffixes_by_initial
        else "(?!)"
    )


def contains_any(value: Column, phrases: Iterable[str]) -> Column:
    """Check whether ``value`` contains any of the lowercase ``phrases``, ignoring case."""
    return lower(value).rlike(build_phrase_pattern(phrases))


def tokens(value: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates.

    A token starts and ends at a word boundary: 'Excel. C# node.js' gives excel, c and node.js.
    """
    ascii_tokens = _extract_matches(
        value,
        f"([{_ALPHANUMERIC_CHARS}][{_ALPHANUMERIC_CHARS}{_TOKEN_SYMBOLS}]*)(?<![{_TOKEN_SYMBOLS}])",
    )
    return when(_has_only_ascii_words(value), ascii_tokens).otherwise(
        _unicode_tokens(value)
    )


def extract_matching_tokens(value: Column, vocabulary: Collection[str]) -> Column:
    """Return the distinct :func:`tokens` of ``value`` that are in ``vocabulary``."""
    valid_terms = (term for term in vocabulary if re.fullmatch(rf"\b{_TOKEN}\b", term))
    pattern = f"[^{_ALPHANUMERIC_CHARS}{_TOKEN_SYMBOLS}][{_TOKEN_SYMBOLS}]*({build_phrase_pattern(valid_terms)})(?![{_TOKEN_SYMBOLS}]*[{_ALPHANUMERIC_CHARS}])"
    ascii_matches = array_distinct(_extract_matches(concat(lit(" "), value), pattern))
    unicode_matches = array_intersect(
        _unicode_tokens(value), arrays.string_array(vocabulary)
    )
    return when(_has_only_ascii_words(value), ascii_matches).otherwise(unicode_matches)


def words(value: Column | str) -> Column:
    """Split text into lowercase alphanumeric words."""
    return _extract_matches(value, r"([\p{L}\p{N}]+)")


def extract_matching_words(value: Column, vocabulary: Iterable[str]) -> Column:
    """Extract all whole-word occurrences of the lowercase terms in ``vocabulary``."""
    valid_terms = sorted(term for term in vocabulary if re.fullmatch(r"\w+", term))
    # Run a cheap ASCII check on the preceding character first, and the Unicode check only on a match.
    word_pattern = f"({build_phrase_pattern(valid_terms)})(?!{WORD_CHARACTER})"
    pattern = f"[^{_ALPHANUMERIC_CHARS}](?={word_pattern})(?<!{WORD_CHARACTER})"
    return _extract_matches(concat(lit(" "), value), pattern)


def clean_bullet_items(items: Column) -> Column:
    """Strip bullets and numbering, drop empty items and deduplicate case-insensitively."""
    leading = lit(WHITE_SPACE + DIGITS + BULLET_MARKS)
    trailing = lit(" -")
    stripped_items = transform(
        items, lambda item: rtrim(ltrim(item, leading), trailing)
    )
    return arrays.distinct_ignoring_case(arrays.filter_non_empty(stripped_items))


def _extract_matches(value: Column | str, pattern: str) -> Column:
    return regexp_extract_all(lower(value), lit(pattern), 1)


def _unicode_tokens(value: Column | str) -> Column:
    return _extract_matches(value, f"{_WORD_BOUNDARY}({_TOKEN}){_WORD_BOUNDARY}")


def _has_only_ascii_words(value: Column | str) -> Column:
    """Check whether text is ASCII with no underscores, which allows much faster patterns."""
    return (octet_length(value) == length(value)) & ~contains(value, lit("_"))
