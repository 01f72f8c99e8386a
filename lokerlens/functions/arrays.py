"""Helper expressions for array columns."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    concat,
    from_json,
    get,
    lit,
    lower,
    size,
    transform,
    try_element_at,
)

ColumnFunction = Callable[[Column], Column]


def bind_once(value: Column, func: ColumnFunction) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of type ``data_type``.

    The value is passed as a single JSON string, which Spark constant-folds during planning.
    Building it element by element would take one JVM call per element.
    """
    return from_json(lit(json.dumps(value)), data_type)


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal."""
    return collection_literal(list(values), "array<string>")


def map_lookup(
    key: Column | str, mapping: Mapping[str, Any], value_type: str = "string"
) -> Column:
    """Return the value for ``key`` in ``mapping``, or null if the key is missing."""
    return try_element_at(
        collection_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_where(items: Column, predicate: ColumnFunction) -> Column:
    """Return the first element matching ``predicate``, or null."""
    return get(F.filter(items, predicate), 0)


def last_where(items: Column, predicate: ColumnFunction) -> Column:
    """Return the last element matching ``predicate``, or null."""
    return try_element_at(F.filter(items, predicate), lit(-1))


def before_first(items: Column, predicate: ColumnFunction) -> Column:
    """Return the elements before the first ``predicate`` match, or all of them if none matches."""
    return bind_once(
        items, lambda bound: F.slice(bound, 1, _position(bound, predicate) - 1)
    )


def after_first(items: Column, predicate: ColumnFunction) -> Column:
    """Return the elements after the first ``predicate`` match, or an empty array if none matches."""
    return bind_once(
        items,
        lambda bound: F.slice(bound, _position(bound, predicate) + 1, size(bound)),
    )


def filter_non_empty(items: Column) -> Column:
    """Remove nulls and empty strings from the array."""
    return F.filter(items, lambda item: item != "")


def lowercase_all(items: Column) -> Column:
    """Lowercase every string in the array."""
    return transform(items, lambda item: lower(item))


def distinct_ignoring_case(items: Column) -> Column:
    """Deduplicate strings case-insensitively, keeping first occurrences in their original order."""

    def keep_first_occurrences(bound: Column) -> Column:
        return bind_once(
            lowercase_all(bound),
            lambda keys: F.filter(
                bound, lambda _, index: array_position(keys, keys[index]) == index + 1
            ),
        )

    return bind_once(items, keep_first_occurrences)


def exclude_ignoring_case(items: Column, excluded: Column) -> Column:
    """Remove the strings that appear in ``excluded``, ignoring case."""
    return bind_once(
        lowercase_all(excluded),
        lambda keys: F.filter(items, lambda item: ~array_contains(keys, lower(item))),
    )


def _position(items: Column, predicate: ColumnFunction) -> Column:
    """Return the 1-based position of the first ``predicate`` match, or size + 1 if none matches."""
    match_flags = concat(transform(items, predicate), array(lit(True)))
    return array_position(match_flags, True).cast("int")
