"""JSON payload functions: strict parsing, variant handling and schemaless traversal."""

import json
import re
from collections.abc import Collection, Iterator
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from lokerlens.functions import arrays, text
from lokerlens.functions.batched import arrow_batched

# Casting to this type checks whether a value is an object without copying its fields.
ANY_OBJECT_SCHEMA = "struct<>"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Maps the first word of a variant schema to its JSON type. Unlisted types are numbers.
_TYPE_NAMES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key; by default Spark rejects the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_json(document: Column, **field_specs: tuple[str, str]) -> Column:
    """Parse a JSON string once and return the ``name=(path, type)`` fields as a struct.

    A field is null if it is missing or cannot be cast to its type. The struct is null unless the
    entire string is valid JSON. Spark stops reading after the first complete value, so the input
    is wrapped in an object whose sentinel field is reached only if there is no trailing content.
    """
    wrapped = try_parse_json(concat(lit('{"value":'), document, lit(',"ended":true}')))

    def extract_fields(root: Column) -> Column:
        fields = (
            try_variant_get(root, "$.value" + path.removeprefix("$"), data_type).alias(
                name
            )
            for name, (path, data_type) in field_specs.items()
        )
        return when(try_variant_get(root, "$.ended", "boolean"), struct(*fields))

    return arrays.bind_once(wrapped, extract_fields)


def json_value(document: Column, path: str, data_type: str) -> Column:
    """Extract a single value from a JSON string using :func:`read_json`."""
    return read_json(document, value=(path, data_type))["value"]


def try_cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null if the cast fails."""
    return try_variant_get(value, "$", data_type)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def string_or_null(value: Column) -> Column:
    """Return the value of a string variant, or null for any other type."""
    return when(is_string(value), try_cast_variant(value, "string"))


def scalar_text(value: Column) -> Column:
    """Cast a string, number or boolean variant to a string; null for arrays, objects and null."""
    is_container = schema_of_variant(value).endswith(">")
    return when(~is_container, try_cast_variant(value, "string"))


def first_truthy_text(*values: Column) -> Column:
    """Return the first variant that is not missing, null, false, 0 or empty as a string, or ''."""

    def is_truthy(value: Column) -> Column:
        string_value = try_cast_variant(value, "string")
        return (string_value != "") & (
            ~string_value.isin("false", "0", "0.0", "[]", "{}") | is_string(value)
        )

    return text.or_empty(
        try_cast_variant(arrays.first_where(array(*values), is_truthy), "string")
    )


def find_scalars_by_key(document: Column, key_pattern: str) -> Column:
    """Find the strings and numbers, at any depth, whose key matches ``key_pattern``.

    Matches are returned as variants in document order. Parsing to a variant sorts the keys, so
    the raw string is searched instead; it must be valid JSON with no whitespace between tokens.
    """
    field_pattern = (
        f'[{{,]"(?={key_pattern})[^"]*+":({_STRING_PATTERN}|{NUMBER_PATTERN})'
    )
    matches = regexp_extract_all(document, lit(field_pattern), 1)
    return transform(matches, lambda value: try_parse_json(value))


def find_objects_with_keys(
    documents: Column, keys: Collection[str], wrapper_key: str
) -> Column:
    """Find every object, at any depth of the JSON ``documents``, that has any of ``keys``.

    If an object's ``wrapper_key`` holds another object, the inner one is used in its place. The
    result is an array of (payload_no, depth, json) in document order, parents before children. A
    variant would lose that order, so documents that may contain a key are traversed in Python.
    """
    target_keys = frozenset(keys)
    match_schema = (
        StructType()
        .add("payload_no", "integer")
        .add("depth", "integer")
        .add("json", "string")
    )

    @arrow_batched(ArrayType(match_schema))
    def find_objects(json_strings: list[str]) -> list[tuple[int, int, str]]:
        matches = []
        for payload_no, document in enumerate(json_strings, start=1):
            for depth, value in _walk_json(json.loads(document)):
                if isinstance(value, dict):
                    unwrapped = (
                        value[wrapper_key]
                        if isinstance(value.get(wrapper_key), dict)
                        else value
                    )
                    if not target_keys.isdisjoint(unwrapped):
                        matches.append((payload_no, depth, _to_compact_json(unwrapped)))
        return matches

    prefilter_pattern = (
        rf'"{text.build_phrase_pattern(sorted(target_keys))}"|\\u00[2-7]'
    )
    candidates = transform(
        documents, lambda doc: when(doc.rlike(prefilter_pattern), doc).otherwise("0")
    )
    return find_objects(candidates)


def value_paths(document: Column) -> Column:
    """Return the distinct (path, json_type) pairs in a JSON object; paths look like 'skills[].name'.

    Traversal is breadth-first. The number of opening brackets is an upper bound on the nesting
    depth, so one iteration per bracket reaches every level.
    """

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = transform(
            map_entries(try_cast_variant(value, "map<string, variant>")),
            lambda entry: make_node(concat_ws(".", path, entry["key"]), entry["value"]),
        )
        elements = transform(
            try_cast_variant(value, "array<variant>"),
            lambda item: make_node(concat(path, lit("[]")), item),
        )
        return coalesce(fields, elements, array())

    def get_path_and_type(node: Column) -> Column:
        schema = coalesce(schema_of_variant(node["value"]), lit("VOID"))
        json_type = arrays.map_lookup(substring_index(schema, "<", 1), _TYPE_NAMES)
        return struct(
            node["path"].alias("path"),
            coalesce(json_type, lit("number")).alias("json_type"),
        )

    def visit_next_level(state: Column, _: Column) -> Column:
        def update_state(level: Column) -> Column:
            path_types = concat(state["shapes"], transform(level, get_path_and_type))
            return struct(level.alias("level"), path_types.alias("shapes"))

        next_state = arrays.bind_once(
            flatten(transform(state["level"], get_children)), update_state
        )
        return when(size(state["level"]) > 0, next_state).otherwise(state)

    root = array(make_node(lit(None), try_parse_json(document)))
    initial_state = struct(root, array()).cast(
        "struct<level: array<struct<path: string, value: variant>>,"
        " shapes: array<struct<path: string, json_type: string>>>"
    )
    brackets = regexp_extract_all(document, lit(r"[\[{]"), 0)
    return array_distinct(
        aggregate(brackets, initial_state, visit_next_level)["shapes"]
    )


def _to_compact_json(value: Any) -> str:
    """Serialise to compact JSON. Numbers that overflow a double remain valid JSON numbers."""
    json_string = json.dumps(value, separators=(",", ":"))
    if "Infinity" not in json_string:
        return json_string
    return re.sub(
        f"({_STRING_PATTERN})|Infinity", lambda match: match[1] or "1e999", json_string
    )


def _walk_json(root: Any) -> Iterator[tuple[int, Any]]:
    """Yield (depth, value) for a JSON value and all its descendants, in document order."""
    stack = [(0, root)]
    while stack:
        depth, value = node = stack.pop()
        yield node
        if isinstance(value, dict | list):
            children = value.values() if isinstance(value, dict) else value
            stack += [(depth + 1, child) for child in reversed(children)]
