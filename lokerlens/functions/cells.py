"""Clean and classify string columns, referenced by name.

These run on every field of every posting in almost every job. They are written as SQL expressions,
which take one JVM call per column instead of dozens and keep query planning fast.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lokerlens.functions.text import WHITE_SPACE


def strip_whitespace(name: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return expr(_strip_sql(name))


def comparable(name: str) -> Column:
    """Normalize a column for comparison: strip whitespace, lowercase and replace null with ''."""
    return expr(f"lower(coalesce({_strip_sql(name)}, ''))")


def count_non_blank(names: Iterable[str]) -> Column:
    """Count how many of the named columns are neither null nor blank in each row."""
    return expr(" + ".join(f"if({_strip_sql(name)} != '', 1, 0)" for name in names))


def null_if_in(name: str, null_markers: Iterable[str]) -> Column:
    """Replace values that exactly match one of ``null_markers`` with null."""
    return expr(
        f"if(`{name}` IN ({', '.join(map(_sql_literal, null_markers))}), NULL, `{name}`)"
    )


def label_by_keyword(
    name: str, keyword_labels: Iterable[tuple[str, str]], unmatched: str, null: str
) -> Column:
    """Return the label of the first (keyword, label) pair whose keyword is in the lowercased value."""
    when_clauses = " ".join(
        f"WHEN contains(lower(`{name}`), {_sql_literal(keyword)}) THEN {_sql_literal(label)}"
        for keyword, label in keyword_labels
    )
    null_clause = f"WHEN lower(`{name}`) IS NULL THEN {_sql_literal(null)}"
    return expr(f"CASE {null_clause} {when_clauses} ELSE {_sql_literal(unmatched)} END")


def _strip_sql(name: str) -> str:
    # Trimming by a character set is slow, so skip it for values with printable ASCII at both ends.
    column = f"`{name}`"
    last_byte = f"substring(binary(`{name}`), -1)"
    can_skip_trim = f"{column} >= '!' AND {column} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return (
        f"if({can_skip_trim}, {column}, btrim({column}, {_sql_literal(WHITE_SPACE)}))"
    )


def _sql_literal(value: str) -> str:
    """Return ``value`` as a hex-encoded SQL string literal, so no characters need escaping."""
    return f"string(X'{value.encode().hex()}')"
