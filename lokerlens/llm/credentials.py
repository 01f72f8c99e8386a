"""Secrets in documents, with the parts of multipart credentials linked. Built-in functions only.

Some patterns are telling on their own and are always reported. Others, such as a user name, a host
or a random-looking string, are everywhere in clean text. Such a weak candidate is reported only
when a part with a complementary role stands near it in the same scope, which an interval join
finds out. A scope is a paragraph: blank lines end it.

A span covers a value, and the name that it is assigned to only on request. Positions count code
points from 0, and ends are exclusive. Results never hold the values themselves.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    exists,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from lokerlens.functions.arrays import bind_once, string_array, map_lookup
from lokerlens.llm.documents import document_key, normalized_text, join_results
from lokerlens.llm.workspace import Workspace
from lokerlens.operators.joins import look_up

MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPattern:
    """A kind of part: a ``value`` behind a ``lead``, both patterns without capturing groups.

    Matches are leftmost and do not overlap; those whose value lacks ``check`` are then dropped.
    """

    kind: str
    role: str
    value: str
    lead: str = ""
    check: str = ""
    is_weak: bool = False

    @property
    def pattern(self) -> str:
        """The whole pattern, with the value as group 1."""
        return f"(?i:{self.lead})({self.value})"


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_TOKEN = r"[A-Za-z0-9+/_.=-]"
_UNQUOTED = r"""[^\s"'<>,;]"""
_SERVICE_URL_PREFIX = (
    r"https?://api\.|(?:postgres(?:ql)?|mysql|mongodb|redis|amqps?|s?ftp|ssh|s3)://"
)

PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        f"{_TOKEN}+",
        lead=f"(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}",
        check=".{6}",
    ),
    CredentialPattern("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "secret", "[0-9a-f]{24,}"),
    CredentialPattern(
        "key",
        "secret",
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        is_weak=True,
    ),
    CredentialPattern(
        "passcode",
        "secret",
        f"{_UNQUOTED}+",
        lead=f"(?=p)(?<![a-z])(?:(?:passphrase|pass|pwd|pin){_ASSIGNMENT}"
        f"|(?:password|passwd){_ASSIGNMENT}(?!{_TOKEN}{{6,}}+(?!{_UNQUOTED})))",
        is_weak=True,
    ),
    CredentialPattern(
        "user",
        "identifier",
        f"{_UNQUOTED}+",
        lead=f"(?:user(?:_?name|_?id)?|login|client_?id|account_?id){_ASSIGNMENT}",
        is_weak=True,
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        f"{_UNQUOTED}+",
        lead=f"(?<![a-z])(?:(?:host|endpoint|server){_ASSIGNMENT}|(?={_SERVICE_URL_PREFIX}))",
        is_weak=True,
    ),
)

# The roles whose presence confirms a weak candidate of each role.
_COMPLEMENTARY_KINDS = {
    "secret": ["identifier", "endpoint"],
    "identifier": ["secret"],
    "endpoint": ["secret"],
}
_SCOPE_BREAK = CredentialPattern("break", "break", r"\n[\x20\t\r]*+\n\s*+")


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = PATTERNS,
    reach: int = MAX_LINK_DISTANCE,
    with_lead: Sequence[str] = (),
) -> DataFrame:
    """(doc_id, spans) for each row; a span is (start, kind, end).

    Spans are ordered by start and then as their patterns are; those of different kinds may overlap.
    A weak candidate needs a complementary part, weak or not, that does not overlap it and lies at
    most ``reach`` code points away. A null, empty or clean text has an empty list. Spans of the
    kinds in ``with_lead`` cover their whole match; distances are still those between values.
    """
    scanned = _scan(docs, patterns)
    kinds = string_array(pattern.kind for pattern in patterns)
    lead = when(col("kind").isin(list(with_lead)), col("lead")).otherwise(0)
    start = (col("start") - lead).alias("start")
    span = struct(
        start, array_position(kinds, col("kind")).alias("order"), "kind", "end"
    )
    in_order = transform(
        sort_array(collect_list(span)), lambda s: s.dropFields("order")
    )
    found = (
        _select_reported_parts(scanned, reach)
        .groupBy("key")
        .agg(in_order.alias("spans"))
    )
    return look_up(scanned.select("key"), found, ["key"], "left").select(
        "key.doc_id", coalesce("spans", array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = PATTERNS,
    reach: int = MAX_LINK_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """``docs`` with every run of reported spans in ``text`` replaced by ``placeholder``.

    All rows and columns stay, and a text without spans, a null one too, is left as it is.
    """
    earlier = Window.partitionBy("key").orderBy("start", "end")
    covered_to = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    gap = struct(coalesce(covered_to, lit(0)).alias("start"), col("start").alias("end"))
    clear = (
        _select_reported_parts(_scan(docs, patterns), reach)
        .withColumn("gap", when(covered_to.isNull() | (covered_to < col("start")), gap))
        .groupBy("key")
        .agg(sort_array(collect_list("gap")).alias("gaps"), F.max("end").alias("tail"))
    )

    # Each cut in a string walks it from its start. In UTF-32 a position is found at once.
    def between_spans(encoded: Column) -> Column:
        def piece(gap: Column) -> Column:
            part = encoded.substr(4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"]))
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        return transform("gaps", piece)

    text = col("row.text")
    valid = make_valid_utf8(text)
    pieces = bind_once(encode(valid, "UTF-32"), between_spans)
    redacted = concat_ws(placeholder, pieces, substr(valid, col("tail") + 1))
    row = col("row").withField(
        "text", when(col("gaps").isNull(), text).otherwise(redacted)
    )
    return join_results(docs, clear, "left").select(row.alias("row")).select("row.*")


def _scan(docs: DataFrame, patterns: Sequence[CredentialPattern]) -> DataFrame:
    """(key, matches) for each row, stored so that the texts are searched only once."""
    text = col("text")

    def with_breaks(matches: Column) -> Column:
        needs_scopes = exists(matches, lambda match: match["is_weak"] & match["passes"])
        return when(
            needs_scopes, concat(matches, _extract_matches(text, _SCOPE_BREAK))
        ).otherwise(matches)

    matches = bind_once(
        concat(*(_extract_matches(text, pattern) for pattern in patterns)), with_breaks
    )
    scanned = docs.select(document_key(), normalized_text()).select(
        "key", matches.alias("matches")
    )
    return Workspace(docs.sparkSession, "credentials").store(scanned)


def _extract_matches(text: Column, part: CredentialPattern) -> Column:
    """The pattern's matches, each with the ``advance`` from the last one's end to its own."""

    def value(match: Column) -> Column:
        return regexp_extract(match, part.pattern, 1)

    def described(found: Column, gaps: Column) -> Column:
        return transform(
            found,
            lambda match, at: struct(
                lit(part.kind).alias("kind"),
                lit(part.role).alias("role"),
                lit(part.is_weak).alias("is_weak"),
                at.alias("ordinal"),
                (length(gaps[at]) + length(match)).alias("advance"),
                length(value(match)).alias("length"),
                (length(match) - length(value(match))).alias("lead"),
                value(match).rlike(part.check).alias("passes"),
            ),
        )

    def located(found: Column) -> Column:
        gaps = when(size(found) > 0, split(text, part.pattern))
        return bind_once(gaps, lambda bound: described(found, bound))

    return bind_once(regexp_extract_all(text, lit(part.pattern), 0), located)


def _select_reported_parts(scanned: DataFrame, reach: int) -> DataFrame:
    """(key, kind, start, end, lead) of the telling parts and of the confirmed weak ones."""
    parts = _explode_valid_matches(scanned)
    columns = ["key", "kind", "start", "end", "lead"]
    confirmed = _confirm_weak_parts(parts, reach).select(*columns).distinct()
    return parts.filter(~col("is_weak")).select(*columns).unionByName(confirmed)


def _explode_valid_matches(scanned: DataFrame) -> DataFrame:
    """One row per match that passes its check, with its position and its scope."""
    of_kind = Window.partitionBy("key", "kind").orderBy("ordinal")
    in_text = Window.partitionBy("key").orderBy("start")
    is_break = col("role") == _SCOPE_BREAK.role
    return (
        scanned.select("key", inline("matches"))
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum("advance").over(of_kind))
        .withColumn("start", col("end") - col("length"))
        .filter("passes")
        .withColumn("scope", count_if(is_break).over(in_text))
        .filter(~is_break)
    )


def _confirm_weak_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have a complementary one within ``reach``, perhaps several times.

    The interval join runs as an equi-join on cells of the text. A cell holds only so many parts, so
    a document full of candidates costs no more than their number.
    """

    def cells(margin: int) -> Column:
        first = col("start") - margin
        last = col("end") + margin
        return explode(sequence(floor(first / (reach + 1)), floor(last / (reach + 1))))

    candidates = (
        parts.filter("is_weak")
        .withColumn(
            "wanted",
            explode(map_lookup(col("role"), _COMPLEMENTARY_KINDS, "array<string>")),
        )
        .withColumn("cell", cells(reach))
        .alias("weak")
    )
    partners = (
        parts.withColumnRenamed("role", "wanted")
        .withColumn("cell", cells(0))
        .alias("other")
    )
    same_cell = [
        col(f"weak.{name}") == col(f"other.{name}")
        for name in ("key", "scope", "wanted", "cell")
    ]
    distance = greatest(
        col("other.start") - col("weak.end"), col("weak.start") - col("other.end")
    )
    return candidates.join(
        partners, [*same_cell, distance.between(0, reach)], "left_semi"
    )
