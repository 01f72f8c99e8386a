"""Extract requirements, responsibilities and education from free-form HTML job descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from lokerlens.functions import arrays, markup, offers, text

SECTIONS = ("req", "resp")
LINES_PER_SECTION = 20

# Keywords that identify a line as a section heading.
REQUIREMENT_HEADINGS = (
    "kualifikasi",
    "persyaratan",
    "requirement",
    "qualification",
    "must have",
)
RESPONSIBILITY_HEADINGS = (
    "tanggung jawab",
    "responsibility",
    "responsibilities",
    "job description",
    "what you'll do",
    "aktivitas pembelajaran",
    "job desk",
)

# Fallback keywords that identify a requirement when the headings yield no section content.
REQUIREMENT_HINTS = ("skill", "experience", "degree")

# UI buttons and labels to exclude from the description.
BOILERPLATE_LINES = (
    "show more",
    "show less",
    "requirements",
    "requirements:",
    "job description",
    "job description:",
)

# Education levels in ascending order, spelled as they appear in the output.
EDUCATION_LEVELS = ("SMA", "SMK", "Diploma", "D3", "S1", "Bachelor", "S2", "Master")

_LINE_END = r"(?Ui)<(?:br\s*/?|/(?:p|li|div|h2|h3|h4))>"
# Matches headings of other sections: up to six alphabetic words, with no digits or periods.
_SHORT_HEADING = r"\A(?!(?:[^ ]* ){6})[A-Za-zÀ-ÿ][A-Za-zÀ-ÿ /&-]{0,60}:?\z"


def with_inferred_terms(rows: DataFrame) -> DataFrame:
    """Add ``education_req`` and ``salary_text``, extracted from the ``description`` column."""
    plain_text = col("plain")
    lowercase_text = col("lowered")
    levels = (
        when(lowercase_text.contains(level.lower()), level)
        for level in EDUCATION_LEVELS
    )
    return (
        rows.withColumn("plain", markup.inline_text(col("description")))
        .withColumn("lowered", lower(plain_text))
        .withColumn("education_req", concat_ws(", ", *levels))
        .withColumn("salary_text", offers.extract_pay_text(plain_text))
        .drop("plain", "lowered")
    )


def with_sections(rows: DataFrame) -> DataFrame:
    """Split ``description`` into arrays of requirement (``req``) and responsibility (``resp``) lines."""
    lines = col("lines")
    has_sections = size("req") + size("resp") > 0

    def has_requirement_hint(line: Column) -> Column:
        return text.contains_any(line, REQUIREMENT_HINTS)

    fallback_lines = {
        "req": F.filter(lines, has_requirement_hint),
        "resp": F.filter(lines, lambda line: ~has_requirement_hint(line)),
    }
    section_lines = {
        name: when(has_sections, col(name)).otherwise(fallback_lines[name])
        for name in SECTIONS
    }
    return (
        rows.withColumn("lines", _split_lines(col("description")))
        .withColumn("headings", _find_headings(lines))
        .withColumns(
            {
                name: _extract_section_lines(name, lines, col("headings"))
                for name in SECTIONS
            }
        )
        .withColumns(
            {
                name: F.slice(section_lines[name], 1, LINES_PER_SECTION)
                for name in SECTIONS
            }
        )
        .drop("lines", "headings")
    )


def with_bullet_lists(rows: DataFrame) -> DataFrame:
    """Add ``job_requirements`` and ``job_responsibilities``, extracted from ``description``.

    An item that appears in both sections is kept only as a requirement.
    """
    responsibilities = arrays.exclude_ignoring_case(col("resp"), col("req"))
    return (
        with_sections(rows)
        .withColumns({name: _extract_list_items(col(name)) for name in SECTIONS})
        .withColumn("job_requirements", array_join("req", text.LIST_SEPARATOR))
        .withColumn(
            "job_responsibilities", array_join(responsibilities, text.LIST_SEPARATOR)
        )
        .drop(*SECTIONS)
    )


def explode_section_lines(rows: DataFrame, key: str) -> DataFrame:
    """Explode each description's sections into rows of (``key``, section, line_no, line)."""
    return (
        with_sections(rows)
        .unpivot(key, list(SECTIONS), "section", "lines")
        .select(key, "section", posexplode("lines").alias("line_no", "line"))
        .withColumn("line_no", col("line_no") + 1)
    )


def _split_lines(description: Column) -> Column:
    with_newlines = regexp_replace(markup.decode_entities(description), _LINE_END, "\n")
    lines = split(markup.replace_tags_with_spaces(with_newlines), "\n")
    return arrays.filter_non_empty(transform(lines, lambda line: text.squeeze(line)))


def _find_headings(lines: Column) -> Column:
    """Return a (position, section) struct for each section heading. Positions are 1-based."""

    def classify_line(line: Column, index: Column) -> Column:
        def build_heading(section: str) -> Column:
            return struct((index + 1).alias("position"), lit(section).alias("section"))

        return when(
            text.contains_any(line, REQUIREMENT_HEADINGS), build_heading("req")
        ).when(text.contains_any(line, RESPONSIBILITY_HEADINGS), build_heading("resp"))

    return array_compact(transform(lines, classify_line))


def _extract_section_lines(section: str, lines: Column, headings: Column) -> Column:
    """Return the lines between each ``section`` heading and the next heading of either section."""

    def slice_after_heading(heading: Column, index: Column) -> Column:
        start = heading["position"] + 1
        end = coalesce(get(headings, index + 1)["position"], size(lines) + 1)
        length = when(heading["section"] == section, end - start).otherwise(0)
        return F.slice(lines, start, length)

    section_lines = flatten(transform(headings, slice_after_heading))
    return F.filter(section_lines, lambda line: ~line.rlike(_SHORT_HEADING))


def _extract_list_items(lines: Column) -> Column:
    raw_items = regexp_extract_all(array_join(lines, "|"), lit("[^|•]+"), 0)
    return F.filter(
        text.clean_bullet_items(raw_items),
        lambda item: ~lower(item).isin(*BOILERPLATE_LINES),
    )
