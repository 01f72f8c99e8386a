"""Cleaning and filtering of raw postings. The cleaned table is the input to every analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    min_by,
    struct,
)

from lokerlens.functions import cells, numbers, offers, postings
from lokerlens.operators.selection import deduplicate_by_key, filter_without_pushdown
from lokerlens.rules import (
    EDUCATION_RULES,
    EXPERIENCE_RULES,
    RuleCatalog,
    Skill,
    SkillPatterns,
)
from lokerlens.schemas import CLEANED_FIELDS, POSTING_FIELDS

DEFAULT_MIN_FILLED = 8

# Values treated as null after trimming.
TRIMMED_NULL_MARKERS = ("", "nan", "NaN", "None")

# Labels for employment type codes; unmapped job types are left unchanged.
JOB_TYPE_LABELS = {
    "FULL_TIME": "Full Time",
    "CONTRACTOR": "Contract",
    "INTERN": "Internship",
}

# The flag columns of the cleaned table and the keywords that set them.
REQUIREMENT_FLAGS = SkillPatterns(
    (
        Skill("req_sales", ("sales", "marketing")),
        Skill("req_excel_office", ("excel", "microsoft", "office")),
        Skill("req_komunikasi", ("komunikasi", "communication")),
        Skill("req_english", ("inggris", "english")),
    )
)


def clean(
    raw: DataFrame, rules: RuleCatalog, order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Drop exact duplicates, keeping the first by ``order``, then standardise the remaining rows.

    Deduplication runs before trimming, so rows that differ only in surrounding whitespace are kept.
    """
    return standardise(drop_exact_duplicates(raw, order).drop("fingerprint"), rules)


def with_fingerprint(raw: DataFrame) -> DataFrame:
    """Replace null markers with nulls and add a ``fingerprint`` to identify exact duplicates."""
    normalised = markers_as_nulls(raw, POSTING_FIELDS)
    return normalised.withColumn("fingerprint", postings.fingerprint(*POSTING_FIELDS))


def drop_exact_duplicates(
    raw: DataFrame, order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate by fingerprint. Only the columns used downstream are shuffled."""
    return deduplicate_by_key(with_fingerprint(raw), ["fingerprint"], order)


def standardise(rows: DataFrame, rules: RuleCatalog) -> DataFrame:
    """Trim and label the posting fields, and derive education, pay, experience and skill flags.

    The transformation is stateless, so it also works on streams. Passthrough columns come first.
    """
    passthrough_cols = [name for name in rows.columns if name not in CLEANED_FIELDS]
    description = concat_ws(" ", "job_requirements", "job_responsibilities")
    flags = (
        array_contains("held_flags", index).cast("int").alias(name)
        for index, name in enumerate(REQUIREMENT_FLAGS.labels)
    )
    return (
        trim_cells(rows, POSTING_FIELDS)
        .replace(JOB_TYPE_LABELS, subset=["job_type"])
        .withColumn("held_flags", REQUIREMENT_FLAGS.numbers_in(description))
        .select(
            *passthrough_cols,
            *POSTING_FIELDS,
            rules.ladder(EDUCATION_RULES)
            .category("education_req")
            .alias("education_min"),
            offers.average_pay("salary_range").alias("salary_avg_numeric"),
            rules.ladder(EXPERIENCE_RULES)
            .category("experience_level")
            .alias("experience_group"),
            *flags,
        )
    )


def markers_as_nulls(
    rows: DataFrame,
    names: Sequence[str],
    markers: Sequence[str] = postings.NULL_MARKERS,
) -> DataFrame:
    """Replace values that exactly match one of ``markers`` with null in the given columns."""
    return rows.withColumns({name: cells.null_if_in(name, markers) for name in names})


def trim_cells(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Trim the given columns, then replace empty strings and null markers with null."""
    trimmed = rows.withColumns({name: cells.strip_whitespace(name) for name in names})
    return markers_as_nulls(trimmed, names, TRIMMED_NULL_MARKERS)


def audit(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Report cleaning metrics as (section, item, n): sizes, null counts and education levels."""
    metric = numbers.report_line
    raw_metrics = raw.agg(count("*").alias("rows")).select(
        inline(
            array(
                metric("before", "rows", col("rows")),
                metric("before", "columns", len(POSTING_FIELDS)),
            )
        )
    )
    level = col("education_min")
    row_count = col("rows")
    level_counts = cleaned.groupBy(level).agg(
        count("*").alias("rows"),
        count_if(col("salary_avg_numeric").isNull()).alias("unpaid"),
    )
    totals = array(
        metric("after", "rows", numbers.total(row_count)),
        metric("after", "columns", len(CLEANED_FIELDS)),
        metric("nulls", "salary_avg_numeric", numbers.total("unpaid")),
        metric(
            "nulls", "education_min", numbers.total(row_count, where=level.isNull())
        ),
    )
    level_metrics = collect_list(metric("education_min", level, row_count))
    return raw_metrics.unionByName(
        level_counts.agg(inline(concat(totals, level_metrics)))
    )


def deduplicate_by_posting_key(raw: DataFrame) -> DataFrame:
    """Return the first loaded row per posting key, with the key's row count as ``copies``."""
    first_row = min_by(struct("row_id", *POSTING_FIELDS), "row_id")
    return (
        raw.groupBy(postings.posting_key())
        .agg(first_row.alias("first"), count("*").alias("copies"))
        .select("first.*", "copies")
    )


def filter_by_completeness(
    rows: DataFrame, min_filled: int = DEFAULT_MIN_FILLED
) -> DataFrame:
    """Keep postings with at least ``min_filled`` populated content fields (``filled_fields``)."""
    with_counts = rows.withColumn("filled_fields", postings.count_filled_fields())
    return filter_without_pushdown(with_counts, col("filled_fields") >= min_filled)


def search(rows: DataFrame, keyword: str) -> DataFrame:
    """Keep postings containing ``keyword`` as a literal substring. A blank keyword matches all."""
    return filter_without_pushdown(rows, postings.mentions_keyword(keyword))
