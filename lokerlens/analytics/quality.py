"""Data quality audits for the keyword rules, the salary parser and the source data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    get,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rint,
    size,
    when,
)

from lokerlens import cleaning
from lokerlens.analytics.common import SALARY, create_dimension_df
from lokerlens.functions import arrays, cells, dates, numbers, offers, postings, text
from lokerlens.operators.selection import filter_without_pushdown
from lokerlens.rules import (
    CITY_RULES,
    DASHBOARD_CITY_RULES,
    EDUCATION_RULES,
    EXPERIENCE_RULES,
    UNKNOWN,
    RuleCatalog,
)

# The input column for each rule set.
RULE_SET_FIELDS = {
    EDUCATION_RULES: "education_req",
    EXPERIENCE_RULES: "experience_level",
    CITY_RULES: "location",
    DASHBOARD_CITY_RULES: "location",
}

# The intended minimum years of experience for each group.
MIN_YEARS = {"Fresh Graduate": 0, "Junior": 1, "Mid": 3, "Senior": 6}

# Indonesian and English duration units for experience, mapped to the number of units per year.
UNITS_PER_YEAR = {
    **dict.fromkeys(("tahun", "thn", "year", "yr"), 1),
    **dict.fromkeys(("bulan", "bln", "month"), 12),
    **dict.fromkeys(("minggu", "week"), 52),
    **dict.fromkeys(("hari", "day"), 365),
}

STALE_AFTER_DAYS = 30


def rule_coverage(
    cleaned: DataFrame, rules: RuleCatalog, fields: Mapping[str, str] = RULE_SET_FIELDS
) -> DataFrame:
    """Count postings per rule: matched, matched first, and unmatched by its whole rule set."""
    matched_ids = col("hits")
    rule_id = col("rule_id")
    ids_by_rule_set = {
        name: [rule.rule_id for rule in rules.ladder(name).rules] for name in fields
    }
    # Add a placeholder row per rule set so its rules are listed even when the input is empty.
    all_rule_sets = create_dimension_df(cleaned.sparkSession, "rule_set", fields)
    return (
        _match_values_to_rules(cleaned, rules, fields)
        .unionByName(all_rule_sets, allowMissingColumns=True)
        .withColumn(
            "rule_id",
            explode(arrays.map_lookup("rule_set", ids_by_rule_set, "array<bigint>")),
        )
        .groupBy("rule_id", "rule_set")
        .agg(
            numbers.total("postings", where=array_contains(matched_ids, rule_id)).alias(
                "matched"
            ),
            numbers.total("postings", where=get(matched_ids, 0) == rule_id).alias(
                "decided"
            ),
            numbers.total("postings", where=size(matched_ids) == 0).alias(
                "set_unmatched"
            ),
        )
    )


def rule_gaps(
    cleaned: DataFrame, rules: RuleCatalog, fields: Mapping[str, str] = RULE_SET_FIELDS
) -> DataFrame:
    """Return each ``value`` that matches no rule in its set, as a candidate for new rules."""
    unmatched = filter_without_pushdown(
        _match_values_to_rules(cleaned, rules, fields), size("hits") == 0
    )
    return unmatched.select("rule_set", "value", "postings")


def experience_text_audit(cleaned: DataFrame) -> DataFrame:
    """Compare each experience text's rule-based group with the group implied by its stated years.

    The rules match single digits, so they misclassify '10 tahun' as fresh graduate. ``min_years``
    is the first number converted to whole years, using the first unit after it (default: years).
    """
    experience_text = col("experience_level")
    years = col("min_years")
    first_number = regexp_substr(experience_text, lit("[0-9]+")).try_cast("int")
    unit_pattern = (
        rf"(?s)\A[^0-9]*+[0-9].*?(?<![a-z])({'|'.join(UNITS_PER_YEAR)})s?(?![a-z])"
    )
    unit = regexp_extract(lower(experience_text), unit_pattern, 1)
    units_per_year = coalesce(arrays.map_lookup(unit, UNITS_PER_YEAR, "int"), lit(1))
    whole_years = floor(first_number / units_per_year).cast("int")
    group_cases = (
        when(years >= min_years, group)
        for group, min_years in reversed(MIN_YEARS.items())
    )
    return (
        filter_without_pushdown(cleaned, experience_text.isNotNull())
        .groupBy(experience_text, "experience_group")
        .agg(count("*").alias("postings"))
        .withColumn(
            "min_years", when(experience_text.startswith("<"), 0).otherwise(whole_years)
        )
        .withColumn("group_by_years", coalesce(*group_cases))
        .withColumn("is_misgrouped", col("group_by_years") != col("experience_group"))
    )


def salary_corrections(cleaned: DataFrame) -> DataFrame:
    """Find postings whose cleaned salary changes when reparsed with units and decimals."""
    intended_salary = rint(offers.intended_pay("salary_range")).alias("intended_salary")
    reparsed = cleaned.select("row_id", "salary_range", SALARY, intended_salary)
    return filter_without_pushdown(
        reparsed, F.abs(col("intended_salary") - col(SALARY)) >= 1
    )


def audit_salary_text(cleaned: DataFrame) -> DataFrame:
    """Count unparsed and implausible salaries per platform and salary text format."""
    salary = col(SALARY)
    return (
        filter_without_pushdown(cleaned, col("salary_range").isNotNull())
        .groupBy(
            coalesce("source_platform", lit(UNKNOWN)).alias("source_platform"),
            regexp_replace(lower("salary_range"), "[0-9]+", "9").alias("shape"),
        )
        .agg(
            count("*").alias("postings"),
            count_if(salary.isNull()).alias("unparsed"),
            count_if(salary < offers.MIN_PLAUSIBLE_PAY).alias("too_low"),
            count_if(salary > offers.MAX_PLAUSIBLE_PAY).alias("too_high"),
            F.min(salary).alias("min_salary"),
            F.max(salary).alias("max_salary"),
            min_by("salary_range", "row_id").alias("example"),
        )
    )


def compute_weekly_source_quality(
    raw: DataFrame,
    min_filled: int = cleaning.DEFAULT_MIN_FILLED,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Count duplicate, complete, undated and stale rows per platform and collection week."""
    collected_day = dates.utc_day("collected_at")
    filled_count = col("filled")
    age_days = col("age")
    group_cols = ["source_platform", "week_start"]
    rows = raw.select(
        "row_id",
        postings.posting_key().alias("posting_key"),
        text.or_empty("source_platform").alias("source_platform"),
        dates.week_start(collected_day).alias("week_start"),
        postings.count_filled_fields().alias("filled"),
        datediff(
            collected_day, dates.exact_day(cells.strip_whitespace("posted_date"))
        ).alias("age"),
    )
    weekly_stats = rows.groupBy(*group_cols).agg(
        count("*").alias("collected"),
        count_if(filled_count >= min_filled).alias("complete"),
        avg(filled_count).alias("avg_filled"),
        count_if(age_days.isNull()).alias("undated"),
        count_if(age_days > stale_after_days).alias("stale"),
    )
    # Find each key's first row with an aggregate to avoid ranking all rows of a hot key.
    first_seen_counts = (
        rows.groupBy("posting_key", "source_platform")
        .agg(min_by("week_start", "row_id").alias("week_start"))
        .groupBy(*group_cols)
        .agg(count("*").alias("originals"))
    )
    duplicate_count = col("collected") - coalesce("originals", lit(0))
    return weekly_stats.join(first_seen_counts, group_cols, "left").select(
        *group_cols,
        "collected",
        duplicate_count.alias("repeats"),
        "complete",
        "avg_filled",
        "undated",
        "stale",
    )


def _match_values_to_rules(
    cleaned: DataFrame, rules: RuleCatalog, fields: Mapping[str, str]
) -> DataFrame:
    """Return distinct values per rule set, with ``postings`` and matching rule ids (``hits``)."""
    match_cases = (
        when(col("rule_set") == name, rules.ladder(name).matching_ids("value"))
        for name in fields
    )
    return (
        cleaned.select(*(col(field).alias(name) for name, field in fields.items()))
        .unpivot([], list(fields), "rule_set", "value")
        .groupBy("rule_set", "value")
        .agg(count("value").alias("postings"))
        .filter(col("postings") > 0)
        .withColumn("hits", coalesce(*match_cases))
    )
