"""Datasets for the static charts and the dashboard, as (dataset, label, n, value) rows.

Rendering is left to downstream tools. Salaries are in millions of rupiah. Each function scans a
few columns of the cleaned table several times, so pass in the materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from lokerlens.analytics import terms
from lokerlens.analytics.common import (
    EXPERIENCE_GROUPS,
    PAY_TOTAL_COLUMNS,
    merge_pay_totals,
    create_dimension_df,
    aggregate_pay_totals,
    aggregate_skill_stats,
    union_all,
)
from lokerlens.analytics.salary import MIN_HOLDERS
from lokerlens.functions import numbers
from lokerlens.functions.offers import MILLION
from lokerlens.operators import quantiles
from lokerlens.rules import UNKNOWN, OrderedRuleSet, SkillPatterns, Vocabulary
from lokerlens.schemas import HARD_SKILL, SOFT_SKILL
from lokerlens.session import materialize

CHART_TERMS = 12

LISTING_FIELDS = (
    "job_title",
    "company_name",
    "location",
    "salary_range",
    "experience_level",
    "education_min",
)

_SKILL_KINDS = {HARD_SKILL: "hard", SOFT_SKILL: "soft"}


def chart_datasets(
    cleaned: DataFrame,
    salary_counts: DataFrame,
    skill_stats: DataFrame,
    vocabulary: Vocabulary,
    patterns: SkillPatterns,
) -> DataFrame:
    """Build all label/value datasets for the charts.

    ``salary_counts`` and ``skill_stats``, both per experience group, are passed in because they
    are shared with the histogram, box plot and heat map.
    """
    dimensions = {
        "experience": nullif("experience_group", lit(UNKNOWN)),
        "education": col("education_min"),
        "platform": col("source_platform"),
    }
    share = when(col("dataset") == "experience", _share_of_dataset())
    return union_all(
        [
            _build_top_term_rows(cleaned, vocabulary),
            _aggregate_by_dimensions(cleaned, dimensions)
            .filter(col("label").isNotNull())
            .select(_dataset_row(col("dataset"), col("label"), col("postings"), share)),
            _build_mean_median_rows(salary_counts),
            _build_skill_pay_rows("skill_salary", skill_stats, MIN_HOLDERS),
            _build_skill_type_rows(skill_stats, patterns),
        ]
    ).select("row.*")


def dashboard_datasets(
    cleaned: DataFrame, city_rules: OrderedRuleSet, patterns: SkillPatterns
) -> DataFrame:
    """Build the dashboard KPIs and the dataset for each widget."""
    pay_datasets = {
        "salary_by_experience": col("experience_group"),
        "salary_by_education": col("education_min"),
        "kpi": lit("mean_salary"),
    }
    share_datasets = {"city": col("city"), "platform": col("source_platform")}
    with_city = cleaned.withColumn("city", city_rules.city())
    totals = _aggregate_by_dimensions(with_city, pay_datasets | share_datasets).filter(
        col("label").isNotNull()
    )
    dataset = col("dataset")
    label = col("label")
    salaried = col("salaried")
    widget_row = when(
        dataset.isin(*share_datasets),
        _dataset_row(dataset, label, col("postings"), _share_of_dataset()),
    ).when(
        salaried > 0,
        _dataset_row(dataset, label, salaried, _mean_pay_in_millions("pay", salaried)),
    )

    kpi_counts = cleaned.groupBy("company_name", "source_platform").count()
    kpi_rows = array(
        _dataset_row("kpi", "postings", numbers.total("count")),
        _dataset_row("kpi", "companies", count_distinct("company_name")),
        _dataset_row("kpi", "platforms", count_distinct("source_platform")),
    )
    skill_stats = materialize(aggregate_skill_stats(cleaned, patterns))
    demand = skill_stats.select(col("skill").alias("label"), "holders")
    return union_all(
        [
            kpi_counts.agg(kpi_rows.alias("rows")).select(explode("rows").alias("row")),
            totals.select(widget_row.alias("row")).filter(col("row").isNotNull()),
            _group_by_labels(demand, patterns.labels)
            .agg(_dataset_row("skill_demand", label, numbers.total("holders")))
            .select("row"),
            _build_skill_pay_rows("salary_by_skill", skill_stats, min_holders=1),
        ]
    ).select("row.*")


def build_postings_table(cleaned: DataFrame) -> DataFrame:
    """Select the columns shown in the dashboard's postings table."""
    return cleaned.select(*LISTING_FIELDS)


def _dataset_row(
    dataset: Column | str, label: Column | str, n: Column, value: Column | None = None
) -> Column:
    return struct(
        lit(dataset).alias("dataset"),
        lit(label).alias("label"),
        n.alias("n"),
        lit(value).cast("double").alias("value"),
    ).alias("row")


def _mean_pay_in_millions(total_pay: Column | str, posting_count: Column) -> Column:
    return try_divide(total_pay, posting_count) / MILLION


def _share_of_dataset() -> Column:
    return col("postings") * 100 / F.sum("postings").over(Window.partitionBy("dataset"))


def _aggregate_by_dimensions(
    cleaned: DataFrame, dimensions: dict[str, Column]
) -> DataFrame:
    """Aggregate pay once by all dimensions, then roll it up per ``dataset`` and ``label``."""
    totals = aggregate_pay_totals(
        cleaned, [column.alias(name) for name, column in dimensions.items()]
    )
    unpivoted = totals.unpivot(PAY_TOTAL_COLUMNS, list(dimensions), "dataset", "label")
    return merge_pay_totals(unpivoted, ["dataset", "label"])


def _group_by_labels(df: DataFrame, labels: Sequence[str]) -> GroupedData:
    """Group ``df`` by exactly the given ``labels``, including those with no rows."""
    all_labels = create_dimension_df(df.sparkSession, "label", labels)
    matching_rows = df.filter(col("label").isin(*labels))
    return all_labels.unionByName(matching_rows, allowMissingColumns=True).groupBy(
        "label"
    )


def _build_top_term_rows(cleaned: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return (
        terms.get_top_terms(cleaned, vocabulary, CHART_TERMS)
        .filter(col("skill_type").isin(*_SKILL_KINDS))
        .replace(_SKILL_KINDS, subset=["skill_type"])
        .select(
            _dataset_row(
                concat(lit("top_"), "skill_type"), col("term"), col("occurrences")
            )
        )
    )


def _build_mean_median_rows(salary_counts: DataFrame) -> DataFrame:
    overall_counts = salary_counts.groupBy(lit("salary").alias("dataset"), "value").agg(
        F.sum("n").alias("n")
    )
    rows = (
        _dataset_row("salary", label, quantiles.value_count(), stat / MILLION)
        for label, stat in (("mean", quantiles.mean()), ("median", quantiles.median()))
    )
    return (
        quantiles.rank_values(overall_counts, ["dataset"])
        .groupBy("dataset")
        .agg(array(*rows).alias("rows"))
        .select(explode("rows").alias("row"))
    )


def _build_skill_pay_rows(
    dataset: str, skill_stats: DataFrame, min_holders: int
) -> DataFrame:
    count_with = F.sum("salaried_holders")
    row = _dataset_row(
        dataset,
        col("skill"),
        count_with,
        _mean_pay_in_millions(F.sum("pay_with"), count_with),
    )
    return (
        skill_stats.groupBy("skill")
        .agg(row)
        .filter(col("row.n") >= min_holders)
        .select("row")
    )


def _build_skill_type_rows(
    skill_stats: DataFrame, patterns: SkillPatterns
) -> DataFrame:
    def count_skill_matches(skill_type: str) -> Column:
        labels = [
            skill.label for skill in patterns.skills if skill_type in skill.skill_types
        ]
        return numbers.total("holders", where=col("skill").isin(labels))

    rows = (
        _dataset_row(f"{kind}_flags", col("label"), count_skill_matches(skill_type))
        for skill_type, kind in _SKILL_KINDS.items()
    )
    return (
        _group_by_labels(
            skill_stats.withColumnRenamed("experience_group", "label"),
            EXPERIENCE_GROUPS,
        )
        .agg(array(*rows).alias("rows"))
        .select(explode("rows").alias("row"))
    )
