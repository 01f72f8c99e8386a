"""Data profiling for the cleaned table: shape, null counts, duplicates and most common values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, inline, lit

from lokerlens.analytics.common import union_all
from lokerlens.functions import numbers, text
from lokerlens.functions.postings import fingerprint
from lokerlens.schemas import CLEANED_FIELDS

TOP_TITLES = 10

# Columns whose value distribution is reported, split by whether nulls are counted.
COLUMNS_EXCLUDING_NULLS = ("source_platform", "experience_group")
COLUMNS_INCLUDING_NULLS = ("education_req", "experience_level", "job_type")


def build_profile(cleaned: DataFrame, top_titles: int = TOP_TITLES) -> DataFrame:
    """Build the full data profile as (section, item, n) rows."""
    return union_all(
        [
            compute_table_stats(cleaned.select(*CLEANED_FIELDS)),
            compute_value_distributions(cleaned),
            get_top_values(cleaned, "job_title", top_titles),
        ]
    )


def compute_table_stats(df: DataFrame) -> DataFrame:
    """Compute the 'shape', 'nulls' and 'duplicates' sections for any DataFrame in one scan."""
    columns = df.columns
    string_cols = (col(name).cast("string") for name in columns)
    distinct_rows = df.groupBy(
        fingerprint(*string_cols), *(col(name).isNull().alias(name) for name in columns)
    ).agg(count("*").alias("_copies"))
    report_rows = [
        numbers.report_line("shape", "rows", numbers.total("_copies")),
        numbers.report_line("shape", "columns", len(columns)),
        *(
            numbers.report_line(
                "nulls", name, numbers.total("_copies", where=col(name))
            )
            for name in columns
        ),
        numbers.report_line(
            "duplicates", "rows", numbers.total("_copies") - count("*")
        ),
    ]
    return distinct_rows.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def compute_value_distributions(cleaned: DataFrame) -> DataFrame:
    """Count rows per value, with one section per categorical column. Counted nulls appear as ''."""
    unpivoted = cleaned.unpivot(
        [], [*COLUMNS_EXCLUDING_NULLS, *COLUMNS_INCLUDING_NULLS], "section", "item"
    )
    return (
        unpivoted.filter(
            col("item").isNotNull() | col("section").isin(*COLUMNS_INCLUDING_NULLS)
        )
        .groupBy("section", text.or_empty("item").alias("item"))
        .agg(count("*").alias("n"))
    )


def get_top_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return a column's ``limit`` most frequent non-null values, as a section named after it."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(lit(column).alias("section"), col(column).alias("item"))
        .agg(count("*").alias("n"))
        .orderBy(desc("n"), "item")
        .limit(limit)
    )
