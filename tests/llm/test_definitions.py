"""Test the exact reports against their SQL definitions on sample data and synthetic edge cases."""

import duckdb
import pyarrow as pa
import pytest

from lokerlens.llm import definitions, queries
from tests import support
from tests.llm import corpus

SQL_BY_QUERY = {
    queries.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
    queries.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_overlap: definitions.BENCHMARK_OVERLAP_SQL,
}


@pytest.fixture(params=["sample", "odd"])
def tables(request, tmp_path):
    if request.param == "sample":
        return corpus.SAMPLE_DIR
    base_text = corpus.generate_text("story", 120)
    unicode_text = "Ünï çödé 漢字かな 🙂🙂 \xa0İK " * 4
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        unicode_text,
        f"x {unicode_text}",
    ]
    texts += [
        base_text,
        base_text.upper(),
        f"{base_text} and more",
        base_text[:300],
        f"{base_text[40:95]}!" * 2,
    ]
    benchmark = list(
        enumerate([None, "", "ONE, two", base_text[100:250], unicode_text], start=8)
    )
    return corpus.write_corpus(tmp_path, list(enumerate(texts)), benchmark=benchmark)


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, tables, report):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{tables}/{table_name}.parquet'"
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[report]))

    support.assert_same_rows(report(spark, tables), expected)
