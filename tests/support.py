"""Test helpers for building small input tables and comparing results."""

import os
import shutil
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lokerlens import schemas
from lokerlens.queries.sql import load_statement

TABLE_SCHEMAS = {
    "raw_postings": schemas.RAW_POSTING,
    "export_files": schemas.DELIVERED_FILE,
    "pages": schemas.WEB_PAGE,
    **dict.fromkeys(schemas.FETCH_LOG_NAMES, schemas.FETCH_LOG),
    **schemas.RULE_TABLES,
}

START_TIME = datetime(2026, 3, 1, tzinfo=UTC)


def get_sample_dir(name):
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_timestamp(**offset):
    return START_TIME + timedelta(**offset)


def make_posting(row_id, collected_at=START_TIME, **fields):
    null_fields = dict.fromkeys(schemas.POSTING_FIELDS)
    return {"row_id": row_id, "collected_at": collected_at, **null_fields, **fields}


def make_fetch(
    fetch_id, body, url="https://board.example/", crawl_id=1, status=200, at=START_TIME
):
    return dict(
        zip(schemas.FETCH_LOG.names, (fetch_id, crawl_id, url, at, status, body))
    )


def write_rows(path, table_name, rows):
    """Write ``rows`` to a single Parquet file using the schema of ``table_name``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )
    return str(path)


def write_tables(place, **rows_by_table):
    """Write all tables to ``place``. Rule tables default to sample data, the rest to empty."""
    for table_name in TABLE_SCHEMAS:
        path = Path(place) / f"{table_name}.parquet"
        if table_name in schemas.RULE_TABLES and table_name not in rows_by_table:
            shutil.copyfile(f"{get_sample_dir('sf0.001')}/{table_name}.parquet", path)
        else:
            write_rows(path, table_name, rows_by_table.get(table_name, []))
    return str(place)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_df(spark, rows, schema=schemas.RAW_POSTING):
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))


def run_reference_sql(data_dir, query_name):
    """Run a query's reference SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(load_statement(query_name)))


def to_dicts(result):
    """Convert a DataFrame, Arrow table or list of dicts to dicts with naive UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def assert_same_rows(actual, expected):
    """Assert rows are equal as multisets, with matching column order and a float tolerance."""
    actual, expected = (
        sorted(to_dicts(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        approx_row = {
            name: (
                pytest.approx(value, rel=1e-9, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for name, value in expected_row.items()
        }
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert (
            actual_row == approx_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def evaluate_column_function(spark, function, *inputs, schema="value string"):
    """Return a column function's result for each input, in order. Tuples map to several columns."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    input_df = spark.createDataFrame(rows, schema).coalesce(1)
    result_df = input_df.select(
        function(*(input_df[name] for name in input_df.columns))
    )
    return [value for (value,) in result_df.collect()]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]
