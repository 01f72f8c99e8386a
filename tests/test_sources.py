"""Test stored tables, ingestion of external posting files and the shared directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, lit, raise_error, when

from lokerlens import session
from lokerlens.errors import ConcurrentWrite, JobError, MissingInput
from lokerlens.operators.merging import MergeRule
from lokerlens.sources.keyed import PERIOD, KeyedTable
from lokerlens.sources.posting_files import read_postings
from lokerlens.sources.stored import CommitLog, StoredTable, overwrite_table
from tests import support


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingInput):
        table.read()


def test_table_can_be_replaced_from_its_own_snapshot(spark, table):
    snapshot_df = table.replace(spark.range(3))
    table.replace(snapshot_df.filter("id > 0"))

    assert ids(table.read()) == ids(spark.read.parquet(*table.folders())) == [1, 2]
    assert (
        ids(snapshot_df)
        == ids(spark.read.parquet(*table.superseded_folders()))
        == [0, 1, 2]
    )


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(3))
    failing_col = when(col("id") < 50, col("id")).otherwise(raise_error("stopped"))

    with pytest.raises(PySparkException):
        table.replace(spark.range(100, numPartitions=1).select(failing_col.alias("id")))

    assert ids(table.read()) == [0, 1, 2]


def test_csv_round_trips_large_amounts_without_scientific_notation(spark, table):
    amounts = [12_500_000.0, -10_000_000.5, 1e8 / 3, 5.5, 1e-9, 1e40, None]
    df = spark.createDataFrame(list(enumerate(amounts)), "id int, pay double").coalesce(
        1
    )

    assert [row.pay for row in table.replace(df, "csv").collect()] == amounts
    (csv_path,) = Path(*table.folders()).glob("*.csv")
    assert csv_path.read_text().splitlines()[1:3] == ["0,12500000.0", "1,-10000000.5"]


def test_append_is_idempotent_per_batch_id(spark, table):
    batch_ids = [0, 0, 1, 0, "late", "late"]
    appended = [
        table.append(spark.range(i, i + 1), batch_id)
        for i, batch_id in enumerate(batch_ids)
    ]

    assert appended == [True, False, True, False, True, False]
    assert ids(table.read()) == [0, 2, 4]


def make_counts_df(spark, start, end):
    """Build one row per id in [start, end), with ``seen`` set to 1 and 100 ids per period."""
    period = floor(col("id") / 100).cast("string").alias(PERIOD)
    return spark.range(start, end).select(
        period, "id", lit(1).cast("bigint").alias("seen")
    )


@pytest.fixture
def keyed(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), MergeRule(["id"], ["id"], totals={"seen": "sum"})
    )
    table.upsert(make_counts_df(spark, 0, 250), "first")
    return table


def test_upsert_rewrites_only_affected_partitions(spark, keyed):
    parts_before = keyed.version().parts

    keyed.upsert(make_counts_df(spark, 220, 350), "second")

    parts_after = keyed.version().parts
    assert [part.name for part in parts_after] == ["0", "1", "2", "3"]
    assert [part.name for part in parts_after if part not in parts_before] == ["2", "3"]
    assert ids(keyed.read()) == list(range(350))
    assert ids(keyed.read().filter("seen = 2")) == list(range(220, 250))


def test_late_rows_are_stored_as_delta_until_compaction_threshold(spark, keyed):
    first_partition = keyed.version().parts[0]

    for batch_id in range(3):
        keyed.upsert(make_counts_df(spark, 5, 7), batch_id)

    assert [part.name for part in keyed.version().parts] == ["0", "1", "2", "0"]
    assert first_partition in keyed.version().parts
    stored_table = StoredTable(spark, keyed.root)
    assert ids(stored_table.read()) == list(range(250))
    assert ids(stored_table.read().filter("seen = 4")) == [5, 6]

    keyed.upsert(make_counts_df(spark, 0, 20), 3)

    assert [part.name for part in keyed.version().parts] == ["1", "2", "0"]
    assert ids(keyed.read().filter("seen = 5")) == [5, 6]


def test_commit_log_rejects_concurrent_write_to_same_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.write(1, {"writer": "first"})
    with pytest.raises(ConcurrentWrite):
        commit_log.write(1, {"writer": "second"})
    assert commit_log.newest() == {"writer": "first"}


def test_mixed_format_sources_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'location,note,job_title\r\nBogor,x,"Kasir, ""A"""\r\n'
    )
    (tmp_path / "b.json").write_text(json.dumps([{"job_title": "Barista"}], indent=2))
    (tmp_path / "c.jsonl").write_text('{"job_title": "Kurir", "location": "Medan"}\n')
    posting = support.make_posting(7, job_title="Koki")
    support.write_rows(tmp_path / "d.parquet", "raw_postings", [posting])

    union_df = read_postings(spark, sorted(map(str, tmp_path.iterdir()))).orderBy(
        "row_id"
    )

    assert union_df.select("job_title", "location").collect() == [
        ('Kasir, "A"', "Bogor"),
        ("Barista", None),
        ("Kurir", "Medan"),
        ("Koki", None),
    ]


def test_json_lines_and_arrays_are_detected_by_content(spark, tmp_path):
    export_df = spark.range(300, numPartitions=2).selectExpr(
        "concat('Kasir ', id) AS job_title"
    )
    overwrite_table(export_df, f"{tmp_path}/an export", "json")
    (export_dir,) = StoredTable(spark, f"{tmp_path}/an export").folders()
    Path(export_dir, "array.json").write_text(
        '\ufeff\n [{"job_title": "Koki"},\n {"job_title": "Kurir"}]'
    )

    titles = [
        row.job_title
        for row in read_postings(spark, [f"{export_dir}/*.json"]).collect()
    ]

    assert len(titles) == len(set(titles)) == 302


@pytest.mark.parametrize("record", ["B,PT Y, Tbk,Bekasi", "B,PT Y"])
def test_csv_record_with_wrong_field_count_is_rejected(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(
        f"job_title,company_name,location\nA,PT X,Bogor\n{record}\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_postings(spark, [f"{tmp_path}/a.csv"]).select("job_title").collect()


def test_colliding_row_ids_are_made_unique_across_sources(spark, tmp_path):
    paths = [
        support.write_rows(
            tmp_path / name, "raw_postings", [support.make_posting(1, job_title=name)]
        )
        for name in ("Kasir", "Kurir")
    ]
    union_df = read_postings(spark, paths).select("row_id", "job_title")
    assert sorted(union_df.collect()) == [(2, "Kasir"), (3, "Kurir")]


def test_byte_order_mark_is_ignored_in_csv_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "job_title,location\nKasir,Bogor\n", encoding="utf-8-sig"
    )
    assert read_postings(spark, [f"{tmp_path}/a.csv"]).first().job_title == "Kasir"


def test_file_without_posting_columns_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Kasir,Bogor\nKurir,Medan\n")
    with pytest.raises(JobError, match="job_title"):
        read_postings(spark, [f"{tmp_path}/a.csv"])


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(session.SHARED_DIR_CONF_KEY)
    checkpoints_before = set(Path(shared_dir).glob("*/rdd-*"))

    materialized_df = session.materialize(spark.range(3))

    assert set(Path(shared_dir).glob("*/rdd-*")) - checkpoints_before
    assert ids(materialized_df) == [0, 1, 2]
    assert session.unique_work_dir(spark, "x").startswith(shared_dir)


def test_cluster_without_shared_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
