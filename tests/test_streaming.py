"""Test streaming jobs with out-of-order rows across files, restarts and micro-batch replays."""

import os
import time
from pathlib import Path
from random import Random

import pytest

from lokerlens.schemas import FETCH_LOG, FETCH_LOG_NAMES, RAW_POSTING
from lokerlens.streaming import crawls, postings, runtime
from lokerlens.streaming.runtime import MicroBatchOptions
from tests import support
from tests.brute_force import card_board

DELIVERIES = 3
ONE_FILE_PER_BATCH = MicroBatchOptions(files_per_batch=1)


@pytest.fixture
def drain(awkward_folder, tmp_path):
    """Provide a function that feeds tables to a stream in parts and returns its final output."""
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"

    def write_input_part(table_names, part):
        for name in table_names:
            rows = support.read_rows(awkward_folder, name)
            Random(name).shuffle(rows)
            path = landing_dir / f"{name}.parquet" / f"{part}.parquet"
            support.write_rows(path, name, rows[part::DELIVERIES])

    def run_stream(start_stream, *table_names):
        paths = [f"{landing_dir}/{name}.parquet" for name in table_names]
        for part in range(DELIVERIES - 1):
            write_input_part(table_names, part)
        start_stream(*paths, output=str(output_dir)).result()
        # Simulate a crash after the last batch's output is written but before it is committed.
        commits_dir = output_dir / "_checkpoint" / "commits"
        last_commit = max(
            path.name for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (last_commit, f".{last_commit}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        write_input_part(table_names, DELIVERIES - 1)
        return start_stream(*paths, output=str(output_dir)).result()

    return run_stream


@pytest.mark.parametrize(
    "job, definition",
    [
        (postings.clean_continuously, "stream_clean_postings"),
        (postings.track_skill_demand, "stream_skill_demand_windows"),
        (postings.track_city_pay, "stream_city_salary"),
    ],
)
def test_posting_streams_match_batch_result(
    spark, rules, drain, awkward_folder, job, definition
):
    result_df = drain(
        lambda raw_path, output: job(
            spark, raw_path, rules, output, ONE_FILE_PER_BATCH
        ),
        "raw_postings",
    )
    support.assert_same_rows(
        result_df, support.run_reference_sql(awkward_folder, definition)
    )


def test_cards_join_details_regardless_of_arrival_order(spark, drain, awkward_folder):
    result_df = drain(
        lambda *log_paths, output: crawls.pair_cards_with_details(
            spark, *log_paths, output, ONE_FILE_PER_BATCH
        ),
        "card_list_pages",
        "card_detail_pages",
    )
    support.assert_same_rows(
        result_df, card_board.stream_card_detail_join(awkward_folder)
    )


def test_crawl_health_counts_each_fetch_once(spark, drain, awkward_folder):
    def start_stream(*log_paths, output):
        return crawls.watch_crawl_health(
            spark, str(Path(log_paths[0]).parent), output, ONE_FILE_PER_BATCH
        )

    expected = support.run_reference_sql(awkward_folder, "stream_crawl_health")
    support.assert_same_rows(drain(start_stream, *FETCH_LOG_NAMES), expected)


def test_retracted_outlier_salary_does_not_affect_aggregates(spark, rules, tmp_path):
    def make_observation(row_id, title, salary):
        observed_at = support.make_timestamp(days=row_id)
        return support.make_posting(
            row_id, observed_at, job_title=title, location="Medan", salary_range=salary
        )

    batches = [
        [
            make_observation(1, "Kasir", "Rp 3.000.001"),
            make_observation(2, "Kurir", "9" * 40),
        ],
        [
            make_observation(3, "Kurir", "Rp 4.000.000"),
            make_observation(0, "Kasir", "Rp 9"),
        ],
    ]
    for part, rows in enumerate(batches):
        support.write_rows(tmp_path / "raw" / f"{part}.parquet", "raw_postings", rows)
        stream = postings.track_city_pay(
            spark, f"{tmp_path}/raw", rules, f"{tmp_path}/output"
        )
        stats_df = stream.result()

    assert stats_df.collect() == [("Medan", 2, 2, 3_500_000.5)]


def test_file_with_old_modification_time_is_processed(spark, rules, tmp_path):
    for row_id, age_in_days in enumerate([0, 400]):
        row = support.make_posting(row_id, job_title=f"Kasir {row_id}")
        path = support.write_rows(
            tmp_path / "raw" / f"{row_id}.parquet", "raw_postings", [row]
        )
        mtime = time.time() - age_in_days * 86_400
        os.utime(path, (mtime, mtime))
        stream = postings.clean_continuously(
            spark, f"{tmp_path}/raw", rules, f"{tmp_path}/output"
        )
        cleaned_df = stream.result()

    assert cleaned_df.count() == 2


def test_single_row_batch_updates_one_state_row(spark, rules, tmp_path):
    initial_rows = [
        support.make_posting(i, job_title=str(i), posted_date="2026-02-01")
        for i in range(200)
    ]
    for part, rows in enumerate(
        [initial_rows, [{**initial_rows[0], "row_id": 200, "salary_range": "Rp 5"}]]
    ):
        support.write_rows(tmp_path / "raw" / f"{part}.parquet", "raw_postings", rows)
        stream = postings.track_city_pay(
            spark, f"{tmp_path}/raw", rules, f"{tmp_path}/output"
        )
        stats_df = stream.result()

    (state_metrics,) = stream.query.lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (1, 200)
    assert stats_df.collect() == [("Unknown", 200, 1, 5.0)]


def test_keys_in_same_bucket_keep_separate_state(spark, tmp_path):
    titles = [None, "", *map(str, range(60))]
    totals = {}

    def update_total(total, rows):
        total = (total or 0) + sum(row["row_id"] for row in rows)
        return total, [{"at": rows[0]["row_id"] % 100, "total": total}]

    for part in range(2):
        rows = [
            support.make_posting(100 * part + i, job_title=title)
            for i, title in enumerate(titles)
        ]
        support.write_rows(tmp_path / "raw" / f"{part}.parquet", "raw_postings", rows)
        stream_df = runtime.read_parquet_stream(
            spark, f"{tmp_path}/raw", RAW_POSTING, MicroBatchOptions()
        )
        totals_df = runtime.update_state_by_key(
            stream_df["job_title", "row_id"],
            ["job_title"],
            update_total,
            "at: int, total: int",
            slots=4,
        )
        query = runtime.start_foreach_batch(
            totals_df,
            lambda batch_df, _: totals.update(batch_df.collect()),
            f"{tmp_path}/output",
            MicroBatchOptions(),
        )
        query.awaitTermination()

    assert totals == {i: 100 + 2 * i for i in range(len(titles))}
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4


def test_stream_is_repartitioned_only_when_configured(spark, tmp_path):
    def get_plan(options):
        stream_df = runtime.read_parquet_stream(
            spark, str(tmp_path), FETCH_LOG, options
        )
        return stream_df._jdf.queryExecution().analyzed().toString()

    assert "Repartition" not in get_plan(
        MicroBatchOptions()
    ) and "Repartition 7" in get_plan(MicroBatchOptions(tasks=7))
