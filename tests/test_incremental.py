"""Test that out-of-order, replayed and interrupted batches produce the same tables."""

import pytest

from lokerlens.plans.incremental import (
    CurrentPostings,
    SkillSummary,
    split_into_monthly_batches,
)
from lokerlens.sources.stored import CommitLog, StoredTable
from lokerlens.sources.tables import read_raw_postings
from tests import support


@pytest.fixture
def batches(spark, awkward_folder):
    """Return the monthly batches, newest first."""
    raw_df = read_raw_postings(spark, f"{awkward_folder}/raw_postings.parquet")
    return list(split_into_monthly_batches(raw_df))[::-1]


def test_batches_are_split_by_utc_month(batches, awkward_folder):
    raw_rows = support.read_rows(awkward_folder, "raw_postings")
    months = [f"{row['collected_at']:%Y-%m}" for row in raw_rows]
    assert {name: df.count() for df, name in batches} == {
        m: months.count(m) for m in months
    }


def test_upsert_handles_out_of_order_replayed_and_interrupted_batches(
    spark, batches, awkward_folder, tmp_path, monkeypatch
):
    def fail_commit(*_args):
        raise InterruptedError

    table = CurrentPostings(spark, str(tmp_path))
    assert table.merge(*batches[0])
    committed_rows = support.to_dicts(table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "write", fail_commit)
        table.merge(*batches[1])
    support.assert_same_rows(table.read(), committed_rows)

    restarted = CurrentPostings(spark, str(tmp_path))
    merge_results = [restarted.merge(*batch) for batch in batches]

    assert merge_results == [False] + [True] * (len(batches) - 1)
    support.assert_same_rows(
        restarted.read(), support.run_reference_sql(awkward_folder, "postings_upsert")
    )


def test_summary_recovers_from_cleaned_table_after_restart(
    spark, rules, batches, awkward_folder, tmp_path
):
    summary = SkillSummary(spark, str(tmp_path), rules)
    for batch in batches[:-1]:
        summary.refresh(*batch)
    # Simulate a crash after the last batch is stored but before it is aggregated.
    summary.store(*batches[-1])

    restarted = SkillSummary(spark, str(tmp_path), rules)
    assert not any(restarted.refresh(*batch) for batch in batches)

    expected = support.run_reference_sql(awkward_folder, "report_incremental_refresh")
    support.assert_same_rows(restarted.read(), expected)


def test_batch_reads_only_matching_month_partitions(
    spark, rules, tmp_path, monkeypatch
):
    def make_batch(*days):
        return support.make_df(
            spark, [support.make_posting(1, posted_date=day) for day in days]
        )

    summary = SkillSummary(spark, str(tmp_path), rules)
    input_files = []
    summary.refresh(make_batch("2026-01-05", "2026-02-05", "2026-03-05"), "first")
    monkeypatch.setattr(
        StoredTable, "append", lambda _, df, *__: input_files.extend(df.inputFiles())
    )

    summary.store(make_batch("2026-02-20"), "second")

    assert input_files and all("/part=2026-02/" in file for file in input_files)
