"""Incremental tables with idempotent batch loads that can run in any order."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lokerlens import cleaning
from lokerlens.analytics.common import (
    merge_pay_totals,
    aggregate_skill_stats,
    with_mean_pay,
)
from lokerlens.functions import dates, postings
from lokerlens.operators.merging import MergeRule
from lokerlens.plans.clean import cleaned_table_path
from lokerlens.plans.outcome import JobResult
from lokerlens.rules import DASHBOARD_PATTERNS, RuleCatalog
from lokerlens.schemas import POSTING_FIELDS
from lokerlens.sources.keyed import PERIOD, KeyedTable, count_rows_per_period
from lokerlens.sources.stored import StoredTable
from lokerlens.sources.tables import read_raw_postings


class CurrentPostings:
    """The latest record per posting, with first/last seen timestamps and an observation count.

    The table is partitioned by posting month, so merge cost does not grow with its history.
    """

    _LATEST_SIGHTING = MergeRule(
        key=["posting_key"],
        order=["last_seen", "row_id"],
        totals={"first_seen": "min", "times_seen": "sum"},
    )

    def __init__(self, spark: SparkSession, root: str):
        self._table = KeyedTable(spark, root, self._LATEST_SIGHTING)

    def merge(self, raw: DataFrame, batch: str) -> bool:
        """Upsert a batch of postings. Return False if the batch was already merged."""
        observations = raw.select(
            postings.posted_month().alias(PERIOD),
            postings.posting_key().alias("posting_key"),
            "row_id",
            *POSTING_FIELDS,
            col("collected_at").alias("first_seen"),
            col("collected_at").alias("last_seen"),
            lit(1).cast("bigint").alias("times_seen"),
        )
        return self._table.upsert(observations, batch)

    def read(self) -> DataFrame:
        """Return the current postings."""
        return self._table.read().drop(PERIOD, "posting_key")


class SkillSummary:
    """Skill demand and salary aggregates per experience group, stored with the cleaned postings.

    A batch's new postings are stored first, then aggregated. Both tables track their committed
    batches, so the summary recovers automatically if a run is interrupted between the two steps.
    """

    _GROUP = ("skill", "experience_group")

    def __init__(self, spark: SparkSession, root: str, rules: RuleCatalog):
        self._cleaned = StoredTable(spark, cleaned_table_path(root))
        self._summary = StoredTable(spark, f"{root}/summary")
        self._rules = rules

    def refresh(self, raw: DataFrame, batch: str) -> bool:
        """Store a batch and update the summary. Return False if the batch was already stored."""
        is_new = self.store(raw, batch)
        self.catch_up()
        return is_new

    def store(self, raw: DataFrame, batch: str) -> bool:
        """Deduplicate a batch and append its new postings to the cleaned table."""
        cleaned_version = self._cleaned.version()
        if cleaned_version.has_batch(batch):
            return False
        new_postings = cleaning.drop_exact_duplicates(raw)
        month = postings.posted_month()
        if cleaned_version.parts:
            # Duplicates share a posting date, so partitions for other months can be pruned.
            months = count_rows_per_period(raw.select(month.alias(PERIOD)))
            parts = [
                part for part in cleaned_version.parts if part.period in (None, *months)
            ]
            existing_postings = self._cleaned.read_parts(cleaned_version, parts)
            new_postings = new_postings.join(
                existing_postings, "fingerprint", "left_anti"
            )
        return self._cleaned.append(
            cleaning.standardise(new_postings, self._rules), batch, month
        )

    def catch_up(self) -> None:
        """Update the summary with any stored batches that have not been aggregated yet."""
        cleaned_version = self._cleaned.version()
        summary_version = self._summary.version()
        pending = [
            part
            for part in cleaned_version.parts
            if not summary_version.has_batch(part.name)
        ]
        if summary_version.number and not pending:
            return
        patterns = self._rules.patterns(DASHBOARD_PATTERNS)
        new_postings = self._cleaned.read_parts(cleaned_version, pending)
        skill_stats = aggregate_skill_stats(
            new_postings, patterns, ["experience_group"]
        )
        totals = skill_stats.filter(col("holders") > 0).select(
            *self._GROUP,
            col("holders").alias("postings"),
            col("salaried_holders").alias("salaried"),
            col("pay_with").alias("pay"),
        )
        if summary_version.parts:
            totals = merge_pay_totals(
                totals.unionByName(self._summary.read()), self._GROUP
            )
        self._summary.replace(totals, batches=sorted({part.name for part in pending}))

    def read(self) -> DataFrame:
        """Return total and salaried posting counts and mean pay per skill and experience group."""
        return with_mean_pay(self._summary.read())


def split_into_monthly_batches(raw: DataFrame) -> Iterator[tuple[DataFrame, str]]:
    """Yield (rows, batch name) per UTC collection month. Empty input yields one empty batch."""
    months = count_rows_per_period(
        raw.select(dates.utc_month("collected_at").alias(PERIOD))
    )
    if not months:
        yield raw, "empty"
    for month in months:
        start = datetime.strptime(month, "%Y-%m").replace(tzinfo=UTC)
        end = (start + timedelta(days=31)).replace(day=1)
        yield raw.filter((raw.collected_at >= start) & (raw.collected_at < end)), month


def upsert_postings(
    spark: SparkSession, raw: str, batch: str, output: str
) -> JobResult:
    """Upsert a named batch of raw postings into the current postings table."""
    table = CurrentPostings(spark, output)
    is_new = table.merge(read_raw_postings(spark, raw), batch)
    return JobResult(table.read(), {"batch": batch, "merged": is_new})


def refresh_skill_summary(
    spark: SparkSession, raw: str, batch: str, rules: RuleCatalog, output: str
) -> JobResult:
    """Update the stored skill demand and salary summary with a named batch of raw postings."""
    summary = SkillSummary(spark, output, rules)
    is_new = summary.refresh(read_raw_postings(spark, raw), batch)
    return JobResult(summary.read(), {"batch": batch, "merged": is_new})
