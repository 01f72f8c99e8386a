"""Stored tables with one row per key, maintained by batch upserts.

Tables are partitioned by calendar period, and a batch touches only the partitions it has rows for.
If the batch is large enough relative to a partition, the partition is rewritten with the batch
merged in (copy-on-write). To avoid a rewrite for a few late-arriving rows, those are stored as
separate parts and merged on read until enough accumulate for compaction. Write volume therefore
scales with the size of the batch, not the table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lokerlens.operators.merging import MergeRule
from lokerlens.sources import formats
from lokerlens.sources.stored import BatchId, Part, StoredTable

# The calendar period column used for partitioning. Rows with the same key must share a period.
PERIOD = "period"

# Limits write amplification: a part is rewritten only if it has at most this many rows for each
# row being merged into it.
REWRITE_RATIO = 4


class KeyedTable(StoredTable):
    """A stored table that merges rows with the same key using ``merge_rule``."""

    def __init__(self, spark: SparkSession, root: str, merge_rule: MergeRule):
        super().__init__(spark, root)
        self._rule = merge_rule

    def upsert(
        self,
        batch_df: DataFrame,
        batch_id: BatchId,
        period_counts: Mapping[str, int] | None = None,
    ) -> bool:
        """Insert new keys and update existing ones. Return False if the batch was already applied.

        ``period_counts`` is an optional precomputed :func:`count_rows_per_period` of ``batch_df``.
        """
        current_version = self.version()
        if current_version.has_batch(batch_id):
            return False
        version_dir, replaced_parts, new_parts = current_version.next_folder(), [], []
        for period, incoming_count in (
            count_rows_per_period(batch_df) if period_counts is None else period_counts
        ).items():
            parts_to_compact = _select_parts_to_compact(
                [part for part in current_version.parts if part.name == period],
                incoming_count,
            )
            row_count = incoming_count + sum(part.rows for part in parts_to_compact)
            new_parts.append(Part(f"{version_dir}/part={period}", period, row_count))
            replaced_parts += parts_to_compact
        existing_df = self.read_parts(current_version, replaced_parts, batch_df.schema)
        merged_df = self._rule.apply(batch_df.unionByName(existing_df))
        output_df = merged_df.withColumn("part", col(PERIOD))
        formats.write_files(
            output_df, f"{self.root}/{version_dir}", "parquet", ["part"]
        )
        parts = [
            part for part in current_version.parts if part not in replaced_parts
        ] + new_parts
        self.commit(
            current_version.followed_by(
                parts, merged_df.schema, [batch_id], merge_rule=self._rule
            )
        )
        return True


def count_rows_per_period(df: DataFrame) -> dict[str, int]:
    """Count rows per period. Calendar periods have low cardinality, so collecting is safe."""
    return dict(sorted(df.groupBy(PERIOD).count().collect()))


def _select_parts_to_compact(parts: Sequence[Part], pending_count: int) -> list[Part]:
    """Select a period's latest parts that are small enough to compact with the pending rows."""
    parts_to_compact = []
    for part in reversed(parts):
        if part.rows > REWRITE_RATIO * pending_count:
            break
        parts_to_compact.append(part)
        pending_count += part.rows
    return parts_to_compact
