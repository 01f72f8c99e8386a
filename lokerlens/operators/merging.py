"""Incremental merging of rows that share a key into a single row."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, min_by, struct


@dataclass(frozen=True)
class MergeRule:
    """A rule that deduplicates by ``key``, keeping the first or last row by ``order``.

    The ``totals`` columns are instead aggregated over all rows, each with its specified function.
    Merging is associative and commutative, so incremental merges match a single full merge.
    """

    key: Sequence[str]
    order: Sequence[str]
    keep: Literal["first", "last"] = "last"
    totals: Mapping[str, Literal["min", "max", "sum"]] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return one row per key. Partial aggregation prevents hot keys from causing skew."""
        value_cols = [
            name for name in df.columns if name not in (*self.key, *self.totals)
        ]
        select_by = min_by if self.keep == "first" else max_by
        totals = (
            expr(f"{agg_fn}({name})").alias(name)
            for name, agg_fn in self.totals.items()
        )
        return (
            df.groupBy(*self.key)
            .agg(
                select_by(struct(*value_cols), struct(*self.order)).alias("_chosen"),
                *totals,
            )
            .select(
                *(
                    f"_chosen.{name}" if name in value_cols else name
                    for name in df.columns
                )
            )
        )
