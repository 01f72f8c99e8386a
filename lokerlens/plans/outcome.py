"""The result type returned by jobs."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's main output, report metrics and failure reason, if any."""

    table: DataFrame
    report: dict[str, Any] = field(default_factory=dict)
    failure: str | None = None


def collect_report_rows(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect summary rows as dicts. The row count must be bounded by the rules, not the data."""
    return [row.asDict() for row in summary.collect()]
