"""Resumable end-to-end pipeline: collect, clean, analyse and report."""

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from lokerlens.analytics import geography
from lokerlens.plans import analyse, clean, collect, report
from lokerlens.plans.outcome import JobResult
from lokerlens.rules import CITY_RULES, RuleCatalog
from lokerlens.session import run_concurrently
from lokerlens.sources import filesystem
from lokerlens.sources.stored import CommitLog
from lokerlens.sources.tables import table_path

_log = logging.getLogger(__name__)

Job = Callable[..., JobResult]


def refresh_market(
    spark: SparkSession, logs: str, rules: RuleCatalog, output: str
) -> JobResult:
    """Run all jobs on the fetch logs in ``logs``; each writes to a subfolder of ``output``.

    If the last run had the same inputs and was interrupted, only its unfinished jobs are run.
    """
    run = _RunTracker(spark, output, inputs={"logs": logs, "rules": rules.folder})

    def bind_logs(job: Job, *log_names: str) -> Job:
        return partial(job, spark, *(table_path(logs, name) for name in log_names))

    def bind_cleaned(job: Job) -> Job:
        return partial(job, spark, f"{output}/cleaned", rules)

    collector_reports = run.stage(
        state_board=bind_logs(
            collect.collect_state_board, "state_list_pages", "state_detail_pages"
        ),
        api_board=bind_logs(
            collect.collect_api_with_fallback,
            "api_responses",
            "sitemap_files",
            "public_pages",
        ),
        card_board=bind_logs(
            collect.collect_card_board, "card_list_pages", "card_detail_pages"
        ),
    )
    # Exclude failed collectors: their output folders still hold stale files from an earlier run.
    boards = [
        board
        for board, job_report in collector_reports.items()
        if not job_report["failure"]
    ]
    sources = [collect.postings_path(f"{output}/{board}") for board in boards]
    run.stage(cleaned=partial(clean.clean_postings, spark, sources, rules))
    run.stage(
        skills=bind_cleaned(analyse.analyse_skills),
        salaries=bind_cleaned(analyse.analyse_salaries),
        geography=bind_cleaned(analyse.analyse_geography),
    )
    run.stage(
        charts=bind_cleaned(report.publish_charts),
        dashboard=bind_cleaned(report.publish_dashboard),
    )
    run.finish()

    cleaned = clean.read_cleaned(spark, f"{output}/cleaned")
    return JobResult(
        geography.compute_platform_city_stats(cleaned, rules.ladder(CITY_RULES)),
        run.reports,
    )


class _RunTracker:
    """Tracks run progress. Each job's report is saved after its outputs as a completion marker."""

    def __init__(self, spark: SparkSession, output: str, inputs: Mapping[str, str]):
        self._spark = spark
        self._output = output
        self.reports: dict[str, dict[str, Any]] = {}
        run_log = CommitLog(spark, f"{output}/_runs")
        last_run = run_log.newest() or {"number": 0, "inputs": None}
        self._number = last_run["number"]
        if last_run["inputs"] != inputs or filesystem.exists(
            spark, self._mark("_finished")
        ):
            self._number += 1
            run_log.write(self._number, {"number": self._number, "inputs": inputs})

    def stage(self, **jobs: Job) -> dict[str, dict[str, Any]]:
        """Run any unfinished jobs concurrently and return the reports for all ``jobs``."""
        tasks = (partial(self._once, name, job) for name, job in jobs.items())
        reports = dict(zip(jobs, run_concurrently(self._spark, *tasks)))
        self.reports |= reports
        return reports

    def finish(self) -> None:
        """Mark the run as complete so that the next run starts from the beginning."""
        filesystem.create_text_atomically(self._spark, self._mark("_finished"), "{}")

    def _once(self, name: str, job: Job) -> dict[str, Any]:
        marker_path = self._mark(name)
        if filesystem.exists(self._spark, marker_path):
            _log.info("run %d has already finished %s", self._number, name)
        else:
            result = job(output=f"{self._output}/{name}")
            job_report = {**result.report, "failure": result.failure}
            filesystem.create_text_atomically(
                self._spark, marker_path, json.dumps(job_report)
            )
        return json.loads(filesystem.read_text(self._spark, marker_path))

    def _mark(self, name: str) -> str:
        return f"{self._output}/_runs/{self._number:08d}/{name}.json"
