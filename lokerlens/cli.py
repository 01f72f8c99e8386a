"""The command line: one command per job, whose options are the job's parameters.

A job's report is printed as JSON, with the ``folders`` in which other tools find the current files
of each table it keeps. The exit status is 1 if the job failed or found nothing to write.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lokerlens.errors import JobError
from lokerlens.plans import (
    analyse,
    clean,
    collect,
    exchange,
    explore,
    incremental,
    learn,
    refresh,
    report,
)
from lokerlens.plans.outcome import JobResult
from lokerlens.queries.catalogue import discover_queries
from lokerlens.rules import RuleCatalog
from lokerlens.session import build_session
from lokerlens.sources.stored import list_current_data_dirs, overwrite_table
from lokerlens.streaming import crawls, postings
from lokerlens.streaming.runtime import MicroBatchOptions, RunningStream

Job = Callable[..., JobResult | RunningStream]


def run_query(spark: SparkSession, name: str, tables: str) -> JobResult:
    """Run any query by its name on a folder of input tables."""
    return JobResult(discover_queries()[name](spark, tables))


COMMANDS: dict[str, Job] = {
    "refresh": refresh.refresh_market,
    "collect-state-board": collect.collect_state_board,
    "collect-api-board": collect.collect_api_board,
    "collect-public-pages": collect.collect_public_pages,
    "collect-api-with-fallback": collect.collect_api_with_fallback,
    "collect-card-board": collect.collect_card_board,
    "validate-responses": collect.validate_api_responses,
    "fetch-backlog": collect.list_fetch_backlog,
    "load-deliveries": exchange.load_deliveries,
    "export": exchange.export_postings,
    "rules": exchange.export_default_rules,
    "clean": clean.clean_postings,
    "clean-deliveries": clean.clean_deliveries,
    "upsert": incremental.upsert_postings,
    "refresh-summary": incremental.refresh_skill_summary,
    "show": explore.show_table,
    "superseded": explore.list_superseded,
    "profile": explore.profile_postings,
    "tokens": explore.count_tokens,
    "keywords": explore.top_keywords,
    "skills": analyse.analyse_skills,
    "salaries": analyse.analyse_salaries,
    "geography": analyse.analyse_geography,
    "charts": report.publish_charts,
    "dashboard": report.publish_dashboard,
    "train": learn.train,
    "score": learn.score,
    "pay-factors": learn.fit_pay_factors,
    "job-families": learn.find_job_families,
    "topics": learn.find_topics,
    "stream-clean": postings.clean_continuously,
    "stream-skill-demand": postings.track_skill_demand,
    "stream-city-pay": postings.track_city_pay,
    "stream-api": crawls.collect_api_continuously,
    "stream-cards": crawls.pair_cards_with_details,
    "stream-crawl-health": crawls.watch_crawl_health,
    "query": run_query,
}

# argparse settings for each job parameter.
_OPTIONS: dict[str, dict[str, Any]] = {
    "tables": {"help": "folder of all input tables"},
    "table": {"help": "a stored table"},
    "logs": {"help": "folder of the seven fetch logs"},
    "rules": {"help": "folder of the rule tables; without it the default rules apply"},
    "listings": {"help": "fetch log of listing pages"},
    "details": {"help": "fetch log of detail pages"},
    "responses": {"help": "fetch log of API responses"},
    "sitemaps": {"help": "fetch log of sitemaps"},
    "pages": {"help": "fetch log of public pages"},
    "files": {"help": "table of delivered files"},
    "raw": {"help": "Parquet file or folder of raw postings"},
    "sources": {
        "help": "stored tables, or Parquet, CSV or JSON files of postings",
        "nargs": "+",
    },
    "cleaned": {"help": "output folder of the cleaning job"},
    "trained": {"help": "output folder of the training job"},
    "output": {"help": "folder to publish into"},
    "file_format": {
        "help": "format of the posting files",
        "choices": exchange.TEXT_FORMATS,
    },
    "keyword": {"help": "keep only postings from public pages that mention this"},
    "target": {"help": "postings to take from each crawl's public pages", "type": int},
    "host": {"help": "the board's host name, without www"},
    "base_url": {"help": "the address that the cards' links are relative to"},
    "min_filled": {"help": "filled fields, of ten, that a posting needs", "type": int},
    "ignore_details": {"help": "use the result cards only", "action": "store_true"},
    "batch": {"help": "name of this batch; a known name is skipped"},
    "vocabulary": {"help": "name of the skill vocabulary"},
    "limit": {"help": "length of each list", "type": int},
    "field": {"help": "what to predict", "choices": list(learn.PREDICTORS)},
    "count": {"help": "number of themes", "type": int},
    "name": {
        "help": "one of: %(choices)s",
        "choices": list(discover_queries()),
        "metavar": "NAME",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    job = COMMANDS[args.command]
    spark = spark or build_session()
    try:
        result = job(**_resolve_job_arguments(spark, job, args))
        if isinstance(result, RunningStream):
            result.query.awaitTermination()
            return 0
        if "show" in args:
            _publish_or_show(result.table, args)
    except JobError as error:
        return _fail(str(error))
    output_dirs = (
        {"folders": list_current_data_dirs(spark, args.output)} if args.output else {}
    )
    if job_report := result.report | output_dirs:
        print(json.dumps(job_report, indent=2, ensure_ascii=False))
    return _fail(result.failure) if result.failure else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lokerlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        _add_options(
            subparsers.add_parser(command, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name in _OPTIONS:
            flag = "--" + name.removeprefix("file_").replace("_", "-")
            has_default = parameter.default is not parameter.empty
            kwargs = (
                {"default": parameter.default}
                if has_default
                else {"required": name != "rules"}
            )
            parser.add_argument(flag, dest=name, **_OPTIONS[name], **kwargs)
    if "pace" in parameters:
        parser.add_argument(
            "--interval", help="keep running, with a batch every '10 minutes'"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="most files to take at once"
        )
        parser.add_argument(
            "--tasks", type=int, help="spread each batch over this many tasks"
        )
    if "output" not in parameters:
        parser.add_argument(
            "--show", type=int, default=1_000, help="most rows to print"
        )
        parser.add_argument(
            "--output", help="publish the whole result here instead of printing"
        )
        parser.add_argument(
            "--format", default="csv", choices=[*exchange.TEXT_FORMATS, "parquet"]
        )


def _resolve_job_arguments(
    spark: SparkSession, job: Job, args: argparse.Namespace
) -> dict[str, Any]:
    """Build a job's keyword arguments from CLI options, constructing objects by type annotation."""
    factories = {
        SparkSession: lambda: spark,
        RuleCatalog: lambda: RuleCatalog(spark, args.rules),
        DataFrame: lambda: clean.read_cleaned(spark, args.cleaned),
        MicroBatchOptions: lambda: MicroBatchOptions(
            args.interval, args.files_per_batch, args.tasks
        ),
    }
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation in factories:
            kwargs[name] = factories[parameter.annotation]()
        elif name in args:
            kwargs[name] = getattr(args, name)
    return kwargs


def _publish_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        overwrite_table(df, args.output, args.format)
    else:
        df.show(args.show, truncate=False)


def _fail(message: str) -> int:
    print(f"lokerlens: {message}", file=sys.stderr)
    return 1
