"""Command-line interface: `python -m therapyflow run | follow | query | superseded`."""

import argparse
import inspect
import logging
from collections.abc import Callable
from dataclasses import fields
from datetime import date
from types import ModuleType

from pyspark.sql import SparkSession

from therapyflow.jobs.refresh import JOBS, Run, refresh, run_job
from therapyflow.jobs.retention import find_superseded_folders
from therapyflow.queries import (
    cohorts,
    deliveries,
    journeys,
    markets,
    predictions,
    regimens,
    sales,
)
from therapyflow.rules import EPISODE_RULES, Rules
from therapyflow.session import start_session
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.warehouse import Warehouse
from therapyflow.streaming import jobs as streams
from therapyflow.streaming.landing import Landing


def discover_queries(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    deliveries, cohorts, regimens, journeys, markets, sales, predictions
)
STREAMS = {
    "cohort": streams.follow_cohort,
    "monthly_claims": streams.follow_monthly_claims,
    "episodes": streams.follow_episodes,
    "national_sales": streams.follow_national_sales,
}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--tables", required=True, help="folder of the Parquet inputs"
    )
    common_parser.add_argument(
        "--files", help="folder of inputs in CSV; these take precedence"
    )
    common_parser.add_argument(
        "--multiline-sales", action="store_true", help="their values may span lines"
    )
    common_parser.add_argument(
        "--batch", help="claim delivery to use instead of the latest"
    )
    rules_group = common_parser.add_argument_group(
        "rules", argument_default=argparse.SUPPRESS
    )
    rules_group.add_argument("--first-approval", type=date.fromisoformat)
    rules_group.add_argument("--last-approval", type=date.fromisoformat)
    rules_group.add_argument("--episode-rule", choices=EPISODE_RULES)
    rules_group.add_argument("--grace-period", type=int)
    rules_group.add_argument("--max-gap-days", type=int)
    rules_group.add_argument("--signed-amounts", action="store_true")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder for tables and exports"
    )

    parser = argparse.ArgumentParser(prog="therapyflow")
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser, output_parser], help="run one job, or a refresh"
    )
    run_parser.add_argument("job", choices=["refresh", *JOBS])
    run_parser.add_argument(
        "--strict", action="store_true", help="stop if a key check fails"
    )
    run_parser.add_argument(
        "--run-name", help="a new name redoes a refresh; an old one refuses changes"
    )
    run_parser.add_argument(
        "--split-exports", action="store_true", help="write one CSV file per task"
    )
    run_parser.add_argument(
        "--tolerant", action="store_true", help="set broken CSV lines aside"
    )
    run_parser.add_argument(
        "--repair", action="store_true", help="mend sales lines that leave no doubt"
    )
    run_parser.add_argument(
        "--namespace", help="SQL database in which a refresh publishes its results"
    )
    run_parser.add_argument(
        "--tumors", nargs="+", help="for tumor_refresh; by default those that changed"
    )
    run_parser.add_argument(
        "--closed-through", help="for sales_journal: a quarter, such as '2017 Q4'"
    )
    run_parser.set_defaults(command=_run)

    follow_parser = subparsers.add_parser(
        "follow", parents=[common_parser, output_parser], help="take in new files"
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "--landing", required=True, help="folder with a subfolder per input"
    )
    follow_parser.add_argument("--files-per-increment", type=int)
    follow_parser.add_argument(
        "--interval", help="keep running, e.g. every '5 minutes'"
    )
    follow_parser.add_argument(
        "--state-partitions", type=int, help="fixed at the first start"
    )
    follow_parser.set_defaults(command=_follow)

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="compute one result"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder; without it the first rows are shown"
    )
    query_parser.set_defaults(command=_query)

    superseded_parser = subparsers.add_parser(
        "superseded", parents=[output_parser], help="list unneeded folders"
    )
    superseded_parser.set_defaults(command=_superseded)
    return parser


def _build_rules(options: argparse.Namespace) -> Rules:
    overridden_fields = {field.name for field in fields(Rules)} & vars(options).keys()
    return Rules(**{name: getattr(options, name) for name in overridden_fields})


def _get_input_options(options: argparse.Namespace) -> dict:
    return {
        "files_dir": options.files,
        "batch": options.batch,
        "multiline_sales": options.multiline_sales,
    }


def _build_job_args(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Inputs, Warehouse, Rules]:
    inputs = Inputs(spark, options.tables, **_get_input_options(options))
    return inputs, Warehouse(spark, options.output), _build_rules(options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    context = Run(
        *_build_job_args(spark, options),
        strict=options.strict,
        name=options.run_name,
        single_file=not options.split_exports,
        tolerant=options.tolerant,
        namespace=options.namespace,
        tumors=options.tumors,
        closed_through=options.closed_through,
        repair=options.repair,
    )
    if options.job == "refresh":
        refresh(context).show(truncate=False)
    else:
        run_job(options.job, context)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_settings = (
        options.files_per_increment,
        options.interval,
        options.state_partitions,
    )
    landing = Landing(spark, options.landing, *stream_settings)
    STREAMS[options.stream](
        landing, *_build_job_args(spark, options)
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    result = query(
        spark,
        options.tables,
        rules=_build_rules(options),
        **_get_input_options(options),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in find_superseded_folders(Warehouse(spark, options.output)):
        print(folder)


def main(argv: list[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("therapyflow").setLevel(logging.INFO)
    options.command(
        SparkSession.getActiveSession() or start_session("therapyflow"), options
    )
