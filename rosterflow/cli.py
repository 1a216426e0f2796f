"""Command-line interface: one subcommand per job, with options generated from its keyword-only parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.times import to_naive_utc
from rosterflow.jobs import BATCH_JOBS, LIVE_TABLES
from rosterflow.plans.dashboard import RefreshError, publish_csv
from rosterflow.plans.quality.snapshot import extract_database
from rosterflow.session import build_session
from rosterflow.sinks.csv import current_export
from rosterflow.sinks.tables import publish_table
from rosterflow.sources.database import Database
from rosterflow.sources.tables import stream_table
from rosterflow.storage.versions import VersionedFolder
from rosterflow.streaming.base import LiveTable

_SOURCE_HELP = (
    "folder with one <table>.parquet per raw table, or several separated by commas"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterflow").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, RefreshError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rosterflow", description="Membership analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, target: Callable[..., Any], handler: Callable[..., None]
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(target)
        sub = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        sub.set_defaults(run=handler)
        for parameter in _get_keyword_parameters(target):
            _add_option(sub, parameter)
        return sub

    for name, job in BATCH_JOBS.items():
        sub = add_command(name, job, partial(_run_batch, job))
        sub.add_argument("--source", required=True, help=_SOURCE_HELP)
        sub.add_argument(
            "--output", required=_writes_output(job), help="folder to write to"
        )
        sub.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="also print this many rows of the result",
        )

    for name, live_table in LIVE_TABLES.items():
        sub = add_command(name, live_table, partial(_run_stream, live_table))
        sub.add_argument(
            "--landing",
            required=True,
            help=f"folder in which {live_table.follows} files arrive",
        )
        sub.add_argument("--source", required=True, help=_SOURCE_HELP)
        sub.add_argument(
            "--output", required=True, help="folder for the table and its progress"
        )
        sub.add_argument(
            "--every",
            help="keep running at an interval such as '1 minute', instead of catching up once",
        )
        sub.add_argument(
            "--files-per-batch", type=int, default=1000, help="default: %(default)s"
        )

    sub = add_command("publish_csv", publish_csv, _run_publish)
    sub.add_argument("--file", required=True, help="a CSV file, or a folder of them")
    sub.add_argument("--target", required=True, help="folder that holds the tabs")
    sub.add_argument("--tab", required=True, help="name of the tab")

    sub = add_command("extract_database", extract_database, _run_extract)
    sub.add_argument(
        "--database",
        required=True,
        type=Path,
        help="JSON file with url, options, names and connections",
    )
    sub.add_argument("--output", required=True, help="folder for the snapshot")

    sub = add_command(
        "current",
        current_export,
        lambda spark, args: print(current_export(spark, args.output)),
    )
    sub.add_argument(
        "--output", required=True, help="output folder of an export or snapshot"
    )

    sub = add_command("superseded", VersionedFolder.superseded, _run_list_superseded)
    sub.add_argument(
        "--output", required=True, help="folder of an export, snapshot, table or tab"
    )
    return parser


def _get_keyword_parameters(target: Callable[..., Any]) -> list[inspect.Parameter]:
    parameters = inspect.signature(target, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    is_list = get_origin(parameter.annotation) is Sequence
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    defaults_to_now = parameter.name == "as_of"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=datetime.fromisoformat if value_type is datetime else value_type,
        nargs="*" if is_list else None,
        default=(
            to_naive_utc(datetime.now(UTC)).replace(microsecond=0)
            if defaults_to_now
            else parameter.default
        ),
        help="default: the current time" if defaults_to_now else "default: %(default)s",
    )


def _get_options(
    target: Callable[..., Any], args: argparse.Namespace
) -> dict[str, Any]:
    return {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_keyword_parameters(target)
    }


def _writes_output(job: Callable[..., DataFrame]) -> bool:
    return "output" in inspect.signature(job).parameters


def _run_batch(
    job: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
) -> None:
    """Run a batch job.

    If the job does not write its own output, publish the result as a table, or show it when `--output` is omitted.
    """
    run_job = partial(job, spark, args.source, **_get_options(job, args))
    if _writes_output(job):
        result_df = run_job(args.output)
    else:
        result_df = publish_table(run_job(), args.output) if args.output else run_job()
    if args.show or not args.output:
        result_df.show(args.show or 20, truncate=60)


def _run_stream(
    live_table: type[LiveTable], spark: SparkSession, args: argparse.Namespace
) -> None:
    job = live_table(spark, args.source, args.output, **_get_options(live_table, args))
    job.start(
        stream_table(spark, args.landing, job.follows, args.files_per_batch), args.every
    ).awaitTermination()


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_csv(
        spark, args.file, args.target, args.tab, **_get_options(publish_csv, args)
    )


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    database = Database(**json.loads(args.database.read_text()))
    extract_database(
        spark, database, args.output, **_get_options(extract_database, args)
    ).show(100)


def _run_list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in VersionedFolder(spark, args.output).superseded():
        print(folder)
