"""Command line for the feature jobs and the ready-made queries."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersift import settings
from ledgersift.plans import daily_refresh, jobs, reconciliation
from ledgersift.plans.prepared import list_superseded_folders
from ledgersift.queries import catalog
from ledgersift.session import build_session
from ledgersift.sources import files
from ledgersift.sources.day_partitions import DayPartitionedTable
from ledgersift.sources.formats import GZIP_CSV
from ledgersift.sources.publishing import (
    ExportedTable,
    PublishedTable,
    get_published_table,
)

# Each job's help text and default output format.
_JOBS = {
    "basic": ("publish nine features and a label per account", "csv"),
    "daily": ("publish features and a label per account and active day", "csv"),
    "refresh": (
        "bring a named daily table up to date, writing only the days that changed",
        "parquet",
    ),
    "full": ("publish the full account table as of a cutoff day", "parquet"),
    "all": ("publish all three tables, resuming a run that was stopped", "parquet"),
}
_LEDGER_JOBS = {
    "prepare": "check a ledger and store its legs by account, for any number of feature jobs",
    "deliver": "add further transfers to a prepared ledger, without reading those that it holds",
    "by-day": "copy a ledger to a folder per day, so that jobs with a cutoff skip the later ones",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersift", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (help_text, file_format) in _JOBS.items():
        job_parser = subparsers.add_parser(name, help=help_text)
        job_parser.add_argument(
            "--transactions",
            required=True,
            help="ledger as headed CSV, as Parquet, or prepared",
        )
        job_parser.add_argument(
            "--alerts", required=True, help="alert list as headed CSV or Parquet"
        )
        name_help = (
            "publish under this name in the catalog, with the files below --output"
        )
        job_parser.add_argument("--name", required=name == "refresh", help=name_help)
        _add_output_args(job_parser, file_format)
    for name, help_text in _LEDGER_JOBS.items():
        job_parser = subparsers.add_parser(name, help=help_text)
        job_parser.add_argument(
            "--transactions", required=True, help="ledger as headed CSV or Parquet"
        )
        job_parser.add_argument("--output", required=True, help="folder to write to")
    for name in (*_JOBS, "prepare", "deliver"):
        subparsers.choices[name].add_argument(
            "--rates", help="rate sheet; by default the built-in rates apply"
        )
    for name in ("daily", "refresh", "full"):
        subparsers.choices[name].add_argument(
            "--currencies", nargs="+", help="by default those in the ledger"
        )
    subparsers.choices["full"].add_argument(
        "--as-of", type=int, help="cutoff day; by default the last"
    )
    subparsers.choices["full"].add_argument(
        "--profile", action="store_true", help="also report on both inputs"
    )
    subparsers.choices["all"].add_argument(
        "--run-id", help="a new id rebuilds from unchanged inputs"
    )
    subparsers.choices["deliver"].add_argument(
        "--delivery-id", help="an id counts once; by default the files give it"
    )
    reconcile = subparsers.add_parser(
        "reconcile", help="compare the three published tables with each other"
    )
    for kind in reconciliation.TABLES:
        reconcile.add_argument(
            f"--{kind}", required=True, help=f"where the {kind} table was published"
        )
    reconcile.add_argument(
        "--output", required=True, help="folder to publish the mismatches to"
    )
    expose = subparsers.add_parser(
        "expose",
        help="finish a publication that was stopped, and list what may be expired",
    )
    expose.add_argument(
        "--output", required=True, help="folder that the table was published to"
    )
    expose.add_argument("--name", help="its name in the catalog, if it has one")
    expose.add_argument(
        "--version",
        type=int,
        help="go back to the version with this number; by default the newest",
    )
    query = subparsers.add_parser(
        "query", help="publish the result of a ready-made query"
    )
    query.add_argument("name", choices=sorted(catalog()), metavar="NAME")
    query.add_argument(
        "--data",
        required=True,
        help="folder with transfers.parquet and the other tables",
    )
    _add_output_args(query, "parquet")
    subparsers.add_parser("list", help="describe the ready-made queries")
    return parser


def _add_output_args(parser: argparse.ArgumentParser, file_format: str) -> None:
    parser.add_argument("--output", required=True, help="folder to publish to")
    parser.add_argument(
        "--format", choices=("csv", GZIP_CSV, "parquet"), default=file_format
    )


def _print_report(report: DataFrame) -> None:
    for row in report.collect():
        print(json.dumps(row.asDict()))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the query result to the output path, storing its intermediate outputs in a subdirectory."""
    output_table = ExportedTable(spark, args.output)
    spark.conf.set(settings.QUERY_OUTPUT, f"{output_table.path}/_stored/{args.name}")
    try:
        output_table.replace(
            catalog()[args.name](spark, args.data), file_format=args.format
        )
    finally:
        spark.conf.unset(settings.QUERY_OUTPUT)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = jobs.JobInputs(args.transactions, args.alerts, args.rates)
    if args.name and spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        logging.getLogger(__name__).warning(
            "Without a metastore, the name %s ends with this application.", args.name
        )
    output_options = {
        "output": args.output,
        "file_format": args.format,
        "name": args.name,
    }
    if args.command == "basic":
        jobs.run_basic(spark, inputs, **output_options)
    elif args.command == "daily":
        _print_report(
            jobs.run_daily(
                spark, inputs, currencies=args.currencies, **output_options
            ).report()
        )
    elif args.command == "refresh":
        run = daily_refresh.refresh_daily(
            spark, inputs, currencies=args.currencies, **output_options
        )
        print(
            json.dumps(
                {
                    "version": run.table.exposed_version(),
                    "written_days": run.written_days,
                }
            )
        )
    elif args.command == "full":
        run = jobs.run_full(
            spark,
            inputs,
            as_of=args.as_of,
            currencies=args.currencies,
            **output_options,
        )
        if args.profile:
            _print_report(run.input_profile())
        _print_report(run.report())
    else:
        _print_report(jobs.run_all(spark, inputs, run_id=args.run_id, **output_options))


def _resolve_publication(
    spark: SparkSession, path: str, name: str | None
) -> PublishedTable:
    if name and (partitioned_table := DayPartitionedTable(spark, path, name)).exists():
        return partitioned_table
    return get_published_table(spark, path, name)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "query":
        _run_query(spark, args)
    elif args.command == "prepare":
        jobs.run_prepare(spark, args.transactions, args.output, args.rates)
        print(json.dumps({"superseded": list_superseded_folders(spark, args.output)}))
    elif args.command == "deliver":
        jobs.run_delivery(
            spark, args.transactions, args.output, args.rates, args.delivery_id
        )
    elif args.command == "by-day":
        files.write_ledger_by_day(
            files.read_transactions(spark, args.transactions), args.output
        )
    elif args.command == "expose":
        table = _resolve_publication(spark, args.output, args.name)
        table.expose(None if args.version is None else table.version(args.version))
        print(
            json.dumps(
                {"version": table.exposed_version(), "superseded": table.superseded()}
            )
        )
    elif args.command == "reconcile":
        _print_report(
            reconciliation.run_reconciliation(
                spark, args.basic, args.daily, args.full, args.output
            )
        )
    else:
        _run_job(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgersift").setLevel(logging.INFO)
    _run_command(build_session(args.master), args)
    print(args.output)
