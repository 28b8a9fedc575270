"""Command-line interface to list jobs, run a job on a source folder, or query that folder with SQL."""

import argparse
import inspect
import os
import tempfile
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from riskloom.plans.catalog import JOBS, TOPICS, get_topic_jobs
from riskloom.session import build_session
from riskloom.sources.csv_files import CsvExports
from riskloom.sources.csv_records import MultilineCsvExports
from riskloom.sources.storage import SCRATCH_ENV_VAR, Location, Workspace, replace_table
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.runner import Pace

# Parsers for --set values, keyed by the type annotation of the job parameter.
_PARSERS = {
    int: int,
    float: float,
    str: str,
    int | Decimal: Decimal,
    date: date.fromisoformat,
    Location | None: str,
    Pace: lambda interval: Pace(every=interval),
}

_LINE_ENDS = {"lf": "\n", "crlf": "\r\n"}


def _build_argument_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source",
        action="append",
        required=True,
        help="folder of <table>.parquet; if repeated, the first one wins",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=25,
        metavar="ROWS",
        help="rows of the result to print",
    )
    common_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="riskloom",
        description="Bank-transaction fraud and risk analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="say what a job does, and list its options"
    )
    describe_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--csv",
        action="store_true",
        help="the source holds export files named <table>*.csv",
    )
    run_parser.add_argument(
        "--multiline",
        choices=_LINE_ENDS,
        help="with --csv: quoted fields span lines, which end this way",
    )
    run_parser.add_argument(
        "--output", help="folder for the tables that the job writes"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword option of the job",
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="run Spark SQL on the six warehouse tables"
    )
    sql_parser.add_argument("query")
    return parser


def _get_configurable_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    params = [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]
    return {param.name: param for param in params if param.annotation in _PARSERS}


def _parse_options(job: Callable, assignments: Sequence[str]) -> dict:
    params = _get_configurable_parameters(job)
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in params:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; its options are: {', '.join(params) or 'none'}"
            )
        try:
            options[name] = _PARSERS[params[name].annotation](raw_value)
        except (ValueError, ArithmeticError):
            raise ValueError(f"{raw_value!r} is not a valid value for {name}") from None
    return options


def _list_jobs() -> None:
    for topic in TOPICS:
        print(f"\n{topic}")
        for name, job in get_topic_jobs(topic).items():
            print(f"  {name:28} {inspect.getdoc(job).splitlines()[0]}")


def _describe_job(job: Callable) -> None:
    print(inspect.getdoc(job), end="\n\n")
    for name, param in _get_configurable_parameters(job).items():
        print(
            f"  --set {name}={'INTERVAL' if param.annotation is Pace else param.default}"
        )


def _run(args: argparse.Namespace, options: dict) -> None:
    job = JOBS[args.job]
    spark = build_session(args.master)
    if args.multiline:
        source = MultilineCsvExports(spark, *args.source, _LINE_ENDS[args.multiline])
    else:
        source = CsvExports(spark, *args.source) if args.csv else args.source
    with Workspace(spark):
        if "output" in inspect.signature(job).parameters:
            result = job(spark, source, args.output, **options)
        elif args.output:
            folder = Warehouse(spark, source).output_folder(args.output)
            result = replace_table(job(spark, source, **options), folder, args.job)
        else:
            result = job(spark, source, **options)
        result.show(args.show, truncate=False)


def _run_query(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    Warehouse(spark, args.source).create_views()
    spark.sql(args.query).show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, which defaults to the process's command-line arguments."""
    parser = _build_argument_parser()
    args = parser.parse_args(argv)
    os.environ.setdefault(SCRATCH_ENV_VAR, tempfile.gettempdir())
    if args.command == "list":
        _list_jobs()
    elif args.command == "describe":
        _describe_job(JOBS[args.job])
    elif args.command == "sql":
        _run_query(args)
    elif args.multiline and not args.csv:
        parser.error("--multiline needs --csv")
    elif args.csv and len(args.source) > 1:
        parser.error("--csv takes a single --source")
    else:
        try:
            options = _parse_options(JOBS[args.job], args.set)
        except ValueError as error:
            parser.error(str(error))
        _run(args, options)
