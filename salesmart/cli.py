"""Command-line interface: `python -m salesmart <command>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart import plans, streaming
from salesmart.plans.budgeting.tracking import DateRange
from salesmart.plans.intake.consolidation import consolidate_workbooks
from salesmart.plans.intake.extracts import load_extracts
from salesmart.plans.intake.workbook_loading import load_workbooks
from salesmart.plans.modelling.stored import publish_model
from salesmart.schemas import SHEET_SCHEMAS
from salesmart.session import build_session
from salesmart.slicing import NO_SLICERS, Slicers
from salesmart.sources.exports import write_csv, write_parquet
from salesmart.sources.extracts import read_extract_folder
from salesmart.sources.sheets import check_schemas
from salesmart.sources.workbooks import read_workbook_folder
from salesmart.years import DEFAULT_YEARS, ReportYears

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}
WRITERS = {"parquet": write_parquet, "csv": write_csv}


def import_workbooks(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Convert an xlsx file, or a folder of them, into a data folder for the other commands."""
    return consolidate_workbooks(read_workbook_folder(spark, source), output_dir)


def load_workbook_folder(
    spark: SparkSession, source: str, output_dir: str
) -> DataFrame:
    """Load each xlsx file in a folder into a separate star schema."""
    return load_workbooks(read_workbook_folder(spark, source), output_dir)


def load_extract_folder(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Load a folder of CSV sales extracts and quarantine invalid rows."""
    return load_extracts(read_extract_folder(spark, source), output_dir)


def publish_data_folder(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Clean a data folder and persist it as a model that other commands can read instead."""
    return publish_model(check_schemas(spark, source, SHEET_SCHEMAS), output_dir).table(
        "Latest_Dates"
    )


FOLDER_COMMANDS = {
    "publish": publish_data_folder,
    "import-workbooks": import_workbooks,
    "load-workbooks": load_workbook_folder,
    "load-extracts": load_extract_folder,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:33}{_get_docstring_summary(job)}" for name, job in JOBS.items()
            )
        )
        return
    if args.command in FOLDER_COMMANDS:
        result = FOLDER_COMMANDS[args.command](
            build_session(args.master), args.source, args.output
        )
    else:
        options = _get_job_options(args, parser)
        result = JOBS[args.job](build_session(args.master), args.data_dir, **options)
        if args.command == "run" and args.output:
            result = WRITERS[args.format](result, args.output, "result")
    result.show(args.rows, truncate=60)


def _get_job_options(
    args: argparse.Namespace, parser: argparse.ArgumentParser
) -> dict[str, object]:
    """Build the job's keyword arguments from CLI options, rejecting any it does not support."""
    job_params = inspect.signature(JOBS[args.job]).parameters
    years = ReportYears(current=args.current_year, first=args.first_year)
    slicers = Slicers(
        **{field.name: getattr(args, field.name, None) for field in fields(Slicers)}
    )
    options: dict[str, object] = (
        {"output_dir": args.output} if "output_dir" in job_params else {}
    )
    dates = getattr(args, "dates", None)
    parsed_options = (
        ("years", years, DEFAULT_YEARS),
        ("slicers", slicers, NO_SLICERS),
        ("members", getattr(args, "member", None), None),
        ("selections", dates and {"selected": DateRange(*dates)}, None),
    )
    for name, value, default in parsed_options:
        if value != default:
            if name not in job_params:
                parser.error(f"{args.job} takes no {name}")
            options[name] = value
    return options


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master URL; by default the launcher's"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    year_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    year_parser.add_argument("--current-year", type=int, default=DEFAULT_YEARS.current)
    year_parser.add_argument("--first-year", type=int, default=DEFAULT_YEARS.first)

    parser = argparse.ArgumentParser(
        prog="salesmart", description="Sales reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    report_parser = subparsers.add_parser(
        "report",
        parents=[year_parser],
        help=_get_docstring_summary(plans.sales_report_run),
    )
    report_parser.add_argument("data_dir")
    report_parser.add_argument("output")
    report_parser.set_defaults(job="sales_report_run")

    run_parser = subparsers.add_parser(
        "run", parents=[year_parser], help="Run one job on a data folder."
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="folder for the result and for whatever the job stores"
    )
    run_parser.add_argument("--format", choices=WRITERS, default="parquet")
    for field in fields(Slicers):
        arg_type = int if field.name in ("years", "months") else str
        run_parser.add_argument(
            f"--{field.name}", nargs="+", type=arg_type, help="slicer selection"
        )
    run_parser.add_argument(
        "--member", nargs=2, action="append", metavar=("DIMENSION", "ID")
    )
    run_parser.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )

    for name, command in FOLDER_COMMANDS.items():
        folder_parser = subparsers.add_parser(
            name, parents=[common_parser], help=_get_docstring_summary(command)
        )
        folder_parser.add_argument("source")
        folder_parser.add_argument("output")
    return parser


def _get_docstring_summary(function: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(function).splitlines()[0]
