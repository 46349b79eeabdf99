"""Command-line interface with one subcommand per job, exposing the job's keyword arguments as options."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from hopledger.jobs import JOBS, Job
from hopledger.session import build_session
from hopledger.sources.scratch import temporary_tables
from hopledger.sources.tables import open_tables

POSITIONAL_PARAMS = ("spark", "source", "output_dir")


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Sequence:
        return {"nargs": "+", "type": get_args(param_type)[0]}
    if get_origin(param_type) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {
        "type": (
            param_type.fromisoformat if param_type in (date, datetime) else param_type
        )
    }


def _add_job_subparser(subparsers: argparse._SubParsersAction, job: Job) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "--input",
        nargs="+",
        required=True,
        help="the data folder, then folders that update it",
    )
    subparser.add_argument("--output", help="the folder to publish to")
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in POSITIONAL_PARAMS:
            options = {
                "default": parameter.default,
                "help": "default: %(default)s",
                **_get_argument_options(parameter),
            }
            subparser.add_argument(f"--{name.replace('_', '-')}", **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="hopledger", description="Run one job on a data set."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job in JOBS.values():
        _add_job_subparser(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it does not publish its own tables, `--output` publishes its result under the job name."""
    options = vars(build_parser().parse_args(argv))
    job_name, source, output_dir, show_rows = (
        options.pop(key) for key in ("job", "input", "output", "show")
    )
    job, spark = JOBS[job_name], build_session()
    tables = open_tables(spark, source)
    job_publishes = "output_dir" in inspect.signature(job).parameters
    with temporary_tables(spark):
        result_df = (
            job(spark, tables, output_dir, **options)
            if job_publishes
            else job(spark, tables, **options)
        )
        if output_dir and not job_publishes:
            tables.publish(output_dir, {job_name: result_df}, job=job_name)
        elif show_rows:
            result_df.show(show_rows, truncate=60)
