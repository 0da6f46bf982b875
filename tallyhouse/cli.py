"""Command-line interface: each public function in a ``jobs`` module is a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallyhouse.analytics import jobs as analytics
from tallyhouse.curate import jobs as curate
from tallyhouse.errors import JobFailedError
from tallyhouse.ingest import jobs as ingest
from tallyhouse.matching import jobs as matching
from tallyhouse.model import jobs as model
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.session import build_session
from tallyhouse.streaming import jobs as streaming
from tallyhouse.upkeep import jobs as upkeep

JOB_FAILED, BAD_REQUEST = 1, 2

_HELP = {
    "data_dir": "the folder with the input tables",
    "warehouse_dir": "the folder with the stored tables; without it, the job is a trial run in the shared folder",
}

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in these modules that take a ``spark`` parameter."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and name[0] != "_"
        and "spark" in inspect.signature(job).parameters
    }


def get_all_jobs() -> JobRegistry:
    return discover_jobs(
        plans, ingest, quality, curate, matching, analytics, model, streaming, upkeep
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "strict"):
            continue
        flag = f"--{name.replace('_', '-')}"
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default in (None, parameter.empty):
            parser.add_argument(
                flag,
                type=arg_type,
                required=parameter.default is not None,
                help=_HELP.get(name),
            )
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Runs one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        _add_job_options(command, job)
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit chooses it"
        )
        command.add_argument(
            "--spark-log-level", default="ERROR", help="default: %(default)s"
        )
        command.add_argument(
            "--show",
            type=int,
            default=50,
            help="the number of rows to print (default: %(default)s)",
        )
        command.add_argument(
            "--output",
            help="a new folder to write all rows to, instead of printing some",
        )
        command.add_argument(
            "--format",
            choices=["parquet", "json", "csv"],
            default="parquet",
            help="of --output",
        )
    return parser


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", "true").save(args.output)
    else:
        df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> int:
    """Run one job and return its exit code, so a scheduler can react to a failed quality gate."""
    jobs = jobs or get_all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    job = jobs[args.job]
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.spark_log_level)
    available_kwargs = {**vars(args), "spark": spark, "strict": True}
    try:
        _write_or_show(
            job(
                **{
                    name: available_kwargs[name]
                    for name in inspect.signature(job).parameters
                }
            ),
            args,
        )
    except JobFailedError as error:
        if error.report is not None:
            _write_or_show(error.report, args)
        print(f"{args.job}: {error}", file=sys.stderr)
        return JOB_FAILED
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return BAD_REQUEST
    return 0
