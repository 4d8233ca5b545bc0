"""Command-line interface: ``python -m tidegauge <job> --source <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tidegauge.defaults import RUN_DATE_VARIABLE
from tidegauge.jobs import Jobs, get_all_jobs
from tidegauge.plans.refresh import RefreshError
from tidegauge.session import build_session
from tidegauge.sources.catalog import is_transient

log = logging.getLogger(__name__)

_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(arguments: Sequence[str] | None = None, jobs: Jobs | None = None) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    options = vars(build_parser(jobs).parse_args(arguments))
    job = options.pop("job")
    num_rows = options.pop("show")
    save_path = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidegauge").setLevel(logging.INFO)
    spark = build_session()
    if options.get("database") and is_transient(spark):
        log.error(
            "--database needs a catalog that outlives the command, such as a Hive metastore."
        )
        return 2
    try:
        result_df = job(spark, **options)
    except RefreshError as error:
        log.error("%s. Run again with --resume to redo only what is missing.", error)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if num_rows:
        _show(result_df, num_rows)
    return 0


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser("tidegauge", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, help="landed or refreshed tables"
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save-to", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def _add_parameters(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    now = datetime.now(UTC).replace(microsecond=0)
    time_defaults = {
        "as_of": os.environ.get(RUN_DATE_VARIABLE) or now.date(),
        "run_time": now,
    }
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        param_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        if param_type is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            default = time_defaults.get(name, parameter.default)
            subparser.add_argument(
                flag,
                type=_PARSERS.get(param_type, str),
                nargs="+" if typing.get_origin(hints[name]) is tuple else None,
                default=default,
                help="default: %(default)s",
            )


def _show(df: DataFrame, num_rows: int) -> None:
    if "report" in df.columns:
        print(*(row.report for row in df.orderBy("series").take(num_rows)), sep="\n")
    else:
        df.show(num_rows, truncate=False)
