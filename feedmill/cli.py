"""Command-line interface: `python -m feedmill <job> --data-dir ... --workspace-dir ...`.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from feedmill import streaming
from feedmill.plans import (
    cleansing,
    conversion,
    housekeeping,
    intake,
    loading,
    modelling,
    operations,
    publishing,
    quality,
    traffic,
)
from feedmill.session import build_session

type Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (
        intake,
        conversion,
        loading,
        cleansing,
        quality,
        traffic,
        operations,
        housekeeping,
        publishing,
        modelling,
        streaming,
    )
    for name in package.__all__
}

# SQL expressions that derive the exit code from a job's result; other jobs exit 0 unless they raise.
JOB_FAILURE_CONDITIONS = {
    "api_fetch": "count_if(outcome IN ('failed', 'unknown_vendor')) > 0",
    "archive_replay": "count_if(files_failed > 0) > 0",
    "bulk_load": "count_if(outcome <> 'loaded') > 0",
    "data_quality_run": "max(exit_code)",
    "nightly_etl": "count_if(target_table = 'unrouted' AND inputs_rejected > 0) > 0",
    "nightly_run_trail": "max(exit_code)",
    "reprocess_date_range": "count_if(files_failed > 0) > 0",
    "warehouse_load": "count_if(outcome <> 'loaded') > 0",
}


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def _build_argument_kwargs(
    parameter: inspect.Parameter, hint: type, now: datetime
) -> dict:
    """Build `add_argument` kwargs for a job parameter.

    `run_date` and `now` default to the current UTC date and time. Other dates are required unless
    their type is optional.
    """
    base_type, *optional_types = get_args(hint) or (hint,)
    if base_type is bool:
        return {"action": "store_true"}
    parse = {date: date.fromisoformat, datetime: _parse_utc_datetime}.get(
        base_type, base_type
    )
    defaults = {"run_date": now.date(), "now": now}
    if parameter.name in defaults:
        return {
            "type": parse,
            "default": defaults[parameter.name],
            "help": "default: the UTC clock",
        }
    if optional_types:
        return {"type": parse}
    if base_type is date or parameter.default is parameter.empty:
        return {"type": parse, "required": True}
    return {"type": parse, "default": parameter.default, "help": "default: %(default)s"}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmill", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    now = datetime.now(timezone.utc)
    for name, job in jobs.items():
        summary = job.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save-to", help="a new folder for the whole result, as Parquet"
        )
        hints = get_type_hints(job)
        _spark, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, **_build_argument_kwargs(parameter, hints[parameter.name], now)
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run a job, print the first rows of its result and return its exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, n_rows, output_dir = (options.pop(key) for key in ("job", "show", "save_to"))
    logging.basicConfig(
        format="[%(asctime)s] [%(levelname)s] [%(name)s:%(lineno)d] %(message)s",
        datefmt="%Y-%m-%d %H:%M:%S",
    )
    logging.addLevelName(logging.WARNING, "WARN")
    logging.getLogger("feedmill").setLevel(logging.INFO)
    result_df = jobs[name](build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = result_df.sparkSession.read.parquet(output_dir)
    result_df.show(n_rows, truncate=60)
    return (
        int(result_df.selectExpr(JOB_FAILURE_CONDITIONS[name]).first()[0])
        if name in JOB_FAILURE_CONDITIONS
        else 0
    )
