"""Retry loading quarantined files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from feedmill.functions.strict_json import file_keys
from feedmill.operators.frames import materialize
from feedmill.plans.loading.rows import LOADABLE, Cleaning, as_rows, by_table
from feedmill.sinks import ledger
from feedmill.sinks.files import Archive, Quarantine
from feedmill.sinks.outbox import Outbox
from feedmill.sinks.parquet import unhandled_files
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.feed_files import (
    parse_files,
    repair_and_parse_files,
    read_feed_files,
    explode_records,
    route_files,
)
from feedmill.workspace import Workspace

_JOB = "retry"


def _with_failing_stage(repaired: DataFrame) -> DataFrame:
    """Increment `retries` and set the failure `stage` and `reason`, both null on success."""
    return repaired.selectExpr(
        "* EXCEPT (retries, stage, reason)",
        "retries + 1 AS retries",
        f"if({LOADABLE}, NULL, if(verdict = 'valid', 'load', 'transform')) AS stage",
        f"if({LOADABLE}, NULL, if(verdict = 'valid', 'no_route', verdict)) AS reason",
    )


def retry_quarantined(workspace: Workspace, max_retries: int = 1) -> DataFrame:
    """Repair and load quarantined files that have retries left; return one outcome per file."""
    quarantine = Quarantine(workspace)
    batch = ledger.next_batch(workspace, _JOB)
    retryable = quarantine.held().filter(f"retries < {max_retries}")
    retried = materialize(
        _with_failing_stage(repair_and_parse_files(route_files(retryable)))
    )
    file_count, failed_count = retried.agg(count("*"), count("stage")).first()
    if file_count:
        recovered = retried.filter(LOADABLE)
        rows = as_rows(explode_records(recovered), Cleaning.VENDOR_FIXES_FIRST)
        Warehouse(workspace).load(by_table(rows), batch)
        Archive(workspace).add(recovered)
        quarantine.record_failed_retries(retried.filter(f"NOT {LOADABLE}"))
        summary = f"Retry of quarantined files: {file_count - failed_count} loaded, {failed_count} still failing"
        Outbox(workspace, "retries").alert(
            "WARNING" if failed_count else "INFO", summary, batch
        )
        ledger.commit_load(workspace, _JOB, recovered)
    return retried.selectExpr(
        "file_id",
        "file_name",
        "target_table",
        "coalesce('failed_' || stage, 'loaded') AS outcome",
        f"bigint(if({LOADABLE}, record_count, 0)) AS rows_loaded",
        f"bigint(if({LOADABLE}, fillers_dropped, 0)) AS rows_dropped",
    )


def _find_malformed_files(files: DataFrame) -> DataFrame:
    return parse_files(files, file_keys).filter("verdict <> 'valid'")


def retry_failed_loads(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    max_retries: int = 1,
    dry_run: bool = False,
) -> DataFrame:
    """Apply the vendor fixes to malformed files and load those that now pass validation.

    Malformed files that no job has loaded or validated yet are quarantined first. Recovered files
    are archived and released; the rest stay quarantined with their failing stage and are retried up
    to `max_retries` times. A dry run lists the files that would be retried and writes nothing.
    """
    workspace = Workspace(spark, workspace_dir)
    quarantine = Quarantine(workspace)
    files = ledger.not_yet_loaded(workspace, read_feed_files(spark, data_dir))
    if dry_run:
        retryable = quarantine.held(as_if_holding=_find_malformed_files(files)).filter(
            f"retries < {max_retries}"
        )
        return retryable.drop("content")
    with unhandled_files(workspace, _JOB, files) as new_files:
        quarantine.hold(_find_malformed_files(new_files))
    return retry_quarantined(workspace, max_retries)
