"""Nightly ETL: load and archive API pages and file drops, then run data quality checks.

A date range is processed as one set of Spark jobs, so backfilling a month takes a single pass over
that month's inputs. Loads are incremental and skip inputs that any job has already loaded, so
rerunning a day picks up only late-arriving inputs and those left by an interrupted run.
"""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feedmill import period
from feedmill.feeds import FEEDS
from feedmill.operators.calendar import DateRange
from feedmill.operators.frames import (
    skew_safe_join,
    create_literal_df,
    run_together,
    repartition_if_small,
    union_all,
)
from feedmill.plans.intake.pickup import DailyFileCollector
from feedmill.plans.loading.append import table_sizes
from feedmill.plans.loading.rows import LOADABLE, Cleaning, by_table
from feedmill.plans.loading.staging import (
    quarantine_refused,
    stage_fetches,
    stage_files,
)
from feedmill.plans.loading.trail import NightlyRun, StepTimer, read_audit_trail
from feedmill.plans.quality.checks import STANDARD_SUITE, compute_metrics
from feedmill.plans.quality.run import evaluate_checks, store_results
from feedmill.sinks import ledger
from feedmill.sinks.files import Archive, all_deliveries
from feedmill.sinks.outbox import Outbox
from feedmill.sinks.parquet import append_new, write_output
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.api_pages import FETCH
from feedmill.sources.feed_files import filter_feed_files, parse_files
from feedmill.sources.tables import SCHEMAS, has_table, read_table
from feedmill.workspace import Workspace

log = logging.getLogger(__name__)

_JOB = "nightly"
_DAILY_LOADS_SCHEMA = (
    "load_date date, target_table string, inputs_loaded bigint, inputs_rejected bigint,"
    " rows_loaded bigint, rows_after bigint, row_count_status string"
)


def _read_new_pages(workspace: Workspace, data_dir: str, days: DateRange) -> DataFrame:
    """Read all pages of not-yet-loaded fetches that started within `days`, adding `fetch_date`.

    The range of run IDs active on those days is looked up first to avoid reading other runs' pages.
    """
    if has_table(workspace.spark, data_dir, "api_pages"):
        pages = read_table(workspace.spark, data_dir, "api_pages")
    else:
        log.warning("%s has no API pages; loading file drops only", data_dir)
        pages = create_literal_df(workspace.spark, SCHEMAS["api_pages"])
    run_id_range = (
        pages.filter(days.holds("fetched_at"))
        .agg(F.min("run_id"), F.max("run_id"))
        .first()
    )
    pages = pages.filter(col("run_id").between(*run_id_range))
    fetches = pages.groupBy(*FETCH).agg(expr("date(min(fetched_at)) AS fetch_date"))
    pending = ledger.not_yet_loaded(
        workspace, fetches.filter(days.holds("fetch_date")), FETCH
    )
    return skew_safe_join(
        repartition_if_small(pages.filter(col("fetched_at") >= days.first)),
        pending,
        FETCH,
    )


def _quarantine_fetches(workspace: Workspace, fetches: DataFrame) -> None:
    rejected = fetches.filter(f"NOT {LOADABLE}").selectExpr(
        *FETCH,
        "_load_date",
        "target_table",
        "if(verdict = 'valid', 'load', 'fetch') AS stage",
        "if(verdict = 'valid', 'no_route', verdict) AS reason",
    )
    append_new(workspace, "quarantine/fetches", rejected, FETCH)


def load_inputs(
    data_dir: str,
    workspace: Workspace,
    warehouse: Warehouse,
    days: DateRange,
    timer: StepTimer,
) -> DataFrame:
    """Validate, clean, append and archive new inputs for `days`; return the rejected inputs."""
    spark = workspace.spark
    landed = all_deliveries(workspace, data_dir)
    files = repartition_if_small(
        filter_feed_files(landed.filter(days.holds("modified_at")))
    )
    files = ledger.not_yet_loaded(workspace, files)
    pages = _read_new_pages(workspace, data_dir, days)
    # Collection marks a day as complete, so defer the current day to a later run.
    collection_cutoff = min(
        days.last, datetime.now(timezone.utc).date() - timedelta(days=1)
    )
    stage_task = partial(stage_files, parse_files(files), Cleaning.STANDARD)
    archive = Archive(workspace)
    archive_tasks = [partial(archive.add, files), partial(archive.add_pages, pages)]
    staged_fetches, staged_files, *_ = run_together(
        spark,
        [
            timer.timed(partial(stage_fetches, pages), "Fetch"),
            timer.timed(stage_task, "Validate", "Transform"),
            timer.timed(
                partial(
                    DailyFileCollector(workspace).collect, landed, collection_cutoff
                ),
                "Collect",
            ),
            timer.timed(partial(run_together, spark, archive_tasks), "Archive"),
        ],
    )
    inputs, rows = staged_files.plus(staged_fetches)
    load_task = partial(
        warehouse.load, by_table(rows), ledger.next_batch(workspace, _JOB)
    )
    run_together(
        spark,
        [
            timer.timed(load_task, "Load"),
            partial(quarantine_refused, workspace, files, staged_files.inputs),
            partial(_quarantine_fetches, workspace, staged_fetches.inputs),
        ],
    )
    ledger.commit_load(workspace, _JOB, inputs.filter(LOADABLE))
    return inputs.filter(f"NOT {LOADABLE}")


def _summarise_daily_loads(
    loaded: DataFrame, rejected: DataFrame, check_results: DataFrame
) -> DataFrame:
    """Return load counts, including zeros, and the row count check per day and target table."""
    input_outcomes = union_all([loaded, rejected]).selectExpr(
        "_load_date AS load_date",
        "coalesce(target_table, 'unrouted') AS target_table",
        "if(verdict IS NULL, record_count, NULL) AS loaded",
        "verdict",
        "file_id",
    )
    row_count_checks = check_results.filter("check_type = 'row_count'").selectExpr(
        "check_date AS load_date", "target AS target_table", "metric", "status"
    )
    unrouted = row_count_checks.selectExpr("load_date", "'unrouted' AS target_table")
    return (
        union_all([input_outcomes, row_count_checks, unrouted])
        .groupBy("load_date", "target_table")
        .agg(
            expr("count(loaded) AS inputs_loaded"),
            expr("count(verdict) AS inputs_rejected"),
            expr("coalesce(sum(loaded), 0) AS rows_loaded"),
            expr("bigint(max(metric)) AS rows_after"),
            expr("max(status) AS row_count_status"),
            expr("count_if(verdict <> 'valid' AND file_id IS NULL) AS fetches_failed"),
            expr("count_if(verdict = 'valid') AS inputs_unplaced"),
        )
    )


def _build_nightly_runs(
    days: DateRange,
    loads: list[Row],
    checks: list[Row],
    row_counts: list[Row],
    timer: StepTimer,
) -> list[NightlyRun]:
    """Build one `NightlyRun` per day, with running table totals as if loaded sequentially."""
    totals = Counter(dict(row_counts))
    runs = []
    duration = timer.seconds()
    for day in reversed(list(days)):
        loads_by_table = {
            load.target_table: load for load in loads if load.load_date == day
        }
        rows_added = {
            feed.table: loads_by_table[feed.table].rows_loaded for feed in FEEDS
        }
        runs.append(
            NightlyRun(
                day=day,
                loads={
                    table: (rows, totals[table]) for table, rows in rows_added.items()
                },
                inputs_rejected=sum(
                    load.inputs_rejected for load in loads_by_table.values()
                ),
                fetches_failed=sum(
                    load.fetches_failed for load in loads_by_table.values()
                ),
                inputs_unplaced=loads_by_table["unrouted"].inputs_unplaced,
                checks=[check for check in checks if check.check_date == day],
                steps=timer.steps,
                duration_seconds=duration,
            )
        )
        totals.subtract(rows_added)
    return runs[::-1]


def run_nightly_loads(
    data_dir: str, workspace: Workspace, warehouse: Warehouse, days: DateRange
) -> DataFrame:
    """Load and check `days` and write the audit trail. Only daily totals reach the driver."""
    spark = workspace.spark
    timer = StepTimer(days)
    outbox = Outbox(workspace, _JOB)
    run_id = f"{_JOB}_{days.first:%Y%m%d}_{days.last:%Y%m%d}"
    with outbox.critical_on_failure(f"Run {run_id}"):
        rejected = load_inputs(data_dir, workspace, warehouse, days, timer)
        check_results = evaluate_checks(
            compute_metrics(warehouse.tables(), STANDARD_SUITE, days), STANDARD_SUITE
        )
        loaded = ledger.loaded_inputs(workspace, _JOB).filter(days.holds("_load_date"))
        loads, checks, row_counts, _ = run_together(
            spark,
            [
                _summarise_daily_loads(loaded, rejected, check_results).collect,
                check_results.collect,
                lambda: table_sizes(warehouse).collect(),
                partial(store_results, workspace, check_results, run_id),
            ],
        )

    runs = _build_nightly_runs(days, loads, checks, row_counts, timer)
    summaries = create_literal_df(
        spark,
        "load_date date, run_id string"
        + "".join(f", {name} bigint" for name in runs[0].summary()),
        [(run.day, run.run_id, *run.summary().values()) for run in runs],
    )
    run_together(
        spark,
        [
            partial(write_output, workspace, "nightly_runs", summaries),
            partial(
                outbox.alert_all, [alert for run in runs for alert in run.alerts()]
            ),
            *(partial(run.write, workspace) for run in runs),
        ],
    )
    return create_literal_df(spark, _DAILY_LOADS_SCHEMA, [load[:-2] for load in loads])


def nightly_etl(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    run_date: date = period.LAST_DAY,
    since: date | None = period.FIRST_DAY,
) -> DataFrame:
    """Run the nightly load for `run_date`, or backfill from `since` through `run_date`.

    File drops are collected, and each day's feed files and API fetches are validated, cleaned and
    appended to the warehouse; rejected inputs are quarantined in full. Raw inputs are archived and
    quality checks run on the loaded tables. Each day gets a log, a summary in `nightly_runs/`, a
    quality report and an alert, and a failed check pages on-call. Returns input and row counts per
    day and table.
    """
    days = DateRange(since or run_date, run_date)
    workspace = Workspace(spark, workspace_dir)
    with Outbox(workspace, _JOB).critical_on_failure("Opening the warehouse"):
        warehouse = Warehouse(workspace).start_from(data_dir)
    return run_nightly_loads(data_dir, workspace, warehouse, days)


def nightly_run_trail(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    run_date: date = period.LAST_DAY,
    since: date | None = period.FIRST_DAY,
) -> DataFrame:
    """Run the nightly load and summarise each day's run from its log and quality report."""
    workspace = Workspace(spark, workspace_dir)
    nightly_etl(spark, data_dir, workspace.root, run_date=run_date, since=since)
    return read_audit_trail(workspace, DateRange(since or run_date, run_date))
