"""Backfill a range of load date partitions from archived files and API fetches."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, when

from feedmill.feeds import FEEDS, Feed, filter_feeds
from feedmill.operators.calendar import DateRange, daily_row_counts
from feedmill.operators.frames import (
    materialize,
    run_together,
    repartition_if_small,
    union_all,
)
from feedmill.plans.loading.bulk import whole_files
from feedmill.plans.loading.rows import LOADABLE, Cleaning, by_table
from feedmill.plans.loading.staging import Staged, stage_fetches, stage_files
from feedmill.sinks import ledger
from feedmill.sinks.files import Archive, all_deliveries
from feedmill.sinks.outbox import Outbox
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.feed_files import (
    FILE_COLUMNS,
    filter_feed_files,
    repair_and_parse_files,
)
from feedmill.workspace import Workspace

_TABLE_DAY_KEY = ["table_name", "load_date"]


def _stage_inputs(
    files: DataFrame, workspace: Workspace, date_range: DateRange, tables: list[str]
) -> Staged:
    """Stage the given files, plus archived large files and API fetches, for the date range."""
    archive = Archive(workspace)
    is_selected = col("target_table").isin(tables)
    files = filter_feed_files(
        files.filter(date_range.holds("modified_at")).select(*FILE_COLUMNS)
    )
    files = repartition_if_small(
        files.union(archive.read_pieces(date_range).select(*files.columns)).filter(
            is_selected
        )
    )
    tasks = [
        partial(stage_files, repair_and_parse_files(files), Cleaning.VENDOR_FIXES_FIRST)
    ]
    if not (pages := archive.read_pages(date_range)).isEmpty():
        tasks.append(partial(stage_fetches, repartition_if_small(pages)))
    inputs, rows = reduce(Staged.plus, run_together(workspace.spark, tasks))
    return Staged(materialize(whole_files(inputs.filter(is_selected))), rows)


def _count_rows_by_origin(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.table(feed, with_origin=True).selectExpr(
            f"'{feed.table}' AS table_name",
            "_load_date AS load_date",
            "1 AS rows_after",
            "int(_file_id IS NOT NULL) AS file_rows",
            "int(_file_id IS NULL AND _record_no IS NOT NULL) AS api_rows",
        )
        for feed in FEEDS
    )


def backfill(
    files: DataFrame,
    workspace: Workspace,
    warehouse: Warehouse,
    date_range: DateRange,
    feeds: list[Feed],
) -> DataFrame:
    """Overwrite the feeds' partitions in `date_range`; return change counts per table and day."""
    tables = [feed.table for feed in feeds]
    in_scope = col("table_name").isin(tables) & date_range.holds("load_date")
    counts_before = materialize(
        daily_row_counts(warehouse.tables(), "rows_before").withColumn(
            "rows_deleted", when(in_scope, col("rows_before"))
        )
    )
    inputs, rows = _stage_inputs(files, workspace, date_range, tables)
    warehouse.replace_days(by_table(rows, feeds), date_range)
    replace_condition = col("target_table").isin(tables) & date_range.holds(
        "_load_date"
    )
    ledger.replace(workspace, replace_condition, inputs.filter(LOADABLE), "backfill")

    outcomes = inputs.selectExpr(
        "target_table AS table_name",
        "_load_date AS load_date",
        f"int({LOADABLE} AND file_id IS NOT NULL) AS files_ok",
        f"int(NOT {LOADABLE} AND file_id IS NOT NULL) AS files_failed",
        f"int({LOADABLE} AND file_id IS NULL) AS fetches_reloaded",
        f"if({LOADABLE}, record_count, 0) AS rows_reloaded",
    )
    metrics = union_all([counts_before, outcomes, _count_rows_by_origin(warehouse)])
    agg_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics.columns[2:]
    )
    return materialize(metrics.groupBy(*_TABLE_DAY_KEY).agg(*agg_exprs))


def _resolve_feeds(tables: str | None) -> list[Feed]:
    if not (feeds := filter_feeds(tables)):
        raise ValueError(f"No table matches {tables!r}")
    return feeds


def _backfill_and_notify(
    files: DataFrame,
    workspace: Workspace,
    warehouse: Warehouse,
    date_range: DateRange,
    feeds: list[Feed],
) -> DataFrame:
    outbox = Outbox(workspace, "backfills")
    title = f"Backfill of {date_range.first} to {date_range.last}"
    outbox.alert(
        "WARNING", f"{title} begun for {', '.join(feed.table for feed in feeds)}"
    )
    with outbox.critical_on_failure(title):
        metrics = backfill(files, workspace, warehouse, date_range, feeds)
    totals = metrics.agg(
        *map(F.sum, ["files_ok", "fetches_reloaded", "files_failed"])
    ).first()
    files_loaded, fetches_loaded, files_failed = (count or 0 for count in totals)
    summary = f"{title} loaded {files_loaded} files and {fetches_loaded} fetches; {files_failed} files failed"
    outbox.alert("WARNING" if files_failed else "INFO", summary)
    return metrics


def _select_nonzero_counts(metrics: DataFrame, *count_cols: str) -> DataFrame:
    return metrics.select(*_TABLE_DAY_KEY, *count_cols).filter(
        greatest(*count_cols) > 0
    )


def reprocess_date_range(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    start: date = date(2025, 2, 3),
    end: date = date(2025, 2, 16),
    tables: str | None = "orders,vendor_a,shipments",
    from_archive: bool = False,
) -> DataFrame:
    """Backfill the selected tables by overwriting a range of load dates from the raw files.

    `tables` is a comma-separated list of substrings to match against table names. Files are read
    from `data_dir`, or from the workspace archive if `from_archive` is set. Vendor fixes and
    standard cleaning are applied, and original load dates are preserved. Archived API fetches and
    large files in the range are always reloaded too. The backfill is idempotent.
    """
    date_range = DateRange(start, end)
    feeds = _resolve_feeds(tables)
    workspace = Workspace(spark, workspace_dir)
    warehouse = Warehouse(workspace).start_from(data_dir)
    files = (
        Archive(workspace).read(date_range)
        if from_archive
        else all_deliveries(workspace, data_dir)
    )
    metrics = _backfill_and_notify(files, workspace, warehouse, date_range, feeds)
    count_cols = (
        "rows_before rows_deleted files_ok files_failed rows_reloaded rows_after"
    )
    return _select_nonzero_counts(metrics, *count_cols.split())


def archive_replay(
    spark: SparkSession,
    workspace_dir: str,
    *,
    start: date,
    end: date,
    tables: str | None = None,
) -> DataFrame:
    """Rebuild a range of load dates from the workspace's archived files and API fetches.

    Does not call vendor APIs or read the landing area. The ledger is kept in sync with the tables,
    so repeating the replay or the nightly load leaves them unchanged. Returns deleted and reloaded
    counts per table and load date, plus the resulting row counts by source (file or API).
    """
    date_range = DateRange(start, end)
    feeds = _resolve_feeds(tables)
    workspace = Workspace(spark, workspace_dir)
    files = Archive(workspace).read(date_range)
    metrics = _backfill_and_notify(
        files, workspace, Warehouse(workspace), date_range, feeds
    )
    count_cols = (
        "rows_deleted files_reloaded fetches_reloaded file_rows api_rows files_failed"
    )
    return _select_nonzero_counts(
        metrics.withColumnRenamed("files_ok", "files_reloaded"), *count_cols.split()
    )
