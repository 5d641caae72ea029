"""Retention policies for stored files and warehouse tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring_index

from feedmill import period
from feedmill.feeds import FEEDS, Feed
from feedmill.functions.dates import age_in_days
from feedmill.operators.calendar import daily_row_counts
from feedmill.operators.frames import (
    skew_safe_join,
    create_literal_df,
    materialize,
    run_together,
    union_all,
)
from feedmill.plans.publishing.lake import list_tombstoned_folders
from feedmill.sinks import ledger
from feedmill.sinks.parquet import write_output
from feedmill.sinks.versioned import list_superseded_folders
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.retired import list_retired_partitions
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace

# File retention period in days, by storage area.
RETENTION_DAYS = {"output": 7, "error": 30, "archive": 60}
LOG_RETENTION_DAYS = 90
LOG_COMPRESSION_DAYS = 3


def with_cleanup_action(stored_files: DataFrame, now: datetime) -> DataFrame:
    """Add each file's `age_days` and its `action`: `delete`, `compress` or null."""
    area_clauses = " ".join(
        f"WHEN area = '{area}' AND age_days > {days} THEN 'delete'"
        for area, days in RETENTION_DAYS.items()
    )
    action_expr = rf"""CASE {area_clauses}
        WHEN area = 'staging' AND path RLIKE r'\A[^/]*\.(csv|json|tmp)\z' THEN 'delete'
        WHEN area = 'logs' AND age_days > {LOG_RETENTION_DAYS} AND path RLIKE r'\.log(\.gz)?\z'
          THEN 'delete'
        WHEN area = 'logs' AND age_days > {LOG_COMPRESSION_DAYS} AND endswith(path, '.log')
          THEN 'compress' END"""
    files_with_age = stored_files.withColumn(
        "age_days", age_in_days("modified_at", now)
    )
    return files_with_age.withColumn("action", expr(action_expr))


def cleanup_old_data(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    now: datetime = period.PERIOD_END,
) -> DataFrame:
    """Plan which processed, staged, failed, archived and log files to delete or compress.

    Writes the planned actions, the resulting file listing and per-area totals under `cleanup/`.
    No files are actually removed.
    """
    workspace = Workspace(spark, workspace_dir)
    stored_files = read_table(spark, data_dir, "stored_files")
    cleanup_plan = with_cleanup_action(stored_files, now)
    actions = cleanup_plan.filter("action IS NOT NULL").selectExpr(
        "host",
        "area",
        "path",
        "action",
        "age_days",
        "if(action = 'delete', size_bytes, 0) AS freed_bytes",
    )
    outputs = {
        "cleanup/actions": actions,
        "cleanup/remaining": cleanup_plan.filter("action IS DISTINCT FROM 'delete'")
        .withColumn("path", expr("if(action = 'compress', path || '.gz', path)"))
        .select(*stored_files.columns),
        "cleanup/totals": actions.groupBy("area").agg(
            expr("count_if(action = 'delete') AS files_removed"),
            expr("count_if(action = 'compress') AS files_compressed"),
            expr("sum(freed_bytes) AS freed_bytes"),
        ),
    }
    run_together(
        spark, [partial(write_output, workspace, *output) for output in outputs.items()]
    )
    return actions


def find_unreplicated_archives(stored_files: DataFrame, now: datetime) -> DataFrame:
    """Return archive files with no replica of the same name and size in their host's lake."""
    files = stored_files.withColumn("name", substring_index("path", "/", -1))
    replicas = files.filter("area = 'lake' AND startswith(path, 'archive/')")
    name_keys = ["host", "name"]
    size_keys = ["host", "name", "size_bytes"]
    replica_sizes = materialize(replicas.groupBy(*size_keys).count())
    replica_counts = replica_sizes.groupBy(*name_keys).agg(
        F.sum("count").alias("copies")
    )
    unreplicated = files.filter("area = 'archive'").join(
        replica_sizes, size_keys, "left_anti"
    )
    return (
        skew_safe_join(unreplicated, replica_counts, name_keys, "left")
        .withColumn("age_days", age_in_days("modified_at", now))
        .selectExpr(
            "host",
            "path",
            "if(copies IS NULL, 'no_copy', 'size_differs') AS problem",
            "coalesce(copies, 0) AS copy_count",
            "size_bytes",
            "age_days",
            f"age_days > {RETENTION_DAYS['archive']} AS due_for_deletion",
        )
    )


def archive_copy_gaps(
    spark: SparkSession, data_dir: str, *, now: datetime = period.PERIOD_END
) -> DataFrame:
    """Find archived files with no matching replica in the lake before retention deletes them."""
    return find_unreplicated_archives(read_table(spark, data_dir, "stored_files"), now)


def _retention_cutoff(run_date: date, keep_days: int) -> date:
    if keep_days < 0:
        raise ValueError(f"keep_days must not be negative, but is {keep_days}")
    return run_date - timedelta(days=keep_days)


def drop_expired_partitions(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Drop partitions older than `cutoff` and return dropped and retained counts per table."""
    expired = daily_row_counts(warehouse.tables(), "dropped").filter(
        col("load_date") < cutoff
    )
    expired = materialize(expired.drop("load_date"))
    warehouse.drop_days_before(cutoff)
    warehouse.purge()
    table_names = create_literal_df(
        expired.sparkSession, "table_name string", [[f.table] for f in FEEDS]
    )
    return materialize(
        union_all([table_names, expired, daily_row_counts(warehouse.tables(), "kept")])
        .groupBy("table_name")
        .agg(
            expr("int(count(dropped)) AS days_dropped"),
            expr("coalesce(sum(dropped), 0) AS rows_dropped"),
            expr("coalesce(sum(kept), 0) AS rows_kept"),
            expr("min(load_date) AS oldest_kept"),
        )
    )


def table_retention(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    run_date: date = period.PERIOD_END.date(),
    keep_days: int = RETENTION_DAYS["output"],
) -> DataFrame:
    """Drop warehouse partitions whose load date is more than `keep_days` before `run_date`.

    Whole partitions are dropped, so retained rows are never rewritten. Files copied in by this run
    are deleted; `released_folders` lists those from earlier runs. `data_dir` is not modified.
    """
    cutoff = _retention_cutoff(run_date, keep_days)
    return drop_expired_partitions(
        Warehouse(Workspace(spark, workspace_dir)).start_from(data_dir), cutoff
    )


def _storage_by_day(warehouse: Warehouse, feed: Feed) -> DataFrame:
    size_exprs = (
        f"coalesce(octet_length(`{name}`), 0)"
        for name in (*feed.columns, "_source_file")
    )
    group_keys = lit(feed.table).alias("table_name"), col("_load_date").alias(
        "load_date"
    )
    stored_rows = warehouse.stored_rows(feed).select("*", "_metadata.file_path")
    return stored_rows.groupBy(*group_keys).agg(
        expr("count(*) AS rows_stored"),
        expr(f"sum(0L + {' + '.join(size_exprs)}) AS text_bytes"),
        expr("count(DISTINCT file_path) AS files_left"),
    )


def vacuum(workspace: Workspace, warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Drop partitions older than `cutoff`, compact small files and return storage metrics."""

    @cache
    def is_batch_finished(batch: str) -> bool:
        return not ledger.is_unfinished(workspace, batch)

    spark = workspace.spark
    warehouse.drop_days_before(cutoff)
    run_together(
        spark,
        [
            partial(warehouse.merge_small_files, feed, is_batch_finished)
            for feed in FEEDS
        ],
    )
    schema = (
        "table_name string, load_date date, files_removed bigint, freed_bytes bigint"
    )
    purge_stats = create_literal_df(spark, schema, warehouse.purge())
    metric_cols = [
        "rows_stored",
        "text_bytes",
        "files_left",
        "files_removed",
        "freed_bytes",
    ]
    return materialize(
        union_all([purge_stats, *(_storage_by_day(warehouse, feed) for feed in FEEDS)])
        .groupBy("table_name", "load_date")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols))
    )


def warehouse_vacuum(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    run_date: date = period.PERIOD_END.date(),
    keep_days: int = RETENTION_DAYS["output"],
) -> DataFrame:
    """Expire old partitions and compact small files left by appends, without changing live rows.

    Returns remaining and reclaimed storage per table and load date. Files written by this run are
    deleted once unused; those from earlier runs are listed in `released_folders` for expiry.
    """
    cutoff = _retention_cutoff(run_date, keep_days)
    workspace = Workspace(spark, workspace_dir)
    report = vacuum(workspace, Warehouse(workspace).start_from(data_dir), cutoff)
    released_folders(spark, workspace.root)
    return report


def released_folders(spark: SparkSession, workspace_dir: str) -> DataFrame:
    """List folders no longer referenced by workspace tables, for lifecycle rules to expire."""
    workspace = Workspace(spark, workspace_dir)
    storage = workspace.storage
    released = [(folder, "superseded") for folder in list_superseded_folders(workspace)]
    for table_path in (workspace.path(f"tables/{feed.table}") for feed in FEEDS):
        dropped = (
            f"{table_path}/{name}"
            for name in sorted(list_retired_partitions(storage, table_path))
        )
        released += [
            (folder, "dropped") for folder in dropped if storage.exists(folder)
        ]
    tombstoned = list_tombstoned_folders(storage, workspace.path("lake"))
    released += [(folder, "withdrawn") for folder in tombstoned]
    listing = create_literal_df(spark, "folder string, reason string", released)
    return write_output(workspace, "released_folders", listing)
