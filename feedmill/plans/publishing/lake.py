"""Publish date-partitioned data to the lake for other teams, separate from the landing zone."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, regexp_extract

from feedmill import period
from feedmill.feeds import Feed, FeedTables
from feedmill.functions.text import sql_string
from feedmill.operators.calendar import DateRange, daily_row_counts, filter_by_load_date
from feedmill.operators.frames import create_literal_df, run_together, union_all
from feedmill.sinks.parquet import write_output
from feedmill.sources.tables import read_feed_tables, read_table
from feedmill.storage import Storage
from feedmill.workspace import Workspace

PROCESSED_PREFIX = "processed"
LOOKUP_PREFIX = "reference"
DIRECTIONS = ("upload", "download")
# Marks a published partition whose date no longer has rows. Republishing rows clears the marker.
TOMBSTONE_MARKER = "_WITHDRAWN"


def _day_folder(lake: str, feed: Feed, day: date) -> str:
    return f"{lake}/{PROCESSED_PREFIX}/{day.isoformat().replace('-', '/')}/{feed.table}"


def publish_days(rows: DataFrame, feed: Feed, days: Sequence[date], lake: str) -> None:
    """Write a table's rows for the given dates, overwriting only those partitions.

    The lake does not use Hive-style partition paths. A temporary external table maps a partition
    to each date's directory, so a single job can write all dates.
    """
    spark = rows.sparkSession
    temp_table = f"feedmill_publish_{uuid.uuid4().hex}"
    spark.sql(f"""CREATE TABLE {temp_table} ({feed.schema}, day date)
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (day)
            LOCATION {sql_string(f"{lake}/_publishing/{feed.table}")}""")
    try:
        partition_specs = " ".join(
            f"PARTITION (day = '{day}') LOCATION {sql_string(_day_folder(lake, feed, day))}"
            for day in days
        )
        spark.sql(f"ALTER TABLE {temp_table} ADD {partition_specs}")
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        columns = [
            f"`{name}`" for name in (*feed.columns, "_load_date", "_source_file")
        ]
        filtered_df = rows.filter(f"_load_date IN ({date_literals})").hint(
            "rebalance", "_load_date"
        )
        filtered_df.selectExpr(*columns, "_load_date AS day").write.insertInto(
            temp_table, overwrite=True
        )
    finally:
        spark.sql(f"DROP TABLE {temp_table}")


def read_published(
    spark: SparkSession, lake: str, feed: Feed, days: Sequence[date]
) -> DataFrame:
    """Read a table's published rows for the given dates, adding the file path as `_lake_file`.

    Only Parquet files are read, so `.tmp`, `.lock` and `.DS_Store` files are ignored. Missing and
    tombstoned partitions return no rows.
    """
    storage = Storage(spark, lake)
    partition_dirs = [
        partition_dir
        for partition_dir in (_day_folder(lake, feed, day) for day in days)
        if storage.exists(partition_dir)
        and not storage.exists(f"{partition_dir}/{TOMBSTONE_MARKER}")
    ]
    if not partition_dirs:
        return create_literal_df(spark, f"{feed.schema}, _lake_file string")
    df = spark.read.schema(feed.schema).parquet(
        *partition_dirs, pathGlobFilter="*.parquet"
    )
    return df.selectExpr("*", "_metadata.file_path AS _lake_file")


def list_tombstoned_folders(storage: Storage, lake: str) -> list[str]:
    marker_paths = storage.find(
        f"{lake}/{PROCESSED_PREFIX}", f"*/*/*/*/{TOMBSTONE_MARKER}"
    )
    return [path.removesuffix(f"/{TOMBSTONE_MARKER}") for path in marker_paths]


def _tombstone_empty_partitions(
    storage: Storage, lake: str, date_range: DateRange, days: dict[Feed, list[date]]
) -> None:
    """Tombstone previously published partitions in `date_range` that no longer have rows."""
    for feed, loaded_dates in days.items():
        for day in set(date_range).difference(loaded_dates):
            if storage.exists(partition_dir := _day_folder(lake, feed, day)):
                storage.write_text(f"{partition_dir}/{TOMBSTONE_MARKER}", "")


def publish(
    tables: FeedTables, workspace: Workspace, load_date: date | None = None
) -> DataFrame:
    """Publish one load date or the tables' full date range, and return per-partition statistics."""
    spark, lake, tables = (
        workspace.spark,
        workspace.path("lake"),
        filter_by_load_date(tables, load_date),
    )
    loads = daily_row_counts(tables).collect()
    dates_by_feed = {
        f: [load.load_date for load in loads if load.table_name == f.table]
        for f in tables
    }
    write_tasks = [
        partial(publish_days, tables[f], f, dates_by_feed[f], lake)
        for f in tables
        if dates_by_feed[f]
    ]
    run_together(spark, write_tasks)
    if load_dates := [load_date] if load_date else [load.load_date for load in loads]:
        _tombstone_empty_partitions(
            workspace.storage,
            lake,
            DateRange(min(load_dates), max(load_dates)),
            dates_by_feed,
        )
    published_df = union_all(
        read_published(spark, lake, feed, dates_by_feed[feed]).selectExpr(
            f"'{feed.table}' AS table_name",
            "_load_date",
            f"{feed.key} AS key",
            "_lake_file",
        )
        for feed in tables
    )
    prefix = regexp_extract(
        "_lake_file", rf"({PROCESSED_PREFIX}/[\d/]+/\w+)/[^/]+\z", 1
    )
    return published_df.groupBy(
        "table_name", col("_load_date").alias("load_date"), prefix.alias("prefix")
    ).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT nullif(key, '')) AS distinct_keys"),
        expr("count(DISTINCT _lake_file) AS file_count"),
    )


def lake_publish(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    load_date: date | None = None,
) -> DataFrame:
    """Publish the warehouse, or a single `load_date`, to `lake/processed/yyyy/MM/dd/<table>`.

    Republishing a date overwrites it. A partition whose date no longer has rows gets a `_WITHDRAWN`
    tombstone: `read_published` then treats it as empty, and `released_folders` lists it.
    """
    return publish(
        read_feed_tables(spark, data_dir), Workspace(spark, workspace_dir), load_date
    )


def _plan_uploads(stored_files_df: DataFrame, prefix: str, run_date: date) -> DataFrame:
    return stored_files_df.filter("area = 'output'").withColumns(
        {
            "direction": lit("upload"),
            "target_area": lit("lake"),
            "target_path": concat(lit(f"{prefix}/{run_date:%Y/%m/%d}/"), "path"),
            "excluded": col("path").rlike(r"(?:\.tmp|\.lock|(?:\A|/)\.DS_Store)\z"),
        }
    )


def _plan_downloads(stored_files_df: DataFrame, prefix: str) -> DataFrame:
    path = col("path")
    lake_files_df = stored_files_df.filter("area = 'lake'").filter(
        path.startswith(f"{prefix}/")
    )
    return lake_files_df.withColumns(
        {
            "direction": lit("download"),
            "target_area": lit("input"),
            "target_path": path,
            "excluded": path.endswith(".tmp"),
        }
    )


def plan_transfers(
    stored_files_df: DataFrame,
    run_date: date,
    direction: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Determine each source file's sync action by comparing it with its target on the same host."""
    if direction not in (None, *DIRECTIONS):
        raise ValueError(f"Unknown direction {direction!r}; choose from {DIRECTIONS}")
    if prefix and not direction:
        raise ValueError("A prefix needs a direction")
    source_dfs = {
        "upload": _plan_uploads(
            stored_files_df, (prefix or PROCESSED_PREFIX).strip("/"), run_date
        ),
        "download": _plan_downloads(
            stored_files_df, (prefix or LOOKUP_PREFIX).strip("/")
        ),
    }
    target_df = stored_files_df.filter("area IN ('lake', 'input')").selectExpr(
        "host",
        "area AS target_area",
        "path AS target_path",
        "size_bytes AS target_bytes",
        "modified_at AS target_modified_at",
    )
    action_sql = """CASE WHEN excluded THEN 'excluded'
                     WHEN target_bytes IS NULL THEN 'new'
                     WHEN size_bytes <> target_bytes OR modified_at > target_modified_at
                       THEN 'changed'
                     ELSE 'unchanged' END"""
    return (
        (source_dfs[direction] if direction else union_all(source_dfs.values()))
        .join(target_df, ["host", "target_area", "target_path"], "left")
        .withColumn("action", expr(action_sql))
        .selectExpr(
            "host",
            "direction",
            "path AS source_path",
            "target_path",
            "action",
            "if(action IN ('new', 'changed'), size_bytes, 0) AS transfer_bytes",
        )
    )


def lake_sync(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    run_date: date = period.LAST_DAY,
    direction: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Plan which processed files to upload to the lake and which lookup files to download.

    `direction` limits the plan to `upload` or `download`, and `prefix` then overrides the lake
    prefix. The transfer list and its totals per direction are written under `lake_sync/`.
    """
    stored_files_df = read_table(spark, data_dir, "stored_files")
    transfers_df = plan_transfers(stored_files_df, run_date, direction, prefix)
    workspace = Workspace(spark, workspace_dir)
    output_df = write_output(workspace, "lake_sync/transfers", transfers_df)
    totals_df = output_df.groupBy("direction").agg(
        expr("count_if(action IN ('new', 'changed')) AS files_to_transfer"),
        expr("sum(transfer_bytes) AS bytes_to_transfer"),
    )
    write_output(workspace, "lake_sync/totals", totals_df)
    return output_df
