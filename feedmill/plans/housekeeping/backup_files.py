"""Per-host backup inventory and retention, derived from a file listing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from feedmill import period
from feedmill.functions.dates import age_in_days
from feedmill.operators.frames import materialize_as_table
from feedmill.sinks.parquet import write_output
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace

MAX_LISTED_BACKUPS = 20

# Retention period in days, by backup type.
BACKUP_RETENTION_DAYS = {"incremental": 30, "full": 90}

_BACKUP_KEY = ["host", "backup_type", "backup_name"]


def list_backup_files(stored_files: DataFrame) -> DataFrame:
    """Return the files under `<type>/<name>/` in the backup area, with backup type and name."""
    is_backup_path = col("path").rlike(
        rf"\A(?:{'|'.join(BACKUP_RETENTION_DAYS)})/[^/]+/"
    )
    return stored_files.filter((col("area") == "backup") & is_backup_path).selectExpr(
        "*",
        "split_part(path, '/', 1) AS backup_type",
        "split_part(path, '/', 2) AS backup_name",
    )


def summarise_backups(stored_files: DataFrame) -> DataFrame:
    """Return each backup's finish time, file count, total size and whether it has a manifest."""
    manifest_path = "concat_ws('/', backup_type, backup_name, 'manifest.txt')"
    return (
        list_backup_files(stored_files)
        .groupBy(*_BACKUP_KEY)
        .agg(
            expr("max(modified_at) AS finished_at"),
            expr("count(*) AS file_count"),
            expr("sum(size_bytes) AS size_bytes"),
            expr(f"bool_or(path = {manifest_path}) AS has_manifest"),
        )
    )


def backup_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 latest backups per host and type, and flag the default one for restores."""
    recency_window = Window.partitionBy("host", "backup_type").orderBy(
        desc("finished_at"), desc("backup_name")
    )
    return (
        summarise_backups(read_table(spark, data_dir, "stored_files"))
        .withColumn("position", row_number().over(recency_window))
        .filter(f"position <= {MAX_LISTED_BACKUPS}")
        .selectExpr(
            *_BACKUP_KEY,
            "position",
            "finished_at",
            "file_count",
            "size_bytes",
            "has_manifest",
            "backup_type = 'full' AND position = 1 AS is_restore_default",
        )
    )


def find_expired_backups(stored_files: DataFrame, now: datetime) -> DataFrame:
    """Return the backups whose latest file is older than the retention period for their type."""
    expiry_predicate = " OR ".join(
        f"(backup_type = '{backup_type}' AND age_days > {days})"
        for backup_type, days in BACKUP_RETENTION_DAYS.items()
    )
    return (
        summarise_backups(stored_files)
        .withColumn("age_days", age_in_days("finished_at", now))
        .filter(expiry_predicate)
        .selectExpr(*_BACKUP_KEY, "age_days", "file_count", "size_bytes AS freed_bytes")
    )


def backup_retention(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    now: datetime = period.PERIOD_END,
) -> DataFrame:
    """Find backups past their retention period: 30 days for incremental, 90 days for full.

    Their files are listed in `expired_backup_files/`. No files are deleted.
    """
    stored_files = read_table(spark, data_dir, "stored_files")
    expired = materialize_as_table(find_expired_backups(stored_files, now))
    expired_files = list_backup_files(stored_files).join(
        expired, _BACKUP_KEY, "left_semi"
    )
    write_output(Workspace(spark, workspace_dir), "expired_backup_files", expired_files)
    return expired
