"""Daily collection of FTP files and object-store drops."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    regexp_extract,
    to_date,
    try_to_date,
    when,
)

from feedmill.functions.dates import YEAR_PATTERN
from feedmill.functions.text import anchor_pattern
from feedmill.operators.frames import filter_by_keys
from feedmill.sinks.files import all_deliveries
from feedmill.sinks.parquet import AppendTable
from feedmill.sources.feed_files import CONVERTED_FOLDER, FILE_COLUMNS
from feedmill.sources.tables import SCHEMAS
from feedmill.workspace import Workspace

_IS_FTP = f"folder IN ('ftp', '{CONVERTED_FOLDER}')"


def plan_pickups(landed_files: DataFrame, next_pickup: date = date.min) -> DataFrame:
    """Add each file drop's `channel`, eligibility (`wanted`) and pickup date (`due_date`).

    Pickups run at the end of each day, starting on `next_pickup`. Each collects all pending FTP
    `.csv` files, but only the object-store files already present in that day's folder.
    """
    folder_date = try_to_date(
        regexp_extract(
            "folder", anchor_pattern(rf"drops/({YEAR_PATTERN}/\d\d/\d\d)"), 1
        ),
        "yyyy/MM/dd",
    )
    file_drops = landed_files.filter(
        f"{_IS_FTP} OR startswith(folder, 'drops/')"
    ).withColumns(
        {
            "channel": expr(f"if({_IS_FTP}, 'ftp', 'object_store')"),
            "first_seen": greatest(
                to_date("modified_at"), expr(f"DATE '{next_pickup}'")
            ),
            "folder_day": when(~expr(_IS_FTP), folder_date),
        }
    )
    scan_date_expr = (
        "if(channel = 'ftp' AND endswith(file_name, '.csv'), first_seen, folder_day)"
    )
    return file_drops.withColumn("looked_for", expr(scan_date_expr)).selectExpr(
        *FILE_COLUMNS,
        "channel",
        "looked_for IS NOT NULL AS wanted",
        "if(first_seen <= looked_for, looked_for, NULL) AS due_date",
    )


class DailyFileCollector:
    """Collects daily file drops into the workspace's input area, with a checkpoint per series."""

    def __init__(self, workspace: Workspace, series: str = "pickups"):
        schema = f"{SCHEMAS['landed_files']}, pickup_date date"
        self._storage = workspace.storage
        self._markers = workspace.path(f"state/{series}")
        self.input_area = AppendTable(
            workspace, "input/landed_files", schema, ["file_id"], "pickup_date"
        )

    def _next(self) -> date:
        checkpoints = self._storage.find(self._markers, "*")
        if not checkpoints:
            return date.min
        return date.fromisoformat(checkpoints[-1].rsplit("/", 1)[1]) + timedelta(days=1)

    def collect(self, landed_files: DataFrame, until: date | None = None) -> DataFrame:
        """Collect files due by `until` (default: latest pending due date) and return the plan."""
        pickup_plan = plan_pickups(landed_files, self._next())
        pending = pickup_plan.join(
            self.input_area.read().select("file_id"), "file_id", "left_anti"
        )
        if end_date := until or pending.agg(F.max("due_date")).first()[0]:
            due = pending.filter(col("due_date") <= end_date)
            if self.input_area.exists():
                due = filter_by_keys(pickup_plan, due, "file_id", "modified_at")
            self.input_area.append_new(
                due.selectExpr(*FILE_COLUMNS, "due_date AS pickup_date")
            )
            self._storage.write_text(f"{self._markers}/{end_date}", "")
        return pickup_plan


def collect_file_drops(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Collect file drops into the input area by pickup date and report any missed files.

    Runs all pickups from the workspace's checkpoint through `run_date`, which defaults to the
    latest pending due date so that an idle run does not advance the checkpoint. With no checkpoint,
    all pending FTP files are collected, including converted ones. No file is collected twice.
    """
    workspace = Workspace(spark, workspace_dir)
    collector = DailyFileCollector(workspace)
    pickup_plan = collector.collect(all_deliveries(workspace, data_dir), run_date)
    collected = collector.input_area.read().select("file_id", "pickup_date")
    return pickup_plan.join(collected, "file_id", "left").selectExpr(
        "file_id",
        "file_name",
        "channel",
        """CASE WHEN pickup_date IS NOT NULL THEN 'collected'
                WHEN NOT wanted THEN 'ignored'
                WHEN due_date IS NULL THEN 'missed'
                ELSE 'waiting' END AS outcome""",
        "pickup_date",
    )
