"""Exactly-once ingestion of landing and log directories into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from feedmill.operators.frames import skew_safe_join
from feedmill.operators.ordered import look_back
from feedmill.plans.intake.encodings import land_deliveries
from feedmill.sinks.parquet import AppendTable, filter_new_rows, write_batch
from feedmill.sources.folders import to_deliveries, list_files, with_file_bytes
from feedmill.sources.log_tail import LogTail
from feedmill.sources.tables import SCHEMAS
from feedmill.workspace import Workspace

_TAILED_LINES_TABLE = "tailed_lines"

# Column expressions for each log table, in addition to `line_id`, `host` and `line`.
_LOG_COLUMNS = {
    "access_log": [],
    "job_log": [
        "substring_index(path, '/', -1) AS log_file",
        "0 AS rotation",
        "current_timestamp() AS written_at",
    ],
}


def poll_logs(workspace: Workspace, log_dir: str, pattern: str = "*.log") -> None:
    """Append new log lines to the `tailed_lines` table."""
    tail = LogTail(workspace, _TAILED_LINES_TABLE, log_dir, pattern)

    def write_lines(changed_files: DataFrame, poll_id: int) -> None:
        if not workspace.storage.exists(
            workspace.path(f"{_TAILED_LINES_TABLE}/poll={poll_id}")
        ):
            write_batch(
                workspace,
                _TAILED_LINES_TABLE,
                tail.lines(changed_files),
                poll_id,
                "poll",
            )

    tail.poll(write_lines)


def get_tail_progress(workspace: Workspace) -> DataFrame:
    """Return the read progress and rotation count for each file."""
    schema = "path string, end_offset bigint, line string, poll bigint"
    lines = workspace.spark.read.schema(schema).parquet(
        workspace.path(_TAILED_LINES_TABLE)
    )
    return lines.groupBy("path").agg(
        expr("count(line) AS lines_read"),
        expr("coalesce(sum(octet_length(line) + 1), 0) AS bytes_read"),
        expr("count_if(contains(line, '[ERROR]')) AS error_lines"),
        expr("int(count_if(line IS NULL)) AS resets"),
        expr("max(struct(poll, end_offset)).end_offset AS final_offset"),
    )


def tail_logs(
    spark: SparkSession, workspace_dir: str, *, log_dir: str, pattern: str = "*.log"
) -> DataFrame:
    """Read log files from their saved offsets, resetting the offset when a file is rotated."""
    workspace = Workspace(spark, workspace_dir)
    poll_logs(workspace, log_dir, pattern)
    return get_tail_progress(workspace)


def capture_logs(
    spark: SparkSession,
    workspace_dir: str,
    *,
    log_dir: str,
    table: str,
    pattern: str = "*.log",
) -> DataFrame:
    """Append new lines under `<log_dir>/<host>/` to `tables/job_log` or `tables/access_log`.

    `line_id` is the cumulative number of bytes ingested up to the end of the line, so it is unique
    and preserves write order without a sort. Ingestion time is used as a proxy for write time.
    """
    if table not in _LOG_COLUMNS:
        raise ValueError(
            f"Unknown log table {table!r}; choose from {list(_LOG_COLUMNS)}"
        )
    workspace = Workspace(spark, workspace_dir)
    storage = workspace.storage
    offsets_dir = workspace.path(f"state/captured_bytes/{table}")
    target_table = AppendTable(
        workspace, f"tables/{table}", SCHEMAS[table], ["line_id"]
    )
    tail = LogTail(workspace, table, log_dir, pattern)

    def append_lines(changed_files: DataFrame, poll_id: int) -> None:
        base_offset = (
            int(storage.read_text(f"{offsets_dir}/{poll_id - 1}")) if poll_id else 0
        )
        size_deltas = changed_files.selectExpr(
            "0 AS all", "path", "start", "size_bytes - start AS gain"
        )
        file_offsets = look_back(
            size_deltas, ["all"], ["path"], totals={"position": "gain"}
        )
        rows = skew_safe_join(
            tail.lines(changed_files), file_offsets, ["path"]
        ).selectExpr(
            f"{base_offset} + position + end_offset - start AS line_id",
            "substring_index(path, '/', 1) AS host",
            *_LOG_COLUMNS[table],
            "replace(line, '\\r', '') AS line",
        )
        target_table.append_new(rows.filter("line IS NOT NULL"))
        (new_bytes,) = size_deltas.agg(F.sum("gain")).first()
        storage.write_text(
            f"{offsets_dir}/{poll_id}", str(base_offset + (new_bytes or 0))
        )

    tail.poll(append_lines)
    return target_table.read().groupBy("host").agg(count("*").alias("line_count"))


def capture_deliveries(
    spark: SparkSession,
    workspace_dir: str,
    *,
    landing_dir: str,
    settle_seconds: int = 30,
) -> DataFrame:
    """Add the new files under `landing_dir` to `tables/landed_files`.

    A file that changed within the last `settle_seconds` may still be growing and is left for later.
    Each file's encoding is found from its bytes, and the originals are kept in the archive.
    """
    workspace = Workspace(spark, workspace_dir)
    is_stable = f"modified_at <= now() - INTERVAL {settle_seconds} SECONDS"
    stable_files = to_deliveries(list_files(spark, landing_dir).filter(is_stable))
    new_files = filter_new_rows(
        workspace, stable_files, "file_id", "tables/landed_files"
    )
    return land_deliveries(with_file_bytes(new_files, landing_dir), workspace).drop(
        "content"
    )
