"""Tables built from the job log: parsed lines, alerts and data quality findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    max_by,
    regexp_extract,
    struct,
    to_date,
    when,
)

from feedmill.functions.dates import seconds_between
from feedmill.functions.text import anchor_pattern
from feedmill.operators.frames import materialize, repartition_if_small
from feedmill.sinks.outbox import Outbox, route_alerts
from feedmill.sinks.parquet import append_new, filter_new_rows
from feedmill.sources.log_lines import parse_job_log, read_job_log_entries
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace

_ALERT_PATTERN = anchor_pattern(r"Sending alert \[([^\]]*)\]: (.*)")


def job_log_parse(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Parse run logs and quality reports into `typed/job_log`, partitioned by `written_on`."""
    workspace = Workspace(spark, workspace_dir)
    lines = repartition_if_small(read_table(spark, data_dir, "job_log"))
    parsed = parse_job_log(
        filter_new_rows(workspace, lines, "line_id", "typed/job_log")
    ).withColumns(
        {
            "lag_seconds": seconds_between("logged_at", "written_at"),
            "written_on": to_date("written_at"),
        }
    )
    table = append_new(
        workspace, "typed/job_log", parsed.drop("line"), ["line_id"], "written_on"
    )
    return table.read().selectExpr(
        "line_id",
        "kind",
        "logged_at",
        "lag_seconds",
        "level",
        "script",
        "script_line",
        "check_type",
        "target",
        "message",
    )


def logged_alerts(entries: DataFrame) -> DataFrame:
    """Extract alerts from log entries, defaulting an empty severity to `INFO`."""
    severity = regexp_extract("message", _ALERT_PATTERN, 1)
    return entries.filter(col("message").rlike(_ALERT_PATTERN)).select(
        "line_id",
        "host",
        col("logged_at").alias("raised_at"),
        when(severity != "", severity).otherwise("INFO").alias("severity"),
        regexp_extract("message", _ALERT_PATTERN, 2).alias("message"),
    )


def alert_routing(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Route logged alerts to chat, email and paging by severity, and write them to the outbox."""
    alerts = materialize(
        logged_alerts(read_job_log_entries(spark, data_dir, ["Sending alert ["]))
    )
    outbox = Outbox(Workspace(spark, workspace_dir), "logged_alerts")
    outbox.post(alerts.withColumn("alert_id", col("line_id")))
    return route_alerts(alerts).selectExpr(
        "line_id", "channel", "* EXCEPT (line_id, channel)"
    )


def find_failure_streaks(findings: DataFrame) -> DataFrame:
    """Find streaks of days on which a check's last finding was not `PASS`, with resolution dates.

    Findings are reduced to one per day first, so each check's window is bounded by the date range.
    """
    check_keys = ["host", "check_type", "target"]
    daily_status = findings.groupBy(*check_keys, to_date("logged_at").alias("day")).agg(
        max_by("level", struct("logged_at", "line_id")).alias("status")
    )
    latest_first = Window.partitionBy(*check_keys).orderBy(desc("day"))
    next_pass = expr("min(if(status = 'PASS', day, NULL))").over(latest_first)
    return (
        daily_status.withColumn("resolved_on", next_pass)
        .filter("status <> 'PASS'")
        .groupBy(*check_keys, "resolved_on")
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("count(*) AS report_count"),
            expr("count_if(status = 'FAIL') AS fail_count"),
        )
        .selectExpr("* EXCEPT (resolved_on)", "resolved_on")
    )


def dq_report_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality checks with consecutive warnings or failures in the stored reports."""
    lines = parse_job_log(repartition_if_small(read_table(spark, data_dir, "job_log")))
    return find_failure_streaks(lines.filter("kind = 'finding'"))
