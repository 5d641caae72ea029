"""Reconstruct nightly runs, their steps and their loads from log entries.

These jobs all process each host's entries in order. One host may write most of the log, so they
use `look_back` instead of a window partitioned by host to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
)

from feedmill.functions.dates import seconds_between
from feedmill.functions.text import anchor_pattern
from feedmill.operators.frames import skew_safe_join, materialize, union_all
from feedmill.operators.ordered import look_back
from feedmill.sources.log_lines import read_job_log_entries

RUNTIME_WARNING_SECONDS = 60 * 60
RUNTIME_CRITICAL_SECONDS = 120 * 60

# Maps each end-of-run log message to the run's outcome.
RUN_STATUS_BY_MESSAGE = {
    "completed successfully": "ok",
    "completed with errors": "errors",
    "FAILED": "failed",
}

_RUN_START_PATTERN = anchor_pattern("Starting ETL Pipeline: ([^ ]+)")
_RUN_END_PATTERN = f"ETL (?=([^ ]+ (?:{'|'.join(RUN_STATUS_BY_MESSAGE)})))"
_STEP_PATTERN = r"\A\[Step ([1-6])/6\] "
_LOADED_PATTERN = r"\ALoaded (\d{1,15}) rows into "
_LOADED_WITH_TOTAL_PATTERN = _LOADED_PATTERN + r"([^ ]+) \(total: (\d{1,15})\)\z"

_RUN_KEY = ["host", "run_id"]
_SORT_COLUMNS = ["logged_at", "line_id"]


def _extract_run_events(entries: DataFrame) -> DataFrame:
    """Extract run events, aggregated to one row per host, second and start or end message."""
    rows_loaded = regexp_extract("message", _LOADED_PATTERN, 1).try_cast(
        "decimal(28,0)"
    )
    parsed = entries.withColumns(
        {
            "started": regexp_extract("message", _RUN_START_PATTERN, 1),
            "ended": regexp_extract_all("message", lit(_RUN_END_PATTERN), 1),
            "loaded": rows_loaded,
        }
    )
    return (
        parsed.filter(
            "started <> '' OR size(ended) > 0 OR loaded > 0 OR level = 'ERROR'"
        )
        .groupBy("host", "logged_at", "started", "ended")
        .agg(
            expr("min(line_id) AS line_id"),
            expr("count_if(level = 'ERROR') AS errors"),
            expr("sum(loaded) AS loaded"),
        )
    )


def _run_intervals(events: DataFrame) -> DataFrame:
    """Return each run's start time and its first end event at or after that time, if any."""
    starts = (
        events.filter("started <> ''")
        .groupBy("host", col("started").alias("run_id"))
        .agg(F.min("logged_at").alias("started_at"))
    )
    when_clauses = " ".join(
        f"WHEN endswith(said, ' {k}') THEN '{v}'"
        for k, v in RUN_STATUS_BY_MESSAGE.items()
    )
    ends = events.selectExpr(
        "host", *_SORT_COLUMNS, "posexplode(ended) AS (at, said)"
    ).selectExpr(
        "host",
        "substring_index(said, ' ', 1) AS run_id",
        f"struct(logged_at AS ended_at, line_id, at, CASE {when_clauses} END AS outcome) AS ending",
    )
    valid_ends = skew_safe_join(ends, starts, _RUN_KEY).filter(
        "ending.ended_at >= started_at"
    )
    return (
        union_all([starts, valid_ends])
        .groupBy(*_RUN_KEY, "started_at")
        .agg(F.min("ending").alias("ending"))
        .selectExpr(*_RUN_KEY, "started_at", "ending.outcome", "ending.ended_at")
    )


def summarise_runs(entries: DataFrame) -> DataFrame:
    """Return one row per run with its outcome, runtime, error count and rows loaded.

    Runs may overlap, so entries are not joined to runs. Instead, a run's counts are the difference
    between its host's running totals just before its first second and just after its last.
    """
    events = materialize(_extract_run_events(entries))
    boundaries = _run_intervals(events).selectExpr(
        "*",
        "stack(2, -1, started_at, 1, coalesce(ended_at, started_at)) AS (side, logged_at)",
    )
    event_counts = events.selectExpr(
        "host", *_SORT_COLUMNS, "0 AS side", "errors", "loaded"
    )
    running_totals = look_back(
        union_all([boundaries, event_counts]),
        keys=["host"],
        order=["logged_at", "side", "line_id", "run_id"],
        totals={"errors_so_far": "errors", "loaded_so_far": "loaded"},
    )
    runs = (
        running_totals.filter("side <> 0")
        .groupBy(*_RUN_KEY, "started_at", "outcome", "ended_at")
        .agg(
            expr("sum(if(side > 0, errors_so_far, -errors_so_far)) AS errors"),
            expr("sum(if(side > 0, loaded_so_far, -loaded_so_far)) AS loaded"),
        )
    )
    return runs.withColumn(
        "seconds", seconds_between("started_at", "ended_at")
    ).selectExpr(
        *_RUN_KEY,
        "started_at",
        "coalesce(outcome, 'unfinished') AS outcome",
        "ended_at",
        "seconds AS duration_seconds",
        f"""CASE WHEN seconds > {RUNTIME_CRITICAL_SECONDS} THEN 'critical'
                 WHEN seconds > {RUNTIME_WARNING_SECONDS} THEN 'warning'
                 WHEN seconds >= 0 THEN 'ok' END AS sla""",
        "if(ended_at IS NULL, NULL, errors) AS error_entries",
        "if(ended_at IS NULL, NULL, bigint(loaded)) AS rows_loaded",
    )


def etl_run_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged nightly run's runtime against the 60- and 120-minute SLA thresholds."""
    return summarise_runs(
        read_job_log_entries(spark, data_dir, ["ETL ", "Loaded ", "[ERROR]"])
    )


def step_durations(entries: DataFrame) -> DataFrame:
    """Compute the duration of each run's steps, from first start to the next completion."""
    message = col("message")
    events = entries.filter(
        message.rlike(f"{_RUN_START_PATTERN}|{_STEP_PATTERN}")
    ).select(
        "host",
        *_SORT_COLUMNS,
        nullif(regexp_extract(message, _RUN_START_PATTERN, 1), lit("")).alias(
            "started"
        ),
        regexp_extract(message, _STEP_PATTERN, 1).try_cast("int").alias("step_no"),
        message.endswith("...").alias("opens"),
        message.endswith(" complete").alias("closes"),
    )
    step_keys = [*_RUN_KEY, "step_no"]
    step_events = materialize(
        look_back(events, ["host"], _SORT_COLUMNS, latest={"run_id": "started"})
        .filter("run_id IS NOT NULL AND step_no IS NOT NULL")
        .selectExpr(
            *step_keys, "opens", "closes", "struct(logged_at, line_id) AS position"
        )
    )
    starts = (
        step_events.filter("opens")
        .groupBy(*step_keys)
        .agg(F.min("position").alias("opened"))
    )
    return (
        skew_safe_join(step_events, starts, step_keys)
        .groupBy(*step_keys)
        .agg(
            expr("min(opened.logged_at) AS started_at"),
            expr(
                "min(if(closes AND position > opened, position.logged_at, NULL)) AS ended_at"
            ),
        )
        .withColumn("duration_seconds", seconds_between("started_at", "ended_at"))
    )


def etl_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time the six steps of every nightly run, to see where runs slow down or stop."""
    return step_durations(
        read_job_log_entries(spark, data_dir, ["Starting ETL Pipeline: ", "[Step "])
    )


def find_row_count_mismatches(entries: DataFrame) -> DataFrame:
    """Find logged loads where the change in the table's row count differs from the rows loaded."""
    loads = entries.filter(col("message").rlike(_LOADED_WITH_TOTAL_PATTERN)).select(
        "line_id",
        "host",
        regexp_extract("message", _LOADED_WITH_TOTAL_PATTERN, 2).alias("table_name"),
        "logged_at",
        regexp_extract("message", _LOADED_WITH_TOTAL_PATTERN, 1)
        .cast("bigint")
        .alias("rows_loaded"),
        regexp_extract("message", _LOADED_WITH_TOTAL_PATTERN, 3)
        .cast("bigint")
        .alias("reported_total"),
    )
    lag_columns = {"previous_total": "reported_total"}
    return (
        look_back(loads, ["host", "table_name"], _SORT_COLUMNS, latest=lag_columns)
        .selectExpr(
            *loads.columns,
            *lag_columns,
            "reported_total - rows_loaded - previous_total AS gap",
        )
        .filter("gap <> 0")
    )


def load_total_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit logged loads for row count mismatches that indicate duplicate loads or deletions."""
    return find_row_count_mismatches(read_job_log_entries(spark, data_dir, ["Loaded "]))
