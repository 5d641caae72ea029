"""Stateful alerting: health status changes and cooldown-based throttling.

A late row can change the alert decision for every row after it, so these jobs store a compact
history partitioned by day rather than the last value per key. Each batch re-evaluates only its own
keys, starting from each key's earliest new row. Only days whose results change are rewritten.
Queued alerts are never retracted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, min_by

from feedmill.functions.dates import SECONDS_PER_DAY
from feedmill.functions.severity import has_critical_pattern
from feedmill.operators.frames import skew_safe_join, materialize_as_table, union_all
from feedmill.operators.latest import max_row_per_key
from feedmill.operators.ordered import look_back
from feedmill.operators.throttle import throttle
from feedmill.sinks.outbox import Outbox
from feedmill.sinks.parquet import schema_to_ddl
from feedmill.sinks.versioned import VersionedTable
from feedmill.sources.health_runs import summarize_health_checks
from feedmill.sources.log_lines import filter_monitored_lines
from feedmill.sources.tables import stream_table
from feedmill.streaming.runner import catch_up
from feedmill.workspace import Workspace

COOLDOWN_SECONDS = 900
# Usage thresholds in percent. A volume triggers every severity whose threshold it exceeds.
DISK_THRESHOLDS = {"WARNING": 80, "CRITICAL": 95}

_LOG_FILE_KEYS = ["host", "log_file"]
_VOLUME_KEYS = ["host", "volume", "severity"]


def _get_earliest_date(batch_df: DataFrame, timestamp_col: str) -> date | None:
    return batch_df.selectExpr(f"date(min({timestamp_col}))").first()[0]


def _get_latest_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    return max_row_per_key(runs, keys, ["checked_at", "failed"])


def _with_changes(runs: DataFrame) -> DataFrame:
    """Set `alerted` on failing runs whose failed checks differ from the host's previous run."""
    with_previous = look_back(
        runs, ["host"], ["checked_at"], latest={"failed_before": "failed"}
    )
    return with_previous.selectExpr(
        "* EXCEPT (failed_before)",
        "size(failed) > 0 AND NOT (failed <=> failed_before) AS alerted",
    )


def _build_health_alerts(history: DataFrame) -> DataFrame:
    return history.filter("alerted").selectExpr(
        "host",
        "checked_at",
        "array_join(failed, ',') AS failed_checks",
        "size(failed) AS failed_count",
        "total_checks",
    )


def _build_health_messages(history: DataFrame) -> DataFrame:
    return _build_health_alerts(history).selectExpr(
        "concat_ws('/', host, unix_micros(checked_at)) AS alert_id",
        "host",
        "checked_at AS raised_at",
        "'WARNING' AS severity",
        "concat(failed_count, ' of ', total_checks, ' checks fail: ', failed_checks) AS message",
    )


def health_change_alerts(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Alert when a host's set of failing health checks changes, suppressing repeats.

    A passing run resets the host's state; a gap between runs does not.
    """
    workspace = Workspace(spark, workspace_dir)
    runs = summarize_health_checks(
        stream_table(spark, data_dir, "health_runs")
    ).selectExpr(
        "host",
        "checked_at",
        "date(checked_at) AS day",
        "failed",
        "size(observed) AS total_checks",
    )
    schema = f"{schema_to_ddl(runs)}, alerted boolean"
    history = VersionedTable(workspace, "monitoring/health", schema, "day")
    # Store each host's last run per day so that batches do not have to scan the full history.
    daily_last_runs = VersionedTable(
        workspace,
        "state/health_day_ends",
        schema_to_ddl(runs.drop("total_checks")),
        "trunc(day, 'month')",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_as_table(batch_df)
        if not (min_date := _get_earliest_date(batch_df, "checked_at")):
            return
        if history.next_version() == 0:
            changed = _with_changes(batch_df.distinct())
        else:
            hosts = materialize_as_table(
                batch_df.groupBy("host").agg(F.min("day").alias("since"))
            )
            prior_runs = _get_latest_runs(
                daily_last_runs.read().join(hosts, "host").filter("day < since"),
                ["host"],
            )
            existing = history.read(lambda day: day >= min_date).join(hosts, "host")
            existing = existing.filter("day >= since").drop("since")
            affected = union_all([batch_df, existing.drop("alerted")]).distinct()
            evaluated = _with_changes(union_all([affected, prior_runs])).filter(
                "day IS NOT NULL"
            )
            changed = evaluated.select(*existing.columns).exceptAll(existing)
        history.replace_rows(batch_id, changed, ["host", "checked_at"])
        daily_last_runs.merge(
            batch_id,
            batch_df.drop("total_checks"),
            lambda df: _get_latest_runs(df, ["host", "day"]),
        )
        Outbox(workspace, "health").post(
            _build_health_messages(history.written_by(batch_id))
        )

    catch_up(runs, workspace, "health_change_alerts", process_batch)
    return _build_health_alerts(history.read())


@dataclass(frozen=True)
class _AlertThrottle:
    """Throttles a stream of triggers to at most one alert per key per cooldown period.

    `per_moment` aggregates triggers to one row per key and timestamp, and `messages` builds the
    outbox messages for the alerts that are sent.
    """

    name: str
    keys: list[str]
    at: str
    per_moment: Callable[[DataFrame], DataFrame]
    messages: Callable[[DataFrame], DataFrame]

    def catch_up(
        self, triggers: DataFrame, workspace: Workspace, seconds: int
    ) -> DataFrame:
        """Process new triggers and return the full trigger history with `sent_at`."""
        event_time = col(self.at)
        schema = f"{schema_to_ddl(triggers)}, sent_at timestamp"
        history = VersionedTable(
            workspace, f"monitoring/{self.name}", schema, f"date({self.at})"
        )
        lookback = timedelta(days=seconds // SECONDS_PER_DAY + 1)

        def apply_cooldown(*dfs: DataFrame) -> DataFrame:
            return throttle(
                self.per_moment(union_all(dfs)), self.keys, self.at, seconds
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize_as_table(batch_df)
            if not (min_date := _get_earliest_date(batch_df, self.at)):
                return
            if history.next_version() == 0:
                changed = apply_cooldown(batch_df)
            else:
                start_times = batch_df.groupBy(*self.keys).agg(
                    F.min(event_time).alias("since")
                )
                existing = skew_safe_join(
                    history.read(lambda day: day >= min_date - lookback),
                    start_times,
                    self.keys,
                )
                # An earlier row matters only if it is a sent alert whose cooldown is still active.
                is_recent = event_time > col("since") - timedelta(seconds=seconds)
                in_cooldown = (event_time == col("sent_at")) & is_recent
                existing = existing.filter(
                    (event_time >= col("since")) | in_cooldown
                ).drop("since")
                changed = (
                    apply_cooldown(batch_df, existing)
                    .select(*existing.columns)
                    .exceptAll(existing)
                )
            history.replace_rows(batch_id, changed, [*self.keys, self.at])
            sent = history.written_by(batch_id).filter(event_time == col("sent_at"))
            Outbox(workspace, self.name).post(self.messages(sent))

        catch_up(triggers, workspace, self.name, process_batch)
        return history.read()


def _aggregate_log_triggers(triggers: DataFrame) -> DataFrame:
    """Aggregate triggers by file and timestamp; only the first in each group can be sent."""
    return triggers.groupBy(*_LOG_FILE_KEYS, "written_at").agg(
        F.min("line_id").alias("line_id"), F.sum("triggers").alias("triggers")
    )


def _build_sent_alerts(history: DataFrame) -> DataFrame:
    """Return one row per sent alert.

    A file has at most one alert per cooldown period, which bounds the window partition size.
    """
    alerts = history.groupBy(*_LOG_FILE_KEYS, "sent_at").agg(
        min_by("line_id", "written_at").alias("line_id"),
        expr("sum(triggers) - 1 AS suppressed"),
    )
    window_spec = Window.partitionBy(*_LOG_FILE_KEYS).orderBy("sent_at")
    suppressed_before = (
        lag("suppressed", default=0).over(window_spec).alias("suppressed_before")
    )
    return alerts.select("line_id", *_LOG_FILE_KEYS, "sent_at", suppressed_before)


def _build_critical_line_messages(sent: DataFrame) -> DataFrame:
    return sent.selectExpr(
        "line_id AS alert_id",
        "host",
        "sent_at AS raised_at",
        "'WARNING' AS severity",
        "concat('Line ', line_id, ' of ', log_file, ' holds a grave pattern') AS message",
    )


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Alert on incoming critical log lines, at most once per file per cooldown period.

    The cooldown starts at the last sent alert; suppressed lines do not extend it.
    """
    workspace = Workspace(spark, workspace_dir)
    lines = filter_monitored_lines(stream_table(spark, data_dir, "job_log")).filter(
        has_critical_pattern(col("line"))
    )
    triggers = lines.selectExpr(
        *_LOG_FILE_KEYS, "written_at", "line_id", "1L AS triggers"
    )
    alert_throttle = _AlertThrottle(
        "grave_lines",
        _LOG_FILE_KEYS,
        "written_at",
        _aggregate_log_triggers,
        _build_critical_line_messages,
    )
    return _build_sent_alerts(
        alert_throttle.catch_up(triggers, workspace, cooldown_seconds)
    )


def build_disk_triggers(samples: DataFrame) -> DataFrame:
    """Return one row per valid sample and severity threshold its `used_pct` (rounded up) exceeds."""
    used_expr = "cast(least(used_bytes, total_bytes) AS decimal(30,0))"
    thresholds = ", ".join(
        f"'{severity}', {pct}" for severity, pct in DISK_THRESHOLDS.items()
    )
    return (
        samples.filter("used_bytes >= 0 AND total_bytes >= 1")
        .selectExpr(
            "*",
            f"int(({used_expr} * 100 + total_bytes - 1) DIV total_bytes) AS used_pct",
        )
        .selectExpr("*", f"explode(map({thresholds})) AS (severity, limit_pct)")
        .filter("used_pct > limit_pct")
        .select(*_VOLUME_KEYS, "sampled_at", "used_pct")
    )


def _aggregate_disk_triggers(triggers: DataFrame) -> DataFrame:
    return triggers.groupBy(*_VOLUME_KEYS, "sampled_at").agg(
        F.max("used_pct").alias("used_pct")
    )


def _build_disk_messages(sent: DataFrame) -> DataFrame:
    return sent.selectExpr(
        "to_json(struct(host, volume, severity, unix_micros(sent_at) AS at)) AS alert_id",
        "host",
        "sent_at AS raised_at",
        "severity",
        "concat(volume, ' is ', used_pct, '% full') AS message",
    )


def disk_usage_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Send a WARNING alert when a volume's usage exceeds 80%, and a CRITICAL alert above 95%.

    Alerts are limited to one per volume and severity per cooldown period, even if usage drops below
    the threshold in between. Samples with a missing or invalid size are skipped.
    """
    workspace = Workspace(spark, workspace_dir)
    triggers = build_disk_triggers(stream_table(spark, data_dir, "disk_samples"))
    alert_throttle = _AlertThrottle(
        "disk_usage",
        _VOLUME_KEYS,
        "sampled_at",
        _aggregate_disk_triggers,
        _build_disk_messages,
    )
    history = alert_throttle.catch_up(triggers, workspace, cooldown_seconds)
    return history.filter("sampled_at = sent_at").select(
        *_VOLUME_KEYS, "sent_at", "used_pct"
    )
