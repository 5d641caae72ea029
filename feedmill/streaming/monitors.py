"""Job log and API error rate monitoring in 15-minute windows."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedmill import period
from feedmill.functions.dates import floor_to_interval
from feedmill.functions.numbers import percentage
from feedmill.functions.severity import classify_error_rate, find_critical_patterns
from feedmill.operators.frames import materialize, run_together
from feedmill.operators.latest import max_row_per_key
from feedmill.plans.operations.errors import take_first_samples
from feedmill.session import clone_session
from feedmill.sinks.outbox import Outbox
from feedmill.sinks.parquet import schema_to_ddl
from feedmill.sinks.versioned import VersionedTable
from feedmill.sources.log_lines import extract_requests, filter_monitored_lines
from feedmill.sources.tables import stream_table
from feedmill.streaming.runner import catch_up
from feedmill.workspace import Workspace

SCAN_INTERVAL_SECONDS = 900
MAX_ERRORS_PER_SCAN = 10

# The error rate state grows by only 96 small rows per day, regardless of traffic volume.
_WINDOW_STATE_PARTITIONS = 2

_SCAN_KEYS = ["host", "log_file", "scan_at"]


def _assign_lines_to_scans(job_log: DataFrame) -> DataFrame:
    """Return monitored lines with their scan time (window end) and matched critical patterns."""
    scan_at = floor_to_interval(
        expr(f"written_at + INTERVAL {SCAN_INTERVAL_SECONDS} SECONDS"),
        SCAN_INTERVAL_SECONDS,
    )
    return filter_monitored_lines(job_log).withColumns(
        {"scan_at": scan_at, "patterns": find_critical_patterns(col("line"))}
    )


def _to_line_counts(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *_SCAN_KEYS,
        "1L AS line_count",
        "bigint(contains(line, '[ERROR]')) AS error_count",
        "bigint(contains(line, '[WARN]')) AS warn_count",
        "patterns",
    )


def _aggregate_by_scan(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*_SCAN_KEYS).agg(
        expr("sum(line_count) AS line_count"),
        expr("sum(error_count) AS error_count"),
        expr("sum(warn_count) AS warn_count"),
        expr("sort_array(array_distinct(flatten(collect_set(patterns)))) AS patterns"),
    )


def _flag_alerted_scans(scans: DataFrame) -> DataFrame:
    return scans.selectExpr(
        "* EXCEPT (patterns)",
        "size(patterns) AS patterns_hit",
        f"size(patterns) > 0 OR error_count > {MAX_ERRORS_PER_SCAN} AS alerted",
    )


def _explode_pattern_matches(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *_SCAN_KEYS, "line_id", "line", "explode(patterns) AS pattern"
    )


def _select_first_samples(hits: DataFrame) -> DataFrame:
    return take_first_samples(hits, [*_SCAN_KEYS, "pattern"]).drop("sample_no")


def _build_scan_alerts(scans: DataFrame, samples: DataFrame) -> DataFrame:
    """Build one alert per flagged scan, including its sample lines sorted by pattern."""
    sorted_samples_expr = (
        "sort_array(collect_list(struct(pattern, line_id, line))).line AS samples"
    )
    sample_lines = samples.groupBy(*_SCAN_KEYS).agg(expr(sorted_samples_expr))
    alerted = (
        _flag_alerted_scans(scans)
        .filter("alerted")
        .join(sample_lines, _SCAN_KEYS, "left")
    )
    return alerted.selectExpr(
        "concat_ws('/', host, log_file, unix_seconds(scan_at)) AS alert_id",
        "host",
        "scan_at AS raised_at",
        "'WARNING' AS severity",
        """concat_ws('\\n', format_string('%s: %d errors, %d warnings, %d grave patterns',
                                          log_file, error_count, warn_count, patterns_hit), samples)
           AS message""",
    )


def log_monitor(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    now: datetime = period.PERIOD_END,
) -> DataFrame:
    """Scan new log lines in 15-minute windows and alert on critical patterns or over ten errors.

    Each scan alerts once, after its window has closed as of `now`, so the alert covers all on-time
    lines regardless of batch boundaries. Late lines are still counted in `monitoring/log_scans`,
    and trigger the alert if the scan only meets the alert condition once they are included.
    """
    workspace = Workspace(spark, workspace_dir)
    lines = _assign_lines_to_scans(stream_table(spark, data_dir, "job_log"))
    scans, samples = (
        VersionedTable(
            workspace,
            f"monitoring/{name}",
            schema_to_ddl(transform(lines)),
            "date(scan_at)",
        )
        for name, transform in (
            ("log_scans", _to_line_counts),
            ("log_samples", _explode_pattern_matches),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_counts = partial(
            scans.merge, batch_id, _to_line_counts(batch_df), _aggregate_by_scan
        )
        merge_samples = partial(
            samples.merge,
            batch_id,
            _explode_pattern_matches(batch_df),
            _select_first_samples,
        )
        run_together(batch_df.sparkSession, [merge_counts, merge_samples])

    catch_up(lines, workspace, "log_monitor", process_batch)

    # Only days that have changed or were still open at the previous run can produce new alerts.
    storage = workspace.storage
    state_path = workspace.path("state/log_scans_alerted")
    version, last_run_date = (
        storage.read_text(state_path).split()
        if storage.exists(state_path)
        else ("0", "")
    )
    changed_dates = scans.periods_since(int(version))

    def needs_alert_check(scan_date: date) -> bool:
        return scan_date in changed_dates or scan_date.isoformat() >= last_run_date

    closed_scans = scans.read(needs_alert_check).filter(col("scan_at") <= now)
    Outbox(workspace, "log_scans").post(
        _build_scan_alerts(closed_scans, samples.read(needs_alert_check))
    )
    storage.write_text(state_path, f"{scans.next_version()} {now.date()}")
    return _flag_alerted_scans(scans.read())


def aggregate_error_rate_windows(requests: DataFrame) -> DataFrame:
    """Aggregate requests, errors and bytes per 15-minute window, for batch or streaming input.

    No watermark is set, so a line always counts toward its event-time window, however late it is.
    """
    window_start = floor_to_interval("requested_at", SCAN_INTERVAL_SECONDS).alias(
        "window_start"
    )
    windows = requests.groupBy(window_start).agg(
        expr("count(*) AS request_count"),
        expr("count_if(status >= 400) AS error_count"),
        expr("sum(bytes) AS bandwidth_bytes"),
    )
    errors = col("error_count")
    total = col("request_count")
    return windows.withColumns(
        {
            "error_pct": percentage(errors, total),
            "severity": classify_error_rate(errors, total),
        }
    )


def stream_access_error_rate(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Maintain the API error rate and severity per 15-minute window in `monitoring/error_rate`."""
    workspace = Workspace(spark, workspace_dir)
    stream_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(_WINDOW_STATE_PARTITIONS)}
    )
    windows = aggregate_error_rate_windows(
        extract_requests(stream_table(stream_session, data_dir, "access_log"))
    )
    table = VersionedTable(
        workspace,
        "monitoring/error_rate",
        schema_to_ddl(windows),
        "trunc(window_start, 'month')",
    )
    window_start, *metric_cols = windows.columns

    def get_latest_per_window(df: DataFrame) -> DataFrame:
        # A window's request count only increases, so the row with the highest count is the latest.
        return max_row_per_key(df, [window_start], metric_cols)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state is committed only when the batch is computed, so materialize on replay too.
        table.merge(batch_id, materialize(batch_df), get_latest_per_window)

    catch_up(
        windows, workspace, "access_error_rate", upsert_batch, output_mode="update"
    )
    return table.read()
