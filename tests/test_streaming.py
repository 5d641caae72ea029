import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from feedmill import streaming
from feedmill.sinks.outbox import read_outbox
from feedmill.sinks.versioned import VersionedTable
from feedmill.streaming import alerts as alert_jobs
from feedmill.streaming import duckdb_sql
from tests.support import assert_matches_sql, assert_rows, read_table_rows, write_tables


@pytest.fixture
def stop_after_next_batch(monkeypatch):
    """Return a callable that makes the next micro-batch fail between write and checkpoint."""

    def patched_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

        monkeypatch.undo()
        return writer.foreachBatch(process_then_fail)

    return lambda: monkeypatch.setattr(
        DataStreamWriter, "foreachBatch", patched_foreach_batch
    )


@pytest.fixture
def in_three_deliveries(spark, awkward_dir, tmp_path, workspace, stop_after_next_batch):
    """Run a job on three batches, with a restart during the second and late data in the third."""

    def run(job, table, time_column):
        rows = sorted(
            read_table_rows(awkward_dir, table), key=lambda row: row[time_column]
        )
        rng = random.Random(5)
        late_rows = [rows.pop(rng.randrange(len(rows))) for _ in range(len(rows) // 4)]
        split_idx = len(rows) * 2 // 3
        for batch_idx, batch_rows in enumerate(
            [rows[:split_idx], rows[split_idx:], late_rows]
        ):
            job_args = (
                spark,
                write_tables(tmp_path, **{table: batch_rows}),
                workspace.root,
            )
            if batch_idx == 1:
                stop_after_next_batch()
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    job(*job_args)
            result = job(*job_args)
        return result

    return run


def read_queued_alerts(workspace):
    return read_outbox(workspace).filter("channel = 'slack' AND severity = 'WARNING'")


def test_error_rate_across_restarts(in_three_deliveries, awkward_dir):
    result = in_three_deliveries(
        streaming.stream_access_error_rate, "access_log", "line_id"
    )
    assert_matches_sql(result, duckdb_sql.STREAM_ACCESS_ERROR_RATE, awkward_dir)


def test_quality_checks_across_restarts(in_three_deliveries, awkward_dir):
    result = in_three_deliveries(
        streaming.stream_quality_checks, "vendor_a_orders", "_load_date"
    )
    assert_matches_sql(result, duckdb_sql.STREAM_QUALITY_CHECKS, awkward_dir)


def test_transaction_upsert_across_restarts(
    spark, in_three_deliveries, awkward_dir, workspace
):
    table = "vendor_b_transactions"
    result = in_three_deliveries(
        streaming.stream_transaction_upsert, table, "_load_date"
    )
    assert_matches_sql(result, duckdb_sql.STREAM_TRANSACTION_UPSERT, awkward_dir)
    quarantined_df = spark.read.parquet(
        workspace.path("quarantine/keyless_transactions")
    )
    assert quarantined_df.count() == sum(
        not row["transaction_id"] for row in read_table_rows(awkward_dir, table)
    )


def test_log_monitor_across_restarts(in_three_deliveries, awkward_dir, workspace):
    result = in_three_deliveries(streaming.log_monitor, "job_log", "written_at")
    assert_matches_sql(result, duckdb_sql.LOG_MONITOR, awkward_dir)
    alerted_df = result.filter("alerted").select("host", "scan_at")
    assert_rows(
        read_queued_alerts(workspace).select("host", "raised_at"), alerted_df.collect()
    )


@pytest.mark.parametrize(
    ("job", "statement", "table", "arrival", "moment"),
    [
        (
            streaming.health_change_alerts,
            "HEALTH_CHANGE_ALERTS",
            "health_runs",
            "checked_at",
            "checked_at",
        ),
        (
            streaming.stream_alert_cooldown,
            "STREAM_ALERT_COOLDOWN",
            "job_log",
            "written_at",
            "sent_at",
        ),
        (
            streaming.disk_usage_alerts,
            "DISK_USAGE_ALERTS",
            "disk_samples",
            "sampled_at",
            "sent_at",
        ),
    ],
)
def test_stateful_alerts_across_restarts(
    in_three_deliveries, awkward_dir, workspace, job, statement, table, arrival, moment
):
    result = in_three_deliveries(job, table, arrival)
    assert_matches_sql(result, getattr(duckdb_sql, statement), awkward_dir)
    alerts = read_outbox(workspace).filter("channel = 'email'").collect()
    assert len({alert.alert_id for alert in alerts}) == len(alerts)
    assert {(a.host, a.raised_at) for a in alerts} >= {
        (r.host, r[moment]) for r in result.collect()
    }


def make_log_line(line_id, written_at, line):
    return dict(
        line_id=line_id,
        host="a",
        log_file="a.log",
        rotation=0,
        written_at=written_at,
        line=line,
    )


def test_cooldown_persists_across_midnight_and_restarts(spark, tmp_path, workspace):
    start = datetime(2025, 2, 3, 23, 59)
    for seconds in ([0], [100, 900, 1000], [1799, 1800]):
        lines = [
            make_log_line(n, start + timedelta(seconds=n), "Killed") for n in seconds
        ]
        alerts_df = streaming.stream_alert_cooldown(
            spark, write_tables(tmp_path, job_log=lines), workspace.root
        )
    assert_rows(
        alerts_df.select("line_id", "suppressed_before"), [(0, 0), (900, 1), (1800, 2)]
    )
    assert read_queued_alerts(workspace).count() == 3


def test_failed_check_state_persists_across_months_and_restarts(
    spark, tmp_path, workspace
):
    for batch in ({1: "A"}, {3: "A", 4: "B"}, {5: "", 6: "B"}):
        runs = [
            dict(
                host="a",
                checked_at=datetime(2025, month, 1),
                checks=[dict(name=n) for n in failed_checks],
            )
            for month, failed_checks in batch.items()
        ]
        streaming.health_change_alerts(
            spark, write_tables(tmp_path, health_runs=runs), workspace.root
        )
    assert_rows(
        read_queued_alerts(workspace).selectExpr("month(raised_at)"), [(1,), (4,), (6,)]
    )


def test_scan_alert_includes_at_most_five_lines_per_pattern(spark, tmp_path, workspace):
    lines = [
        make_log_line(n, datetime(2025, 2, 3), f"[ERROR] fatal {n}") for n in range(7)
    ]
    streaming.log_monitor(spark, write_tables(tmp_path, job_log=lines), workspace.root)
    (alert,) = read_queued_alerts(workspace).collect()
    header = "a.log: 7 errors, 0 warnings, 1 grave patterns"
    assert alert.message.split("\n") == [header, *(line["line"] for line in lines[:5])]
    assert alert.raised_at == datetime(2025, 2, 3, 0, 15)


def test_scan_spanning_batches_alerts_once_after_window_closes(
    spark, tmp_path, workspace
):
    start = datetime(2025, 2, 3, 23, 45)
    for minute, messages, expected_count in (
        (1, ["fatal"], 0),
        (14, ["disk full"], 0),
        (15, [], 1),
    ):
        now = start + timedelta(minutes=minute)
        lines = [
            make_log_line(minute, now, f"[ERROR] {message}") for message in messages
        ]
        data_dir = write_tables(tmp_path, job_log=lines) if lines else str(tmp_path)
        streaming.log_monitor(spark, data_dir, workspace.root, now=now)
        assert read_queued_alerts(workspace).count() == expected_count
    header = "a.log: 2 errors, 0 warnings, 2 grave patterns"
    assert (
        read_queued_alerts(workspace).first().message
        == f"{header}\n[ERROR] disk full\n[ERROR] fatal"
    )


def test_late_health_run_reprocesses_only_affected_host(
    spark, tmp_path, workspace, monkeypatch
):
    def make_health_run(host, day, hour, *failed_checks):
        checks = [dict(name=name) for name in failed_checks]
        return dict(host=host, checked_at=datetime(2025, 2, day, hour), checks=checks)

    def spy_with_changes(runs_df, original_fn=alert_jobs._with_changes):
        processed_hosts.update(row.host for row in runs_df.collect())
        return original_fn(runs_df)

    on_time_runs = [
        make_health_run(host, day, 12, "disk") for host in "ab" for day in (1, 2, 3, 4)
    ]
    monkeypatch.setattr(alert_jobs, "_with_changes", spy_with_changes)
    for runs in on_time_runs, [make_health_run("a", 1, 13)]:
        processed_hosts, data_dir = set(), write_tables(tmp_path, health_runs=runs)
        alerts_df = streaming.health_change_alerts(spark, data_dir, workspace.root)
    assert_rows(
        alerts_df.selectExpr("host", "day(checked_at)"), [("a", 1), ("a", 2), ("b", 1)]
    )
    assert processed_hosts == {"a"}
    rewritten = VersionedTable(
        workspace, "monitoring/health", "day date", "day"
    ).periods_since(1)
    assert rewritten == {date(2025, 2, 1), date(2025, 2, 2)}


def test_disk_thresholds_are_exact_and_cooldown_is_per_severity(spark, tmp_path):
    start, total = datetime(2025, 2, 3), 10**18
    usage_by_second = {
        0: 80 * 10**16,
        1: 80 * 10**16 + 1,
        2: 95 * 10**16 + 1,
        3: 0,
        900: 90 * 10**16,
    }
    usage_by_second |= {901: 9 * total, 902: total, 5000: -1, 6000: None}
    samples = [
        dict(host="a", volume="/", sampled_at=start + timedelta(seconds=second))
        | dict(used_bytes=used_bytes, total_bytes=total)
        for second, used_bytes in usage_by_second.items()
    ]
    alerts_df = streaming.disk_usage_alerts(
        spark, write_tables(tmp_path, disk_samples=samples * 2)
    )
    assert_rows(
        alerts_df.selectExpr("severity", "unix_seconds(sent_at) % 86400", "used_pct"),
        [
            ("WARNING", 1, 81),
            ("CRITICAL", 2, 96),
            ("WARNING", 901, 100),
            ("CRITICAL", 902, 100),
        ],
    )
