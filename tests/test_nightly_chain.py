"""Tests for jobs sharing the nightly workspace: audit trail, replays, restores and legacy files."""

import json
from datetime import date, datetime

import pytest

from feedmill import streaming
from feedmill.feeds import FEEDS
from feedmill.plans import loading, operations
from feedmill.sinks.outbox import read_outbox
from tests.support import assert_rows, make_landed_file, local_path, write_tables
from tests.test_loading import make_order_file

MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)


def make_order_fetch(run_id, day, *order_ids, status=200):
    body = json.dumps({"data": [{"order_id": order_id} for order_id in order_ids]})
    page = dict(
        run_id=run_id, vendor="vendor-a", endpoint="orders", page_no=1, attempt=1
    )
    return dict(
        page, http_status=status, fetched_at=datetime(2025, 2, day, 2), body=body
    )


def run_nightly_job(workspace, data_dir, run_date=TUESDAY, job=loading.nightly_etl):
    return job(
        workspace.spark, data_dir, workspace.root, run_date=run_date, since=MONDAY
    ).collect()


def read_streaming_quality_results(workspace):
    tables_dir = workspace.path("tables")
    results_df = streaming.stream_quality_checks(
        workspace.spark, tables_dir, workspace.root
    )
    return results_df.selectExpr("day(load_date)", "row_count", "duplicate_keys")


@pytest.fixture
def two_days(tmp_path):
    return write_tables(
        tmp_path,
        landed_files=[
            make_order_file(1, "file 3"),
            make_order_file(2, "file 4", at="2025-02-04 09:00"),
        ],
        api_pages=[
            make_order_fetch(1, 3, "api 3", "api 3"),
            make_order_fetch(2, 3, "never", status=503),
            make_order_fetch(3, 4, "api 4"),
        ],
        vendor_a_orders=[dict(order_id="history", _load_date=date(2025, 2, 2))],
    )


def test_nightly_runs_write_audit_trail_readable_by_monitoring_jobs(
    spark, tmp_path, workspace
):
    valid_tables = {
        f.table: [dict.fromkeys(f.columns, "1") | dict(_load_date=MONDAY)]
        for f in FEEDS
    }
    files = [
        make_order_file(1, "A", "B"),
        make_landed_file(2, "stray.csv", "x"),
        make_landed_file(3, "stray.json", "["),
    ]
    files = [dict(file, modified_at=datetime(2025, 2, 4)) for file in files]
    pages = [make_order_fetch(1, 4, status=503)]
    data_dir = write_tables(
        tmp_path, landed_files=files, api_pages=pages, **valid_tables
    )
    for _ in range(2):
        runs = sorted(
            run_nightly_job(workspace, data_dir, job=loading.nightly_run_trail)
        )
    assert [run[:-1] for run in runs] == [
        (MONDAY, "ETL_20250203_020000", 0, 0, 6, 0, 0, 0, 0, None, "ok"),
        (TUESDAY, "ETL_20250204_020000", 2, 3, 5, 1, 1, 3, 8, "CRITICAL", "errors"),
    ]

    logs_dir = workspace.path("logs")
    columns = ["run_id", "outcome", "rows_loaded", "duration_seconds"]
    sla_df = operations.etl_run_sla(spark, logs_dir).select(*columns)
    assert_rows(sla_df, [[run[name] for name in columns] for run in runs])
    steps_df = operations.etl_step_durations(spark, logs_dir)
    assert_rows(steps_df.selectExpr("count(*)", "count(ended_at)"), [(12, 11)])
    assert operations.load_total_gaps(spark, logs_dir).isEmpty()
    assert operations.dq_report_streaks(spark, logs_dir).count() == 11
    report = local_path(workspace.path("reports/dq_report_20250204.txt")).read_text()
    assert report.endswith("total 24, passed 13, warned 3, failed 8\n")
    assert_rows(
        read_outbox(workspace).groupBy("severity").count(),
        [("INFO", 1), ("WARNING", 2), ("CRITICAL", 3)],
    )


@pytest.fixture
def legacy_dir(tmp_path):
    lines = [
        f"{'A1':10}{'Doe, "J"':20}{'N/A':15}{'2/1/2025':10}{'($1,200.5)':15}{'open':10}a, b",
        f"{'5550100199':10}",
    ]
    files = [
        make_landed_file(n, "customer_old.dat", "\r\n".join(lines), folder="ftp")
        for n in (1, 2)
    ]
    files.append(make_landed_file(3, "empty.dat", "", "2025-02-04", "ftp"))
    return write_tables(
        tmp_path, landed_files=files, vendor_a_orders=[dict(_load_date=MONDAY)]
    )
