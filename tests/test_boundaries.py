"""Boundary and tie-breaking tests for the analysis jobs, with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from feedmill.plans import cleansing, housekeeping, operations, quality, traffic
from tests.support import ARROW_TYPES, assert_rows, write_tables


def day(day_of_month):
    return date(2025, 2, day_of_month)


def at(seconds):
    return datetime(2025, 2, 3) + timedelta(seconds=seconds)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def job_log(*entries):
    file_metadata = dict(host="h", log_file="etl.log", rotation=0, written_at=at(0))
    return [
        dict(file_metadata, line_id=line_id, line=f"[{at(seconds)}] {text}")
        for line_id, (seconds, text) in enumerate(entries)
    ]


def make_log_entry(seconds, message, level="INFO"):
    return seconds, f"[{level}] [etl:1] {message}"


def access_log(*requests):
    template = '{} - - [{:%d/%b/%Y:%H:%M:%S} +0000] "GET {} HTTP/1.1" {} {} "-" "-"'
    return [
        dict(
            line_id=line_id, host="h", line=template.format(client, at(seconds), *rest)
        )
        for line_id, (client, seconds, *rest) in enumerate(requests)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        return job(
            spark, write_tables(tmp_path, **dict.fromkeys(ARROW_TYPES, []) | tables)
        )

    return run_job


def test_sla_thresholds_are_exclusive_and_run_window_is_inclusive(run):
    log = job_log(
        make_log_entry(-1, "ETL A FAILED", "ERROR"),
        make_log_entry(0, "Loaded 1 rows into t"),
        *(make_log_entry(0, f"Starting ETL Pipeline: {name}") for name in "ABCDE"),
        make_log_entry(9, "Starting ETL Pipeline: A"),
        make_log_entry(3600, "ETL A completed successfully"),
        make_log_entry(3600, "ETL A FAILED", "ERROR"),
        make_log_entry(3601, "Loaded 20 rows into t"),
        make_log_entry(3601, "ETL B completed with errors"),
        make_log_entry(7200, "ETL C completed successfully"),
        make_log_entry(7201, "ETL D FAILED"),
    )
    assert_rows(
        run(operations.etl_run_sla, job_log=log).drop("host", "started_at", "ended_at"),
        [
            ("A", "ok", 3600, "ok", 1, 1),
            ("B", "errors", 3601, "warning", 1, 21),
            ("C", "ok", 7200, "warning", 1, 21),
            ("D", "failed", 7201, "critical", 1, 21),
            ("E", "unfinished", None, None, None, None),
        ],
    )


def test_step_duration_spans_first_start_to_next_completion_in_same_run(run):
    log = job_log(
        make_log_entry(0, "[Step 1/6] Before any run..."),
        make_log_entry(0, "Starting ETL Pipeline: A"),
        make_log_entry(1, "[Step 1/6] Fetch complete"),
        *(make_log_entry(seconds, "[Step 1/6] Fetch...") for seconds in (1, 2)),
        *(make_log_entry(seconds, "[Step 1/6] Fetch complete") for seconds in (5, 6)),
        make_log_entry(7, "[Step 2/6] Collect..."),
        make_log_entry(8, "Starting ETL Pipeline: B"),
        make_log_entry(8, "[Step 2/6] Collect complete"),
    )
    assert_rows(
        run(operations.etl_step_durations, job_log=log),
        [("h", "A", 1, at(1), at(5), 4), ("h", "A", 2, at(7), None, None)],
    )


def test_load_total_gaps_flags_duplicate_lines_but_not_first_load(run):
    loads = [
        (9, 1, "t", 20),
        (0, 5, "t", 10),
        (1, 5, "t", 15),
        (1, 5, "t", 15),
        (2, 1, "T", 99),
    ]
    log = job_log(
        *(
            make_log_entry(s, f"Loaded {n} rows into {table} (total: {total})")
            for s, n, table, total in loads
        )
    )
    gaps_df = run(operations.load_total_gaps, job_log=log).select(
        "line_id", "previous_total", "gap"
    )
    assert_rows(gaps_df, [(3, 15, -5), (0, 15, 4)])


def test_dq_streaks_use_latest_daily_status_and_end_only_on_pass(run):
    statuses = [
        (0, "PASS"),
        (0, "WARN"),
        (2, "FAIL"),
        (3, "FAIL"),
        (3, "PASS"),
        (4, "WARN"),
    ]
    log = job_log(
        *((days * 86_400, f"[{status}] rows:t: x") for days, status in statuses)
    )
    streaks_df = run(operations.dq_report_streaks, job_log=log).drop(
        "host", "check_type", "target"
    )
    assert_rows(
        streaks_df, [(day(3), day(5), 2, 1, day(6)), (day(7), day(7), 1, 0, None)]
    )


def test_outage_ends_only_on_passing_health_check(run):
    probes = [(0, [False]), (0, [False]), (300, []), (900, [True, None])]
    probes += [(1200, [True]), (1500, [None])]
    health_runs = [
        dict(
            host="h",
            checked_at=at(seconds),
            checks=[dict(name="db", ok=ok) for ok in results],
        )
        for seconds, results in probes
    ]
    assert_rows(
        run(operations.health_outages, health_runs=health_runs).drop(
            "host", "check_name"
        ),
        [(at(0), at(900), 2, at(1200), 1200), (at(1500), at(1500), 1, None, None)],
    )


def test_peak_windows_span_midnight_and_break_ties_by_earliest_time(run):
    bytes_by_second = {-1: 1, 58: 20, 117: 300, 118: 4000}
    log = access_log(
        *(("c", second, "/", 200, size) for second, size in bytes_by_second.items())
    )
    assert_rows(
        run(traffic.peak_traffic, access_log=log),
        [
            *((day(2), window, at(-1), 1, 1) for window in (60, 300, 3600)),
            (day(3), 60, at(58), 2, 21),
            *((day(3), window, at(118), 4, 4321) for window in (300, 3600)),
        ],
    )


def test_tied_clients_share_rank_and_day_and_endpoint_ties_break_ascending(run):
    log = access_log(
        ("a", 86_400, "/b", 399, 1),
        ("a", 0, "/c/7", 400, "-"),
        *[("b", 0, "/c/8?x", 200, 5)] * 2,
        ("c", 0, "/", 500, 2),
    )
    assert_rows(
        run(traffic.client_monthly_usage, access_log=log),
        [
            ("2025-02", "a", 2, 1, 1, 2, day(3), 1, "/b", 1),
            ("2025-02", "b", 2, 0, 10, 1, day(3), 2, "/c/:id", 1),
            ("2025-02", "c", 1, 1, 2, 1, day(3), 1, "/", 3),
        ],
    )


def test_key_is_late_when_first_parseable_row_lags_two_or_more_days(run):
    loads = [
        ("ahead", 2),
        ("same day", 3),
        ("next day", 4),
        ("next day", 20),
        ("late", 5),
        ("", 9),
    ]
    orders = rows(
        "order_id order_date _load_date",
        *((order_id, "2/3/2025", day(load_day)) for order_id, load_day in loads),
        ("late", "soon", day(3)),
        ("late", "2025-02-04", day(5)),
    )
    expected = [("vendor_a_orders", day(3), 4, 1, 2, 1, day(5))]
    assert_rows(run(quality.late_arrivals, vendor_a_orders=orders), expected)


def test_same_day_parent_matches_and_duplicate_parents_do_not_fan_out(run):
    products = rows(
        "product_code _load_date", ("P", day(3)), ("P", day(9)), ("Q", day(4))
    )
    codes = "P", "P", "Q", "p", " ", "", None
    inventory = [dict(product_code=code, _load_date=day(3)) for code in codes]
    result_df = run(
        quality.orphan_references,
        product_catalog=products,
        vendor_a_inventory=inventory,
    )
    assert_rows(result_df, [("inventory_product", day(3), 2, 2, 1, 2)])


def test_price_check_uses_catalog_price_as_of_order_date(run):
    prices = [
        ("P", "9", day(3), "a"),
        ("P", "2.50", day(3), "b"),
        ("P", "ask", day(5), "a"),
    ]
    orders = rows(
        "order_id product_code order_date quantity unit_price total_amount _load_date",
        ("before", "P", "2025-02-02", "2", "2.50", "5.01", day(9)),
        ("on the day", "P", "2025-02-03", "1", "1", "7", day(8)),
        ("on the day", "P", "2025-02-03", "2", "$2.5", "5", day(9)),
        ("unpriced", "P", "2025-02-05", "two", "2.50", "5", day(9)),
    )
    catalog = rows("product_code unit_price _load_date _source_file", *prices)
    result_df = run(
        quality.order_price_check, vendor_a_orders=orders, product_catalog=catalog
    )
    assert_rows(
        result_df.select("order_id", "catalog_price", "price_matches", "total_matches"),
        [
            ("before", None, None, False),
            ("on the day", Decimal("2.50"), True, True),
            ("unpriced", None, None, None),
        ],
    )


def test_reconciliation_reports_first_applicable_finding(run):
    statuses = dict(A=" Cancelled", B="cancelled", C="SHIPPED", D="open", E="open")
    orders = [
        dict(order_id=k, status=s, order_date="2025-02-03") for k, s in statuses.items()
    ]
    shipments = rows(
        "shipment_id order_reference ship_date _load_date",
        ("1", "A", "2-Feb-2025", day(3)),
        ("2", "B", "soon", day(3)),
        ("3", "C", "3-Feb-2025", day(3)),
        ("3", "", "3-Feb-2025", day(4)),
        ("4", "D", "2-Feb-2025", day(3)),
        ("5", "E", "3-Feb-2025", day(3)),
        ("6", "F", "3-Feb-2025", day(3)),
    )
    tables = dict(vendor_a_orders=[dict(order, _load_date=day(3)) for order in orders])
    result_df = run(
        quality.order_shipment_reconciliation, vendor_c_shipments=shipments, **tables
    )
    assert_rows(
        result_df.select("order_id", "shipment_count", "finding"),
        [
            ("A", 1, "cancelled_but_shipped"),
            ("B", 1, "ok"),
            ("C", 0, "shipment_absent"),
            ("D", 1, "shipped_before_order"),
            ("E", 1, "ok"),
            ("F", 1, "unknown_order"),
        ],
    )


def test_change_history_ignores_formatting_changes_and_versions_reverted_values(run):
    updates = [
        (1, "A@x", "a"),
        (2, " a@X ", "a"),
        (3, "z@x", None),
        (3, "nil", "a"),
        (4, "", "a"),
    ]
    customers = [
        dict(
            customer_id="C",
            email=email,
            _load_date=day(load_day),
            _source_file=source_file,
        )
        for load_day, email, source_file in [*updates, (5, "a@x", "a")]
    ]
    history_df = run(cleansing.customer_change_history, customer_data=customers)
    assert_rows(
        history_df.select(
            "version_no", "email", "valid_from", "valid_to", "is_current"
        ),
        [
            (1, "a@x", day(1), day(3), False),
            (2, None, day(3), day(5), False),
            (3, "a@x", day(5), None, True),
        ],
    )


def test_archive_without_matching_copy_is_due_only_after_sixty_full_days(run):
    mtime = datetime(2025, 3, 8) - timedelta(days=61)
    files = rows(
        "host area path size_bytes modified_at",
        ("h", "archive", "x/sound", 1, mtime),
        ("h", "archive", "resized", 1, mtime),
        ("h", "archive", "alone", 1, mtime + timedelta(seconds=1)),
        *(("h", "lake", f"archive/{size}/sound", size, mtime) for size in (1, 2)),
        *(("h", "lake", f"archive/{size}/resized", size, mtime) for size in (2, 3)),
        ("h", "lake", "processed/alone", 1, mtime),
        ("other", "lake", "archive/alone", 1, mtime),
    )
    assert_rows(
        run(housekeeping.archive_copy_gaps, stored_files=files),
        [
            ("h", "resized", "size_differs", 2, 1, 61, True),
            ("h", "alone", "no_copy", 0, 1, 60, False),
        ],
    )
