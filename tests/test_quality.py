from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from feedmill.feeds import FEEDS, ORDERS
from feedmill.plans import quality
from feedmill.plans.quality import checks
from feedmill.plans.quality.checks import NullRateThreshold, CheckSuite
from feedmill.plans.quality.duckdb_sql import EXACT_KEY_GROWTH
from feedmill.plans.quality.profile import estimate_key_growth
from feedmill.sinks.outbox import read_outbox
from feedmill.sources.tables import read_feed_tables
from tests.support import assert_rows, local_path, run_sql, write_tables


def measure_orders(spark, output_dir, orders, suite):
    data_dir = write_tables(output_dir, vendor_a_orders=orders)
    return checks.compute_metrics(read_feed_tables(spark, data_dir, [ORDERS]), suite)


def test_row_count_status_at_threshold_boundaries(spark, tmp_path):
    cases = {
        (100, 120): (20, "PASS"),
        (100, 121): (21, "WARN"),
        (498, 100): (79, "WARN"),
        (498, 0): (100, "FAIL"),
        (0, 0): (None, "WARN"),
        (0, 7): (None, "PASS"),
    }
    orders, expected = [], []
    for i, ((baseline, row_count), expected_result) in enumerate(cases.items()):
        day = date(2025, 1, 8) + timedelta(days=20 * i)
        orders += [dict(_load_date=day - timedelta(days=7))] * baseline + [
            dict(_load_date=day)
        ] * row_count
        expected.append((ORDERS.table, day, row_count, baseline, *expected_result))
    suite = CheckSuite(steady_volume=(ORDERS,))
    results_df = checks.judge_row_counts(
        measure_orders(spark, tmp_path, orders, suite), suite
    )
    assert set(expected) <= {tuple(row) for row in results_df.collect()}


def test_null_rate_check_truncates_to_whole_percent(spark, tmp_path):
    orders = [
        dict(order_id=key, _load_date=date(2025, 2, day))
        for day, non_empty_count in ((1, 100), (3, 99))
        for key in ["", *["N/A"] * non_empty_count]
    ]
    suite = CheckSuite(null_limits=(NullRateThreshold(ORDERS, "order_id", 0),))
    results_df = checks.judge_null_rates(
        measure_orders(spark, tmp_path, orders, suite), suite
    )
    assert_rows(
        results_df.select("null_pct", "status"),
        [
            (Decimal("0.99"), "PASS"),
            (Decimal("0.00"), "PASS"),
            (Decimal("1.00"), "FAIL"),
        ],
    )


def test_freshness_check_finds_loads_older_than_one_week(spark, tmp_path):
    tables = {feed.table: [] for feed in FEEDS}
    tables[ORDERS.table] = [
        dict(_load_date=date(2025, month, 8)) for month in (1, 2, 3)
    ]
    results_df = quality.data_quality_run(spark, write_tables(tmp_path, **tables))
    stale_df = results_df.filter("check_type = 'freshness' AND metric IS NOT NULL")
    assert_rows(stale_df.select("target", "metric"), [(ORDERS.table, Decimal("27.00"))])


def test_rerun_does_not_duplicate_results_report_or_alerts(
    spark, awkward_dir, workspace
):
    for _ in range(2):
        results = quality.data_quality_run(
            spark, awkward_dir, workspace.root, run_id="one"
        ).collect()
    assert (
        spark.read.parquet(workspace.path("quality/results")).count()
        == len(results)
        == 24
    )
    report = local_path(workspace.path("reports/dq_report_20250307.txt")).read_text()
    for result in results:
        expected_line = (
            f"[{result.status}] {result.check_type}:{result.target}: {result.details}\n"
        )
        assert expected_line in report
        assert result.details
    assert report.endswith(
        f"failed {sum(result.status == 'FAIL' for result in results)}\n"
    )
    assert_rows(
        read_outbox(workspace).select("channel", "severity"),
        [(channel, "CRITICAL") for channel in ("slack", "email", "pagerduty")],
    )


def test_missing_table_fails_run_with_critical_alert(spark, tmp_path, workspace):
    with pytest.raises(AnalysisException):
        quality.data_quality_run(
            spark, write_tables(tmp_path, vendor_a_orders=[]), workspace.root
        )
    assert read_outbox(workspace).first().severity == "CRITICAL"


def test_approx_key_growth_is_within_tolerance(spark, data_dir):
    estimates = {
        tuple(row[:4]): row
        for row in quality.approx_key_growth(spark, data_dir).collect()
    }
    exact_rows = run_sql(EXACT_KEY_GROWTH, data_dir)
    assert len(estimates) == len(exact_rows)
    for exact_row in exact_rows:
        estimate = estimates[tuple(exact_row.values())[:4]]
        for period in ("day", "to_date"):
            key_count_column = f"keys_{period}"
            assert estimate[key_count_column] == pytest.approx(
                exact_row[key_count_column], rel=0.03, abs=2
            )
            assert estimate[key_count_column] <= exact_row[f"rows_{period}"]


def test_key_growth_is_within_tolerance_at_high_cardinality(spark):
    orders_df = spark.range(900_000).selectExpr(
        "string(id % 500000) AS order_id",
        "DATE '2025-02-01' + int(id / 300000) AS _load_date",
    )
    growth_rows = (
        estimate_key_growth({ORDERS: orders_df}).orderBy("load_date").collect()
    )
    assert [row.keys_to_date for row in growth_rows] == pytest.approx(
        [300_000, 500_000, 500_000], rel=0.03
    )
