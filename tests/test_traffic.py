import csv
import math
from datetime import date

import pytest

from feedmill.plans import traffic
from feedmill.plans.traffic import duckdb_sql
from feedmill.plans.traffic.estimates import find_heavy_hitters
from tests.support import assert_matches_sql, local_path, run_sql


@pytest.mark.usefixtures("many_partitions")
def test_daily_summaries_are_written_in_sorted_order(spark, awkward_dir, workspace):
    result = traffic.access_log_report(
        spark, awkward_dir, workspace.root, log_date=date(2025, 3, 1)
    )
    expected_sql = (
        f"SELECT * FROM ({duckdb_sql.ACCESS_LOG_REPORT}) WHERE log_date = '2025-03-01'"
    )
    assert_matches_sql(result, expected_sql, awkward_dir)

    output_dir = local_path(workspace.finished_outputs("access_report")[0])
    for section in ("endpoint", "client", "status"):
        part_files = sorted(output_dir.glob(f"section={section}/log_date=*/part-*"))
        written_items = [
            row["item"] for path in part_files for row in csv.DictReader(path.open())
        ]
        rows = [row for row in result.collect() if row.section == section]
        rows.sort(
            key=lambda row: (0 if section == "status" else -row.request_count, row.item)
        )
        assert written_items == [row.item for row in rows]


def test_day_without_requests_writes_no_output(spark, awkward_dir, workspace):
    traffic.access_log_report(
        spark, awkward_dir, workspace.root, log_date=date(2024, 1, 1)
    )
    assert not local_path(workspace.root).exists()


def test_approx_distinct_clients_are_within_error_bounds(spark, data_dir):
    rows = traffic.approx_distinct_clients(spark, data_dir).collect()
    estimates = {tuple(row[:3]): tuple(row[3:]) for row in rows}
    exact = [
        tuple(row.values())
        for row in run_sql(duckdb_sql.EXACT_DISTINCT_CLIENTS, data_dir)
    ]
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    }


def test_approx_response_percentiles_are_within_rank_error_bounds(spark, data_dir):
    rows = traffic.approx_response_percentiles(spark, data_dir).collect()
    estimates = {(row.method, row.endpoint): row for row in rows}
    groups = run_sql(duckdb_sql.SORTED_RESPONSE_TIMES, data_dir)
    assert len(rows) == len(groups)
    for group in groups:
        estimate = estimates[group["method"], group["endpoint"]]
        times = group["times"]
        assert (estimate.timed_requests, estimate.max_ms) == (len(times), times[-1])
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile / 100 - 0.002) * len(times)), 1)
            max_rank = min(
                math.ceil((percentile / 100 + 0.002) * len(times)) + 1, len(times)
            )
            assert (
                times[min_rank - 1]
                <= estimate[f"p{percentile}_ms"]
                <= times[max_rank - 1]
            )


def test_approx_heavy_clients_are_within_error_bounds(spark, data_dir):
    rows = traffic.approx_heavy_clients(spark, data_dir).collect()
    estimates = {(row.month, row.client_ip): row for row in rows}
    for exact in run_sql(duckdb_sql.EXACT_CLIENT_SHARES, data_dir):
        requests = exact["requests"]
        total = exact["month_requests"]
        if row := estimates.pop((exact["month"], exact["client_ip"]), None):
            assert requests >= 0.008 * total
            assert row.month_requests == total
            assert row.estimated_requests == pytest.approx(requests, abs=0.002 * total)
        else:
            assert requests < 0.01 * total
    assert not estimates


def test_finds_heavy_hitters_when_cardinality_far_exceeds_tracking_capacity(spark):
    client_expr = "if(id % 100 = 0, 'heavy', if(id % 126 = 1, 'light', string(id)))"
    requests_df = spark.range(400_000, numPartitions=4).selectExpr(
        "TIMESTAMP '2025-02-03' AS requested_at", f"{client_expr} AS client_ip"
    )
    (row,) = find_heavy_hitters(requests_df).collect()
    assert (row.client_ip, row.estimated_requests) == (
        "heavy",
        pytest.approx(4000, abs=800),
    )
