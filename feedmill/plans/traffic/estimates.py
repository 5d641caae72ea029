"""Approximate traffic metrics. Mergeable sketches keep shuffle size independent of log volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from feedmill.sources.log_lines import read_requests

ALL_ENDPOINTS = "(all endpoints)"

# 2^14 buckets give a standard error of 0.8 percent.
CLIENT_SKETCH_BITS = 14

# Limits the relative rank error of quantiles to 1/10,000 within each group.
QUANTILE_ACCURACY = 10_000

# With this many counters, the error in a client's count is under 0.04 percent of monthly requests.
# A 0.9 percent threshold therefore includes every client at 1 percent and none below 0.8.
CLIENTS_TRACKED = 10_000
HEAVY_HITTER_THRESHOLD = 0.009


def estimate_distinct_clients(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct clients per endpoint and UTC day.

    Client counts are daily, rolling 7-day and cumulative.
    """
    daily_sketches = (
        requests.selectExpr(
            f"explode(array(endpoint, '{ALL_ENDPOINTS}')) AS endpoint",
            "date(requested_at) AS traffic_date",
            "client_ip",
        )
        .groupBy("endpoint", "traffic_date")
        .agg(
            count("*").alias("request_count"),
            hll_sketch_agg("client_ip", CLIENT_SKETCH_BITS).alias("clients"),
        )
    )
    window = Window.partitionBy("endpoint").orderBy(unix_date("traffic_date"))
    merged_sketch = hll_union_agg("clients")
    return daily_sketches.withColumns(
        {
            "clients_day": hll_sketch_estimate("clients"),
            "clients_7d": hll_sketch_estimate(
                merged_sketch.over(window.rangeBetween(-6, 0))
            ),
            "clients_to_date": hll_sketch_estimate(merged_sketch.over(window)),
        }
    ).drop("clients")


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative counts of distinct API clients per endpoint."""
    return estimate_distinct_clients(read_requests(spark, data_dir))


def estimate_response_percentiles(requests: DataFrame) -> DataFrame:
    """Return the count, max and approximate p50/p95/p99 of `response_ms` by method and endpoint."""
    quantiles = percentile_approx("response_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        requests.filter("response_ms IS NOT NULL")
        .groupBy("method", "endpoint")
        .agg(
            count("*").alias("timed_requests"),
            F.max("response_ms").alias("max_ms"),
            quantiles.alias("ms"),
        )
        .selectExpr(
            "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
        )
    )


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times per endpoint."""
    return estimate_response_percentiles(read_requests(spark, data_dir))


def find_heavy_hitters(requests: DataFrame) -> DataFrame:
    """Find clients with at least `HEAVY_HITTER_THRESHOLD` of a UTC month's requests.

    Per-client counts are estimated with a frequent-items sketch.
    """
    top_k = int(1 / HEAVY_HITTER_THRESHOLD) + 10
    return (
        requests.groupBy(date_format("requested_at", "yyyy-MM").alias("month"))
        .agg(
            count("*").alias("month_requests"),
            expr(f"approx_top_k(client_ip, {top_k}, {CLIENTS_TRACKED}) AS top"),
        )
        .selectExpr(
            "month", "inline(top) AS (client_ip, estimated_requests)", "month_requests"
        )
        .filter(
            col("estimated_requests") >= col("month_requests") * HEAVY_HITTER_THRESHOLD
        )
    )


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients that send at least one percent of a month's API requests."""
    return find_heavy_hitters(read_requests(spark, data_dir))
