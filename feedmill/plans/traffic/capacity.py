"""Peak API traffic metrics for capacity planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, expr, lit, struct

from feedmill.sources.log_lines import read_requests

WINDOW_SECONDS = (60, 300, 3600)


def _trailing_sum(column: str, seconds: int) -> Column:
    """Compute a rolling sum by subtracting cumulative sums, to avoid re-aggregating each frame."""
    window = Window.partitionBy("traffic_date").orderBy("second")
    expired_sum = F.sum(column).over(
        window.rangeBetween(Window.unboundedPreceding, -seconds)
    )
    return F.sum(column).over(window) - coalesce(expired_sum, lit(0))


def daily_peaks(
    requests: DataFrame, window_sizes: Sequence[int] = WINDOW_SECONDS
) -> DataFrame:
    """Find the end time of the peak window per UTC day and window size (at most one day).

    Requests are pre-aggregated per second, so a day has at most 86,400 rows regardless of volume.
    Each day's final rows are also replicated to the next day, for windows that span midnight.
    """
    traffic_dates_sql = (
        f"array_distinct(array(date(requested_at),"
        f" date(requested_at + INTERVAL {max(window_sizes)} SECONDS)))"
    )
    per_second_totals = (
        requests.groupBy("requested_at")
        .agg(
            count("*").alias("requests"),
            F.sum("bytes").cast("decimal(38,0)").alias("bytes"),
        )
        .selectExpr(
            "*",
            "unix_seconds(requested_at) AS second",
            f"explode({traffic_dates_sql}) AS traffic_date",
        )
    )
    rolling_totals = [
        struct(
            lit(window_size).alias("window_seconds"),
            _trailing_sum("requests", window_size).alias("load"),
            _trailing_sum("bytes", window_size).alias("load_bytes"),
        )
        for window_size in window_sizes
    ]
    return (
        per_second_totals.withColumn("loads", array(*rolling_totals))
        .filter("traffic_date = date(requested_at)")
        .selectExpr("traffic_date", "requested_at", "inline(loads)")
        .groupBy("traffic_date", "window_seconds")
        .agg(expr("min(struct(-load AS rank, requested_at, load_bytes)) AS peak"))
        .selectExpr(
            "traffic_date",
            "window_seconds",
            "peak.requested_at AS peak_at",
            "-peak.rank AS peak_requests",
            "bigint(peak.load_bytes) AS peak_bytes",
        )
    )


def peak_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak 1-minute, 5-minute and 1-hour windows, for capacity planning."""
    return daily_peaks(read_requests(spark, data_dir))
