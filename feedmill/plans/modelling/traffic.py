"""Forecast next week's hourly API request counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    hour,
    lit,
    to_date,
    try_divide,
    weekday,
    when,
)

from feedmill import period
from feedmill.sources.log_lines import read_requests


def hourly_requests(requests: DataFrame, start: date, end: date) -> DataFrame:
    """Count requests per UTC hour in `[start, end)`, including hours with no requests."""
    hour_spine = requests.sparkSession.range(
        (end - start).days * 24, numPartitions=1
    ).selectExpr(
        f"timestampadd(HOUR, id, TIMESTAMP '{start}') AS hour_start", "0L AS requests"
    )
    in_range = requests.filter(
        f"requested_at >= DATE '{start}' AND requested_at < DATE '{end}'"
    )
    return (
        in_range.selectExpr(
            "date_trunc('hour', requested_at) AS hour_start", "1L AS requests"
        )
        .union(hour_spine)
        .groupBy("hour_start")
        .agg(F.sum("requests").alias("actual_requests"))
    )


def forecast_week(requests: DataFrame, since: date, week_start: date) -> DataFrame:
    """Forecast a week's hourly requests as the hour-of-day average times a weekday factor.

    With 7 + 24 parameters instead of 168, each estimate averages many hours, which matters for
    sparse or bursty traffic. Only hours in `[since, week_start)` are used for training. The windows
    run over one row per hour, so their size is bounded by the date range.
    """
    hourly_counts = hourly_requests(requests, since, week_start + timedelta(days=7))
    training_avg = avg(when(col("hour_start") < week_start, col("actual_requests")))
    levels = hourly_counts.withColumns(
        {
            "weekday_level": training_avg.over(
                Window.partitionBy(weekday("hour_start"))
            ),
            "hour_level": training_avg.over(Window.partitionBy(hour("hour_start"))),
        }
    ).filter(col("hour_start") >= week_start)
    overall_level = avg("hour_level").over(Window.partitionBy(to_date("hour_start")))
    weekday_factor = coalesce(try_divide("weekday_level", overall_level), lit(1.0))
    forecast = coalesce(col("hour_level") * weekday_factor, lit(0.0))
    return levels.select(
        "hour_start", "actual_requests", forecast.alias("forecast_requests")
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = period.FIRST_DAY,
    week_start: date = period.LAST_WEEK_START,
) -> DataFrame:
    """Forecast a week's hourly API requests from the log history, for capacity planning."""
    return forecast_week(read_requests(spark, data_dir), since, week_start)
