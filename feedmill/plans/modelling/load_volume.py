"""Forecast each table's daily row count from a linear trend and a weekend effect."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedmill import period
from feedmill.operators.calendar import daily_row_counts
from feedmill.operators.frames import materialize
from feedmill.sources.tables import read_feed_tables

MIN_TRAINING_DAYS = 5
ANOMALY_PCT = 20

_IS_WEEKEND = "weekday(load_date) >= 5"


def fit_volume_model(daily_counts: DataFrame, origin: date) -> DataFrame:
    """Fit a least-squares regression of daily row count on day and a weekend flag, per table.

    Weekdays and weekends share a slope and have separate intercepts at `origin`. The closed-form
    solution needs only the two groups' sums, so all tables are fitted in one aggregation.
    A table with only weekday or only weekend data uses the same intercept for both.
    """
    day_offset = f"datediff(load_date, DATE '{origin}')"
    group_stats = daily_counts.groupBy(
        "table_name", expr(f"{_IS_WEEKEND} AS weekend")
    ).agg(
        expr("count(*) AS days"),
        expr(
            f"struct(avg({day_offset}) AS day, avg(row_count) AS row_count) AS centre"
        ),
        expr(f"regr_sxx(row_count, {day_offset}) AS spread"),
        expr(f"regr_sxy(row_count, {day_offset}) AS covariation"),
    )
    table_stats = group_stats.groupBy("table_name").agg(
        expr("sum(days) AS days"),
        expr("try_divide(sum(covariation), sum(spread)) AS slope"),
        expr("min_by(centre, weekend) AS weekdays"),
        expr("max_by(centre, weekend) AS weekends"),
    )
    return table_stats.filter(f"days >= {MIN_TRAINING_DAYS}").selectExpr(
        "table_name",
        "slope",
        "weekdays.row_count - slope * weekdays.day AS weekday_level",
        "weekends.row_count - slope * weekends.day AS weekend_level",
    )


def detect_volume_anomalies(daily_counts: DataFrame, week_start: date) -> DataFrame:
    """Train on the days before `week_start` and flag anomalous row counts in that week."""
    week_dates = (
        f"sequence(DATE '{week_start}', DATE '{week_start + timedelta(days=6)}')"
    )
    forecast = (
        f"if({_IS_WEEKEND}, weekend_level, weekday_level)"
        f" + slope * datediff(load_date, DATE '{week_start}')"
    )
    is_anomaly = f"abs(row_count - expected_rows) * 100 > expected_rows * {ANOMALY_PCT}"
    return (
        fit_volume_model(daily_counts.filter(col("load_date") < week_start), week_start)
        .selectExpr("*", f"explode({week_dates}) AS load_date")
        .join(daily_counts, ["table_name", "load_date"], "left")
        .selectExpr(
            "table_name",
            "load_date AS check_date",
            "coalesce(row_count, 0) AS row_count",
            f"greatest({forecast}, 0) AS expected_rows",
        )
        .withColumn("is_anomaly", expr(is_anomaly))
    )


def load_volume_model(
    spark: SparkSession, data_dir: str, *, week_start: date = period.LAST_WEEK_START
) -> DataFrame:
    """Compare a week's load volumes with the forecast, a better baseline than a moving average."""
    return detect_volume_anomalies(
        materialize(daily_row_counts(read_feed_tables(spark, data_dir))), week_start
    )
