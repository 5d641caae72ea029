"""Host status and outages derived from the five-minute health probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_trunc, desc, desc_nulls_first, expr, size

from feedmill.functions.dates import seconds_between
from feedmill.operators.latest import max_row_per_key
from feedmill.sources.health_runs import summarize_health_checks
from feedmill.sources.tables import read_table

_CHECK_KEY = ["host", "check_name"]


def _hourly_failure_segments(probes: DataFrame) -> DataFrame:
    """Return consecutive-failure segments and a first-pass row per host, check and hour.

    `passed_at` is the time of the passing check that ends a segment, or null if the segment is
    still open at the end of the hour. Probes are shuffled once, before their checks are exploded,
    and partitioning by hour as well as host limits skew from high-volume hosts.
    """
    hourly_keys = [*_CHECK_KEY, "hour"]
    check_results = (
        probes.withColumn("hour", date_trunc("hour", "checked_at"))
        .repartition("host", "hour")
        .dropDuplicates(["host", "hour", "checked_at"])
        .selectExpr("*", "explode(observed) AS check_name")
        .selectExpr(
            *hourly_keys, "checked_at", "array_contains(failed, check_name) AS fails"
        )
    )
    latest_first = Window.partitionBy(*hourly_keys).orderBy(desc("checked_at"))
    hour_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earliest_pass = expr("min(if(fails, NULL, checked_at))")
    pass_columns = {
        "passed_at": earliest_pass.over(latest_first),
        "first_pass": earliest_pass.over(hour_window),
    }
    return (
        check_results.withColumns(pass_columns)
        .filter("fails OR checked_at = first_pass")
        .groupBy(*hourly_keys, "first_pass", "passed_at")
        .agg(
            expr("min(checked_at) FILTER (WHERE fails) AS started_at"),
            expr("max(checked_at) FILTER (WHERE fails) AS last_failed_at"),
            expr("count_if(fails) AS failed_runs"),
        )
    )


def find_outages(health_runs: DataFrame) -> DataFrame:
    """Group each check's consecutive failures into outages, with their recovery times.

    A segment between two passes in the same hour is a complete outage and stays in that hour's
    partition. Only an hour's first and last segments are merged across hours, so the size of that
    window is bounded by the date range.
    """
    partition_keys = [*_CHECK_KEY, "whole_in_hour"]
    # Sort an hour's open segment first, so that its frame only includes passes from later hours.
    latest_first = Window.partitionBy(*partition_keys).orderBy(
        desc("hour"), desc_nulls_first("passed_at")
    )
    return (
        _hourly_failure_segments(summarize_health_checks(health_runs))
        .withColumn("whole_in_hour", expr("if(passed_at > first_pass, hour, NULL)"))
        .withColumn("recovered_at", F.min("passed_at").over(latest_first))
        .filter("failed_runs > 0")
        .groupBy(*partition_keys, "recovered_at")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failed_runs").alias("failed_runs"),
        )
        .selectExpr("* EXCEPT (whole_in_hour, recovered_at)", "recovered_at")
        .withColumn("outage_seconds", seconds_between("started_at", "recovered_at"))
    )


def health_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive outage periods per host and dependency from the health probes."""
    return find_outages(read_table(spark, data_dir, "health_runs"))


def health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's latest health probe with its check counts and failed check names."""
    probes = summarize_health_checks(read_table(spark, data_dir, "health_runs"))
    with_totals = probes.withColumn("total_checks", size("observed"))
    return max_row_per_key(
        with_totals, ["host"], ["checked_at", "total_checks", "failed"]
    ).selectExpr(
        "host",
        "checked_at",
        "total_checks",
        "total_checks - size(failed) AS ok_count",
        "size(failed) AS failed_count",
        "array_join(failed, ',') AS failed_checks",
    )
