"""Data quality checks over the full load history, with one result per check and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.plans.quality import checks
from feedmill.plans.quality.checks import STANDARD_SUITE, CheckSuite
from feedmill.plans.quality.run import EXIT_CODE_SQL, evaluate_checks
from feedmill.sources.tables import read_feed_tables


def _compute_metrics(
    spark: SparkSession, data_dir: str, suite: CheckSuite
) -> DataFrame:
    return checks.compute_metrics(read_feed_tables(spark, data_dir, suite.feeds), suite)


def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a table's load is missing or its row count is far from the 7-day average."""
    suite = CheckSuite(steady_volume=STANDARD_SUITE.steady_volume)
    return checks.judge_row_counts(_compute_metrics(spark, data_dir, suite), suite)


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the daily null rate of each critical column against its threshold."""
    suite = CheckSuite(null_limits=STANDARD_SUITE.null_limits)
    return checks.judge_null_rates(_compute_metrics(spark, data_dir, suite), suite)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate business keys within each day's load."""
    suite = CheckSuite(unique_keys=STANDARD_SUITE.unique_keys)
    return checks.judge_duplicate_keys(_compute_metrics(spark, data_dir, suite), suite)


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily load status and staleness of each vendor feed."""
    suite = CheckSuite(loaded_daily=STANDARD_SUITE.loaded_daily)
    return checks.judge_freshness(_compute_metrics(spark, data_dir, suite), suite)


def dq_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's negative order totals, future ship dates and payments above a million."""
    suite = CheckSuite(rules=STANDARD_SUITE.rules)
    return checks.judge_business_rules(_compute_metrics(spark, data_dir, suite), suite)


def dq_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the quality run for every day, to track trends and tune thresholds."""
    results = evaluate_checks(
        _compute_metrics(spark, data_dir, STANDARD_SUITE), STANDARD_SUITE
    )
    failed_checks_sql = (
        "collect_list(if(status = 'FAIL', check_type || ':' || target, NULL))"
    )
    return results.groupBy("check_date").agg(
        expr("count(*) AS checks"),
        expr("count_if(status = 'PASS') AS passed"),
        expr("count_if(status = 'WARN') AS warned"),
        expr("count_if(status = 'FAIL') AS failed"),
        expr(f"{EXIT_CODE_SQL} AS exit_code"),
        expr(f"array_join(sort_array({failed_checks_sql}), ',') AS failed_checks"),
    )
