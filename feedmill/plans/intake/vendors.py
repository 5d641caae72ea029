"""Vendor API reliability metrics and duplicate page detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date

from feedmill.functions.numbers import percentage
from feedmill.functions.severity import classify_error_rate
from feedmill.functions.strict_json import page_record_texts
from feedmill.operators.frames import materialize_as_table, repartition_if_small
from feedmill.sources.api_pages import (
    FETCH,
    decode_pages,
    delivered_pages,
    judge_fetches,
)
from feedmill.sources.tables import read_table


def daily_reliability(pages: DataFrame) -> DataFrame:
    """Aggregate calls, failures by type and successful retries per endpoint and day."""
    daily = pages.groupBy(
        "vendor", "endpoint", to_date("fetched_at").alias("call_date")
    ).agg(
        expr("count(*) AS calls"),
        expr("count_if(http_status <> 200) AS failures"),
        expr("count_if(http_status = 0) AS unanswered"),
        expr("count_if(http_status IN (401, 403)) AS unauthorised"),
        expr("count_if(http_status = 429) AS throttled"),
        expr("count_if(http_status >= 500) AS server_errors"),
        expr("count_if(attempt > 1) AS retries"),
        expr("count_if(attempt > 1 AND http_status = 200) AS retries_ok"),
    )
    failures = col("failures")
    calls = col("calls")
    return daily.select(
        "*",
        percentage(failures, calls).alias("failure_pct"),
        classify_error_rate(failures, calls).alias("severity"),
    )


def api_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily API failures by cause to distinguish expired keys, rate limits and outages."""
    return daily_reliability(read_table(spark, data_dir, "api_pages"))


def find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Return delivered fetches in which an accepted page duplicates an earlier page's records.

    Response envelopes are ignored because their page numbers may differ. Only hashes are shuffled.
    """
    hash_expr = "sha2(array_join(records, ','), 256) AS digest"
    decoded = decode_pages(pages, page_record_texts).selectExpr(
        "* EXCEPT (records)", hash_expr
    )
    decoded = materialize_as_table(decoded)
    non_empty_pages = delivered_pages(decoded, judge_fetches(decoded)).filter(
        "size > 0"
    )
    first_seen_expr = f"min(page_no) OVER (PARTITION BY {', '.join(FETCH)}, digest)"
    return (
        non_empty_pages.withColumn("first_seen", expr(first_seen_expr))
        .filter("page_no > first_seen")
        .groupBy(*FETCH)
        .agg(
            expr("min(page_no) AS first_repeat"),
            expr("count(*) AS pages_repeated"),
            expr("sum(size) AS records_repeated"),
        )
    )


def api_repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches with duplicate pages, which would cause records to be loaded twice."""
    return find_duplicate_pages(
        repartition_if_small(read_table(spark, data_dir, "api_pages"))
    )
