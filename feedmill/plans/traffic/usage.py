"""Access log parsing and API usage reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, desc, expr, isnotnull, lit

from feedmill.functions.numbers import percentage
from feedmill.operators.frames import (
    skew_safe_join,
    cached,
    materialize,
    repartition_if_small,
    union_all,
)
from feedmill.sinks.csv import CSV_OPTIONS
from feedmill.sinks.parquet import append_new, filter_new_rows
from feedmill.sources.log_lines import parse_access_log, read_requests, extract_requests
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace

REQUEST_COLUMNS = [
    "line_id",
    "parsed",
    "client_ip",
    "requested_at",
    "log_date",
    "method",
    "url",
    "endpoint",
    "status",
    "bytes",
    "referer",
    "user_agent",
    "response_ms",
]


def access_log_parse(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Parse raw access log lines into the `typed/requests` table, partitioned by log date.

    Malformed lines go to `quarantine/access_log` and appear in the result with `parsed` false.
    """
    workspace = Workspace(spark, workspace_dir)
    lines = repartition_if_small(read_table(spark, data_dir, "access_log"))
    new_lines = filter_new_rows(
        workspace, lines, "line_id", "typed/requests", "quarantine/access_log"
    )
    lines = parse_access_log(new_lines)
    with cached(lines.withColumn("line", expr("if(parsed, NULL, line)"))) as parsed:
        malformed_rows = parsed.filter("NOT parsed").select("line_id", "host", "line")
        quarantine = append_new(
            workspace, "quarantine/access_log", malformed_rows, ["line_id"]
        )
        valid_rows = parsed.filter("parsed").drop("line", "parsed")
        requests = append_new(
            workspace, "typed/requests", valid_rows, ["line_id"], "log_date"
        )
    all_rows = union_all([requests.read(), quarantine.read()])
    return all_rows.withColumn("parsed", isnotnull("requested_at")).selectExpr(
        *REQUEST_COLUMNS
    )


def daily_usage(requests: DataFrame) -> DataFrame:
    """Aggregate daily requests by endpoint, by client and by status in one pass over the log."""
    unpivot_sql = """stack(3, 'endpoint', concat(method, ' ', endpoint),
                           'client', client_ip,
                           'status', lpad(status, 3, '0')) AS (section, item)"""
    usage = materialize(
        requests.selectExpr("log_date", "status", "bytes", "response_ms", unpivot_sql)
        .groupBy("log_date", "section", "item")
        .agg(
            expr("count(*) AS request_count"),
            expr("count_if(status >= 400) AS error_count"),
            expr("sum(bytes) AS bandwidth_bytes"),
            # Round off floating-point noise, which depends on summation order.
            expr("round(avg(response_ms), 10) AS avg_response_ms"),
        )
    )
    totals = (
        usage.filter("section = 'status'")
        .groupBy("log_date")
        .agg(F.sum("request_count").alias("day_total"))
    )
    request_pct = percentage(col("request_count"), col("day_total"))
    return (
        skew_safe_join(usage, totals, ["log_date"])
        .withColumn("percentage", request_pct)
        .drop("day_total")
    )


def _write_summaries(usage: DataFrame, output_dir: str) -> None:
    """Write CSV summaries partitioned by section and log date.

    Range partitioning lets a day with many clients span several files, ordered by file name.
    """
    sort_key = expr("if(section = 'status', 0, -request_count)")
    sorted_usage = usage.orderBy("section", "log_date", sort_key, "item")
    sorted_usage.write.partitionBy("section", "log_date").options(**CSV_OPTIONS).csv(
        output_dir
    )


def access_log_report(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    log_date: date | None = None,
) -> DataFrame:
    """Summarise daily API usage by endpoint, client and status, for capacity planning and billing.

    CSV summaries are written to `access_report/`, partitioned by section and day. `log_date` limits
    the report to one day, using the date as logged by the servers.
    """
    lines = read_table(spark, data_dir, "access_log").select("line")
    if log_date:
        contains_date = col("line").contains(date_format(lit(log_date), "dd/MMM/yyyy"))
        requests = extract_requests(lines.filter(contains_date)).filter(
            col("log_date") == log_date
        )
    else:
        requests = extract_requests(repartition_if_small(lines))
    usage = daily_usage(requests)
    if not usage.isEmpty():
        _write_summaries(
            usage, Workspace(spark, workspace_dir).new_output("access_report")
        )
    return usage


def _with_usage_rank(usage: DataFrame) -> DataFrame:
    """Rank each month's clients without sorting them in a single task.

    Rank depends only on the request count, and n requests yield at most sqrt(2n) distinct counts.
    """
    rank_window = Window.partitionBy("month").orderBy(desc("request_count"))
    ranks = (
        usage.groupBy("month", "request_count")
        .count()
        .withColumn("usage_rank", F.sum("count").over(rank_window) - col("count") + 1)
        .drop("count")
    )
    return skew_safe_join(usage, ranks, ["month", "request_count"]).select(
        *usage.columns, "usage_rank"
    )


def monthly_usage(requests: DataFrame) -> DataFrame:
    """Aggregate usage to one row per UTC month and client."""
    group_keys = ["month", "client_ip"]
    dated_requests = requests.selectExpr(
        "*",
        "date_format(requested_at, 'yyyy-MM') AS month",
        "date(requested_at) AS day",
    )
    by_day_or_endpoint = dated_requests.groupingSets(
        [[*group_keys, "day"], [*group_keys, "endpoint"]],
        *group_keys,
        "day",
        "endpoint",
    ).agg(
        expr("count(*) AS requests"),
        expr("count_if(status >= 400) AS errors"),
        expr("sum(bytes) AS bytes"),
    )
    day_filter = "FILTER (WHERE day IS NOT NULL)"
    endpoint_filter = "FILTER (WHERE day IS NULL)"
    usage = by_day_or_endpoint.groupBy(*group_keys).agg(
        expr(f"sum(requests) {day_filter} AS request_count"),
        expr(f"sum(errors) {day_filter} AS error_count"),
        expr(f"sum(bytes) {day_filter} AS bandwidth_bytes"),
        expr("int(count(day)) AS active_days"),
        expr(f"(min(struct(-requests, day)) {day_filter}).day AS peak_day"),
        expr(f"max(requests) {day_filter} AS peak_day_requests"),
        expr(
            f"(min(struct(-requests, endpoint)) {endpoint_filter}).endpoint AS top_endpoint"
        ),
    )
    return _with_usage_rank(materialize(usage))


def client_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each API client's monthly usage for billing."""
    return monthly_usage(read_requests(spark, data_dir))
