"""The monthly operations report."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, substring_index

from feedmill import period
from feedmill.feeds import FEEDS, FeedTables
from feedmill.functions.text import trim_whitespace
from feedmill.operators.calendar import extract_business_keys
from feedmill.operators.frames import (
    create_literal_df,
    materialize,
    repartition_if_small,
    union_all,
)
from feedmill.sinks.outbox import Outbox
from feedmill.sources.log_lines import parse_job_log
from feedmill.sources.tables import read_feed_tables, read_table
from feedmill.workspace import Workspace

TOP_ERRORS = 20

SECTION_TITLES = {
    "volume": "Rows loaded",
    "execution": "Nightly runs",
    "errors": "Commonest errors",
    "quality": "Quality findings",
    "storage": "Bytes in storage",
}

# Items included in the report even when their value is zero, in display order.
REQUIRED_ITEMS = {
    "volume": tuple(feed.table for feed in FEEDS),
    "execution": ("runs", "successful", "failed"),
    "quality": ("PASS", "WARN", "FAIL"),
    "storage": ("input", "output", "archive", "logs"),
}

_SCHEMA = "section string, item string, value bigint"


def previous_month(day: date) -> str:
    return f"{day.replace(day=1) - timedelta(days=1):%Y-%m}"


def _aggregate_log_counts(job_log: DataFrame, month: date) -> DataFrame:
    """Compute all of the report's log counts in a single pass over the month's lines."""
    lines = parse_job_log(
        repartition_if_small(job_log.filter(col("line").startswith(f"[{month:%Y-%m}-")))
    )
    stack_expr = """stack(4,
        'execution', if(kind = 'entry' AND message LIKE '%Starting ETL Pipeline%', 'runs', NULL),
        'execution', if(kind = 'entry' AND message LIKE '%ETL%FAILED%', 'failed', NULL),
        'errors', if(level = 'ERROR', last_words, NULL),
        'quality', if(kind = 'finding', level, NULL)) AS (section, item)"""
    return (
        lines.withColumn(
            "last_words", trim_whitespace(substring_index("line", "]", -1))
        )
        .selectExpr(stack_expr)
        .filter("item IS NOT NULL")
        .groupBy("section", "item")
        .agg(count("*").alias("value"))
    )


def _derive_success_metrics(log_counts: DataFrame) -> DataFrame:
    totals = log_counts.filter("section = 'execution'").selectExpr(
        "sum(if(item = 'runs', value, 0)) AS runs",
        "sum(if(item = 'runs', value, -value)) AS good",
    )
    stack_expr = (
        "stack(2, 'successful', good, 'success_rate', good * 100 DIV nullif(runs, 0))"
    )
    metrics = totals.selectExpr(
        "'execution' AS section", f"{stack_expr} AS (item, value)"
    )
    return metrics.filter("value IS NOT NULL")


def compute_monthly_metrics(
    tables: FeedTables, job_log: DataFrame, stored_files: DataFrame, month: date
) -> DataFrame:
    """Compute the report's `(section, item, value)` rows for the month starting on `month`."""
    log_counts = materialize(_aggregate_log_counts(job_log, month))
    defaults = [
        (section, item, 0)
        for section, items in REQUIRED_ITEMS.items()
        for item in items
    ]
    metric_dfs = [
        create_literal_df(job_log.sparkSession, _SCHEMA, defaults),
        extract_business_keys(tables)
        .filter(
            f"load_date >= DATE '{month}' AND load_date < add_months(DATE '{month}', 1)"
        )
        .selectExpr("'volume' AS section", "table_name AS item", "1L AS value"),
        log_counts.filter("section <> 'errors'"),
        _derive_success_metrics(log_counts),
        log_counts.filter("section = 'errors'")
        .orderBy(desc("value"), "item")
        .limit(TOP_ERRORS),
        stored_files.filter(f"area IN {REQUIRED_ITEMS['storage']}").selectExpr(
            "'storage' AS section", "area AS item", "size_bytes AS value"
        ),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("section", "item")
        .agg(F.sum("value").alias("value"))
    )


def format_report(metrics: list[Row], month: date) -> str:
    """Render the report's five sections as plain text."""

    def sort_key(metric: Row) -> tuple:
        required = REQUIRED_ITEMS.get(metric.section, ())
        rank = required.index(metric.item) if metric.item in required else len(required)
        return rank, -metric.value, metric.item

    lines = [f"Operations report for {month:%Y-%m}"]
    for section, title in SECTION_TITLES.items():
        rows = sorted(
            (metric for metric in metrics if metric.section == section), key=sort_key
        )
        lines += [
            "",
            title,
            *(f"{metric.value:>18,}  {metric.item}" for metric in rows),
        ]
    return "\n".join(lines) + "\n"


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    month: str | None = None,
    run_date: date = period.LAST_DAY,
) -> DataFrame:
    """Report a month's load volumes, run success, top errors, quality results and storage.

    `month` has the format `yyyy-MM` and defaults to the month before `run_date`. The report text is
    written to `reports/` and queued in the outbox as an email.
    """
    month_start = datetime.strptime(month or previous_month(run_date), "%Y-%m").date()
    metrics = compute_monthly_metrics(
        read_feed_tables(spark, data_dir),
        read_table(spark, data_dir, "job_log"),
        read_table(spark, data_dir, "stored_files"),
        month_start,
    ).collect()
    text = format_report(metrics, month_start)
    name = f"monthly_report_{month_start:%Y-%m}"
    workspace = Workspace(spark, workspace_dir)
    workspace.storage.write_text(workspace.path(f"reports/{name}.txt"), text)
    Outbox(workspace, "reports").email(subject=text.partition("\n")[0], body=text)
    return create_literal_df(spark, _SCHEMA, metrics)
