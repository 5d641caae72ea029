"""Daily data quality checks: definitions, metric computation and evaluation.

Metrics for all checks are aggregated together into one row per table and day. Each check is then
evaluated against those aggregates, so adding a check does not add a scan of the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    unix_date,
)

from feedmill.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    SHIPMENTS,
    TRANSACTIONS,
    Feed,
    FeedTables,
)
from feedmill.functions.dates import read_date
from feedmill.functions.numbers import (
    percentage,
    divide_truncated,
    read_amount,
    divide_half_up,
)
from feedmill.functions.text import is_missing, scrubbed
from feedmill.operators.calendar import (
    DateRange,
    extract_business_keys,
    daily_row_counts,
    build_date_spine,
)
from feedmill.operators.frames import create_literal_df, materialize, union_all

BASELINE_DAYS = 7
OUTLIER_AMOUNT = 1_000_000

_TABLE_DAY_KEY = ["table_name", "load_date"]


@dataclass(frozen=True)
class NullRateThreshold:
    """The maximum daily rate of null or empty values in a column, as an integer percentage."""

    feed: Feed
    column: str
    max_pct: int


@dataclass(frozen=True)
class BusinessRule:
    """A business rule: `read` parses a string column, and `is_broken` flags violating values."""

    name: str
    feed: Feed
    column: str
    read: Callable[[Column], Column]
    is_broken: Callable[[Column], Column]


@dataclass(frozen=True)
class CheckSuite:
    """Configuration of which checks run on which tables."""

    steady_volume: tuple[Feed, ...] = ()
    null_limits: tuple[NullRateThreshold, ...] = ()
    unique_keys: tuple[Feed, ...] = ()
    loaded_daily: tuple[Feed, ...] = ()
    rules: tuple[BusinessRule, ...] = ()
    deviation_limit: int = 20

    @property
    def feeds(self) -> list[Feed]:
        checked_feeds = {*self.steady_volume, *self.unique_keys, *self.loaded_daily}
        checked_feeds |= {check.feed for check in (*self.null_limits, *self.rules)}
        return [feed for feed in FEEDS if feed in checked_feeds]


# The 24 checks that run after every load.
STANDARD_SUITE = CheckSuite(
    steady_volume=FEEDS,
    null_limits=(
        NullRateThreshold(ORDERS, "order_id", 0),
        NullRateThreshold(ORDERS, "customer_id", 0),
        NullRateThreshold(ORDERS, "order_date", 0),
        NullRateThreshold(ORDERS, "total_amount", 5),
        NullRateThreshold(TRANSACTIONS, "transaction_id", 0),
        NullRateThreshold(TRANSACTIONS, "amount", 0),
        NullRateThreshold(SHIPMENTS, "shipment_id", 0),
        NullRateThreshold(SHIPMENTS, "tracking_number", 10),
        NullRateThreshold(CUSTOMERS, "email", 5),
    ),
    unique_keys=(ORDERS, TRANSACTIONS, SHIPMENTS),
    loaded_daily=(ORDERS, TRANSACTIONS, SHIPMENTS),
    rules=(
        BusinessRule(
            "negative_amounts",
            ORDERS,
            "total_amount",
            read_amount,
            lambda total: total < 0,
        ),
        BusinessRule(
            "future_ship_dates",
            SHIPMENTS,
            "ship_date",
            read_date,
            lambda ship_date: ship_date > col("_load_date"),
        ),
        BusinessRule(
            "amount_outliers",
            TRANSACTIONS,
            "amount",
            read_amount,
            lambda amount: F.abs(amount) > OUTLIER_AMOUNT,
        ),
    ),
)


def _flag_rows(df: DataFrame, feed: Feed, suite: CheckSuite) -> DataFrame:
    """Project each row to boolean flags for missing values, rule violations and parse failures."""
    flags = {
        f"missing_{threshold.column}": is_missing(col(threshold.column))
        for threshold in suite.null_limits
        if threshold.feed == feed
    }
    for rule in suite.rules:
        if rule.feed == feed:
            raw_value = col(rule.column)
            parsed_value = col(f"value_{rule.name}")
            df = df.withColumn(f"value_{rule.name}", rule.read(raw_value))
            flags[f"violations_{rule.name}"] = rule.is_broken(parsed_value)
            flags[f"unreadable_{rule.name}"] = isnull(parsed_value) & isnotnull(
                scrubbed(raw_value)
            )
    return df.withColumns(flags).selectExpr(
        f"'{feed.table}' AS table_name", "_load_date AS load_date", *flags
    )


def _count_duplicate_keys(tables: FeedTables) -> DataFrame:
    key_counts_df = (
        extract_business_keys(tables).groupBy(*_TABLE_DAY_KEY, "business_key").count()
    )
    return (
        key_counts_df.filter("count > 1")
        .groupBy(*_TABLE_DAY_KEY)
        .agg(expr("count(*) AS duplicate_keys"), expr("sum(count - 1) AS surplus_rows"))
    )


def _with_history(daily_df: DataFrame) -> DataFrame:
    """Add each table's rolling row count baseline and its latest load date as of each day."""
    date_window = Window.partitionBy("table_name").orderBy(unix_date("load_date"))
    baseline_window = date_window.rangeBetween(-BASELINE_DAYS, -1)
    nonempty_date = expr("if(row_count > 0, load_date, NULL)")
    total_rows = F.sum("row_count").over(baseline_window)
    load_count = count(nonempty_date).over(baseline_window)
    baseline = divide_half_up(total_rows, load_count)
    return daily_df.withColumns(
        {
            "baseline": coalesce(baseline, lit(0)),
            "last_load_date": F.max(nonempty_date).over(date_window),
        }
    )


def _daily_counts(
    tables: FeedTables, suite: CheckSuite, baseline_dfs: list[DataFrame]
) -> DataFrame:
    flagged_df = union_all(
        [*(_flag_rows(tables[f], f, suite) for f in tables), *baseline_dfs]
    )
    count_exprs = [
        expr(f"count_if({flag}) AS {flag}")
        for flag in flagged_df.columns[len(_TABLE_DAY_KEY) :]
    ]
    daily_df = flagged_df.groupBy(*_TABLE_DAY_KEY).agg(
        count("*").alias("row_count"), *count_exprs
    )
    if not suite.unique_keys:
        return daily_df
    return daily_df.join(
        _count_duplicate_keys({f: tables[f] for f in suite.unique_keys}),
        _TABLE_DAY_KEY,
        "left",
    )


def count_date_range(
    tables: FeedTables, suite: CheckSuite, date_range: DateRange
) -> DataFrame:
    """Compute daily check counts for `date_range`, plus row counts for the preceding week."""
    baseline_range = DateRange(
        date_range.first - timedelta(days=BASELINE_DAYS),
        date_range.first - timedelta(days=1),
    )
    baseline_df = (
        extract_business_keys(tables)
        .filter(baseline_range.holds("load_date"))
        .drop("business_key")
    )
    filtered_tables = {
        feed: df.filter(date_range.holds("_load_date")) for feed, df in tables.items()
    }
    return _daily_counts(filtered_tables, suite, [baseline_df])


def _with_last_load_dates(
    daily_df: DataFrame, tables: FeedTables, start_date: date
) -> DataFrame:
    """Append older row counts only for tables with no load in the week up to `start_date`."""
    recent_df = daily_df.filter(col("load_date") <= start_date).select("table_name")
    loaded_table_names = {row.table_name for row in recent_df.collect()}
    stale_tables = {
        feed: df for feed, df in tables.items() if feed.table not in loaded_table_names
    }
    if not stale_tables:
        return daily_df
    return union_all(
        [daily_df, daily_row_counts(stale_tables).filter(col("load_date") < start_date)]
    )


def compute_metrics(
    tables: FeedTables, suite: CheckSuite, date_range: DateRange | None = None
) -> DataFrame:
    """Compute the suite's metrics per `table_name` and `check_date`.

    Every day in `date_range` gets a row, by default from the first to the last load of the suite's
    tables. When a range is given, cost scales with its length rather than the tables' history.
    """
    suite_tables = {feed: tables[feed] for feed in suite.feeds}
    if date_range:
        daily_df = materialize(count_date_range(suite_tables, suite, date_range))
        daily_df = _with_last_load_dates(
            daily_df, {f: tables[f] for f in suite.loaded_daily}, date_range.first
        )
        bounds_df = create_literal_df(
            daily_df.sparkSession,
            "first_day date, last_day date",
            [astuple(date_range)],
        )
    else:
        daily_df = materialize(_daily_counts(suite_tables, suite, []))
        bounds_df = daily_df.selectExpr(
            "min(load_date) AS first_day", "max(load_date) AS last_day"
        )
    gap_filled_df = (
        build_date_spine(bounds_df, suite_tables)
        .join(daily_df, _TABLE_DAY_KEY, "full")
        .fillna(0)
    )
    metrics_df = _with_history(gap_filled_df).withColumnRenamed(
        "load_date", "check_date"
    )
    return (
        metrics_df.filter(date_range.holds("check_date")) if date_range else metrics_df
    )


def _filter_by_feeds(measures: DataFrame, feeds: tuple[Feed, ...]) -> DataFrame:
    return measures.filter(col("table_name").isin([feed.table for feed in feeds]))


def _explode_checks(measures: DataFrame, checks: list[tuple[Feed, str]]) -> DataFrame:
    """Explode metrics into one row per day and check, given (feed, SQL field list) pairs."""
    structs = ", ".join(
        f"struct('{feed.table}' AS checked, {fields})" for feed, fields in checks
    )
    exploded_df = measures.selectExpr(
        "table_name", "check_date", "row_count", f"inline(array({structs}))"
    )
    return exploded_df.filter("checked = table_name").drop("checked")


def judge_row_counts(measures: DataFrame, suite: CheckSuite) -> DataFrame:
    """Warn on row counts too far from the baseline; fail days with a baseline but no rows."""
    deviation = divide_truncated(
        expr("abs(row_count - baseline) * 100"), col("baseline")
    )
    return (
        _filter_by_feeds(measures, suite.steady_volume)
        .withColumn("deviation_pct", deviation)
        .selectExpr(
            "table_name",
            "check_date",
            "row_count",
            "baseline",
            "deviation_pct",
            f"""CASE WHEN baseline = 0 THEN if(row_count = 0, 'WARN', 'PASS')
                     WHEN deviation_pct <= {suite.deviation_limit} THEN 'PASS'
                     ELSE if(row_count = 0, 'FAIL', 'WARN') END AS status""",
        )
    )


def judge_null_rates(measures: DataFrame, suite: CheckSuite) -> DataFrame:
    """Fail a column whose null or empty percentage, rounded down, exceeds its threshold."""
    checks = [
        (
            threshold.feed,
            f"'{threshold.column}' AS column_name, missing_{threshold.column} AS missing_count,"
            f" {threshold.max_pct} AS max_pct",
        )
        for threshold in suite.null_limits
    ]
    return (
        _explode_checks(measures, checks)
        .withColumn("null_pct", percentage(col("missing_count"), col("row_count")))
        .selectExpr(
            "table_name",
            "column_name",
            "check_date",
            "row_count",
            "missing_count",
            "null_pct",
            "max_pct",
            "if(floor(null_pct) > max_pct, 'FAIL', 'PASS') AS status",
        )
    )


def judge_duplicate_keys(measures: DataFrame, suite: CheckSuite) -> DataFrame:
    """Warn when a day's load contains duplicate business keys."""
    return _filter_by_feeds(measures, suite.unique_keys).selectExpr(
        "table_name",
        "check_date",
        "duplicate_keys",
        "surplus_rows",
        "if(duplicate_keys > 0, 'WARN', 'PASS') AS status",
    )


def judge_freshness(measures: DataFrame, suite: CheckSuite) -> DataFrame:
    """Warn when a table has no rows for a day, and report the days since its last load."""
    return _filter_by_feeds(measures, suite.loaded_daily).selectExpr(
        "table_name",
        "check_date",
        "last_load_date",
        "datediff(check_date, last_load_date) AS days_stale",
        "if(row_count > 0, 'PASS', 'WARN') AS status",
    )


def judge_business_rules(measures: DataFrame, suite: CheckSuite) -> DataFrame:
    """Warn on days with rule violations. Parse failures are counted but do not affect status."""
    checks = [
        (
            rule.feed,
            f"'{rule.name}' AS rule_name, violations_{rule.name} AS violations,"
            f" unreadable_{rule.name} AS unreadable",
        )
        for rule in suite.rules
    ]
    return _explode_checks(measures, checks).selectExpr(
        "rule_name",
        "check_date",
        "row_count",
        "violations",
        "unreadable",
        "if(violations > 0, 'WARN', 'PASS') AS status",
    )
