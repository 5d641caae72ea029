"""Column profiling and key cardinality estimates for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    isnotnull,
    when,
)

from feedmill.feeds import FeedTables
from feedmill.functions.dates import read_date
from feedmill.functions.numbers import read_amount
from feedmill.operators.calendar import extract_business_keys
from feedmill.operators.cells import unpivot_tables, fill_missing_column_stats
from feedmill.sources.tables import read_feed_tables

# 2^16 buckets give a standard error of 0.4 percent, in sketches of at most 64 KB.
KEY_SKETCH_BITS = 16


def profile_columns(tables: FeedTables) -> DataFrame:
    """Compute exact statistics for every string column, evaluating each distinct value once."""
    group_keys = ["table_name", "column_name"]
    value, frequency = col("value"), col("times")
    value_counts = (
        unpivot_tables(tables)
        .groupBy(*group_keys, expr("nullif(raw_value, '') AS value"))
        .agg(count("*").alias("times"))
    )
    stats = value_counts.groupBy(*group_keys).agg(
        expr("sum(times) AS row_count"),
        expr("sum(times) FILTER (WHERE value IS NULL) AS missing_count"),
        expr("count(value) AS distinct_count"),
        expr("min(length(value)) AS min_length"),
        expr("max(length(value)) AS max_length"),
        F.sum(when(isnotnull(read_amount(value)), frequency)).alias("amount_count"),
        F.sum(when(isnotnull(read_date(value)), frequency)).alias("date_count"),
        expr(
            "min(struct(-times AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    stats = stats.selectExpr(
        "* EXCEPT (top)", "top.value AS top_value", "-top.rank AS top_count"
    )
    count_columns = [name for name in stats.columns if name.endswith("_count")]
    return fill_missing_column_stats(stats, list(tables), count_columns)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in the warehouse, to help choose types and quality thresholds."""
    return profile_columns(read_feed_tables(spark, data_dir))


def estimate_key_growth(tables: FeedTables) -> DataFrame:
    """Return exact row counts and approximate distinct key counts per table, daily and cumulative.

    Only one HyperLogLog sketch per table and day is shuffled, never the keys themselves.
    """
    daily_sketches = (
        extract_business_keys(tables)
        .filter("business_key <> ''")
        .groupBy("table_name", "load_date")
        .agg(
            count("*").alias("rows_day"),
            hll_sketch_agg("business_key", KEY_SKETCH_BITS).alias("sketch"),
        )
    )
    running_window = Window.partitionBy("table_name").orderBy("load_date")
    return daily_sketches.withColumns(
        {
            "rows_to_date": F.sum("rows_day").over(running_window),
            "sketch_to_date": hll_union_agg("sketch").over(running_window),
        }
    ).selectExpr(
        "table_name",
        "load_date",
        "rows_day",
        "rows_to_date",
        "least(hll_sketch_estimate(sketch), rows_day) AS keys_day",
        "least(hll_sketch_estimate(sketch_to_date), rows_to_date) AS keys_to_date",
    )


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys per table and day; more rows than keys indicates reloaded records."""
    return estimate_key_growth(read_feed_tables(spark, data_dir))
