"""Deduplicate records by keeping the latest or highest-ranked row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from feedmill.feeds import Feed


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum row per key, comparing the `order_by` columns in order with nulls lowest.

    Partial aggregation runs before the shuffle, so even a heavily duplicated key shuffles only one
    row per task. Additional `aggregates` are computed over all rows for the key.
    """
    max_row = expr(
        f"max(struct({', '.join(f'`{name}`' for name in order_by)})) AS _winner"
    )
    return (
        df.groupBy(*keys)
        .agg(max_row, *aggregates)
        .select("*", "_winner.*")
        .drop("_winner")
    )


def recency_columns(feed: Feed) -> list[str]:
    """Return the recency sort columns: load date, source file, then non-key values as tiebreakers."""
    return ["_load_date", "_source_file", *feed.columns[1:]]


def get_latest_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record for each business key, dropping rows with a null or empty key."""
    return max_row_per_key(
        df.filter(col(feed.key) != ""), [feed.key], recency_columns(feed)
    )


def get_daily_latest_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record for each business key and load date."""
    keyed_df = df.filter(col(feed.key) != "")
    return max_row_per_key(
        keyed_df, [feed.key, "_load_date"], recency_columns(feed)[1:]
    )
