"""Date range and date spine helpers for per-table daily series that include days with no rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence

from feedmill.feeds import Feed, FeedTables
from feedmill.operators.frames import union_all


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}"
            )

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        )

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def holds(self, column: str) -> Column:
        """Build a range filter on a date or timestamp column that supports predicate pushdown."""
        return (col(column) >= self.first) & (
            col(column) < self.last + timedelta(days=1)
        )


ALL_DAYS = DateRange(date.min, date.max - timedelta(days=1))


def filter_by_load_date(tables: FeedTables, day: date | None) -> FeedTables:
    """Filter each table to one load date, or return the tables unchanged if `day` is None."""
    if day is None:
        return tables
    return {feed: df.filter(col("_load_date") == day) for feed, df in tables.items()}


def extract_business_keys(tables: FeedTables) -> DataFrame:
    """Return `(table_name, load_date, business_key)` for every row across all tables."""
    return union_all(
        df.selectExpr(
            f"'{feed.table}' AS table_name",
            "_load_date AS load_date",
            f"{feed.key} AS business_key",
        )
        for feed, df in tables.items()
    )


def daily_row_counts(tables: FeedTables, count_col: str = "row_count") -> DataFrame:
    """Count rows per `table_name` and `load_date`, omitting days with no rows."""
    return (
        extract_business_keys(tables)
        .groupBy("table_name", "load_date")
        .agg(count("*").alias(count_col))
    )


def build_date_spine(bounds_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Generate one row per `table_name` and `load_date` in a date range.

    `bounds_df` is a single row holding the inclusive bounds `first_day` and `last_day`.
    """
    dates_df = bounds_df.select(
        explode(sequence("first_day", "last_day")).alias("load_date")
    )
    table_names = lit([feed.table for feed in feeds])
    return dates_df.select(explode(table_names).alias("table_name"), "load_date")
