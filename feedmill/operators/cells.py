"""Unpivot tables to long format so that a single expression can be applied to all columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feedmill.feeds import Feed, FeedTables
from feedmill.operators.frames import create_literal_df, union_all


def unpivot_tables(
    tables: FeedTables, columns: Mapping[Feed, Sequence[str]] | None = None
) -> DataFrame:
    """Unpivot the selected columns into `(table_name, column_name, record_key, raw_value)` rows.

    Defaults to all columns declared by each feed.
    """

    def unpivot_table(feed: Feed, column_names: Sequence[str]) -> DataFrame:
        stack_args = ", ".join(f"'{name}', `{name}`" for name in column_names)
        return tables[feed].selectExpr(
            f"'{feed.table}' AS table_name",
            f"{feed.key} AS record_key",
            f"stack({len(column_names)}, {stack_args}) AS (column_name, raw_value)",
        )

    columns_by_feed = columns or {feed: feed.columns for feed in tables}
    return union_all(
        unpivot_table(feed, column_names)
        for feed, column_names in columns_by_feed.items()
    )


def fill_missing_column_stats(
    stats_df: DataFrame, feeds: Sequence[Feed], count_cols: Sequence[str]
) -> DataFrame:
    """Add statistics rows for the columns of empty tables, with `count_cols` set to 0."""
    table_columns = [(feed.table, column) for feed in feeds for column in feed.columns]
    columns_df = create_literal_df(
        stats_df.sparkSession, "table_name string, column_name string", table_columns
    )
    return columns_df.join(stats_df, ["table_name", "column_name"], "left").fillna(
        0, list(count_cols)
    )
