"""Write cleaned copies of all six warehouse tables, usable as `data_dir` by downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    is_valid_utf8,
    lit,
    nullif,
    split,
    when,
)

from feedmill.feeds import Feed, FeedTables
from feedmill.functions.text import is_null_placeholder, scrubbed, trim_whitespace
from feedmill.operators.calendar import daily_row_counts
from feedmill.operators.cells import unpivot_tables, fill_missing_column_stats
from feedmill.sinks.parquet import write_feed_tables
from feedmill.sources.tables import read_feed_tables
from feedmill.workspace import Workspace

CELL_STATES = [
    "already_null",
    "blank_cells",
    "null_word_cells",
    "trimmed_cells",
    "unchanged_cells",
]

_SEPARATOR, _NULL_MARK = "\t", r"\N"


def scrub_table(df: DataFrame, feed: Feed) -> DataFrame:
    """Trim every feed column and replace empty strings and null placeholders with null."""
    return df.withColumns({name: scrubbed(col(name)) for name in feed.columns})


def count_scrub_outcomes(tables: FeedTables) -> DataFrame:
    """Count the cells in each column by scrub outcome."""
    raw, trimmed = col("raw_value"), col("bare")
    state = (
        when(raw.isNull(), "already_null")
        .when(trimmed == "", "blank_cells")
        .when(is_null_placeholder(trimmed), "null_word_cells")
        .when(trimmed != raw, "trimmed_cells")
        .otherwise("unchanged_cells")
    )
    cells = (
        unpivot_tables(tables)
        .withColumn("bare", trim_whitespace(raw))
        .withColumn("state", state)
    )
    counts = (
        cells.groupBy("table_name", "column_name").pivot("state", CELL_STATES).count()
    )
    return fill_missing_column_stats(counts, list(tables), CELL_STATES)


def null_word_scrub(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Write the tables to `scrubbed/` with cells trimmed and null placeholders replaced by null.

    Longer text that merely contains a placeholder is preserved.
    """
    tables = read_feed_tables(spark, data_dir)
    cleaned = {feed: scrub_table(df, feed) for feed, df in tables.items()}
    write_feed_tables(Workspace(spark, workspace_dir), "scrubbed", cleaned)
    return count_scrub_outcomes(tables)


def deduplicate_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate on all feed columns, keeping the earliest loaded row.

    Spark stores an offset and padding for each string column, so packing a row into one
    tab-separated line reduces sort and shuffle size. Rows that would not round-trip through this
    encoding are grouped by their array of cells instead.
    """
    cells = array(*feed.columns)
    text = concat_ws(" ", *feed.columns)
    can_round_trip = (
        is_valid_utf8(text) & ~text.contains(_SEPARATOR) & ~text.contains(_NULL_MARK)
    )
    dedup_keys = {
        "line": when(can_round_trip, array_join(cells, _SEPARATOR, _NULL_MARK)),
        "cells": when(~can_round_trip, cells),
    }
    first_load = expr("min(struct(_load_date, _source_file)) AS first_load")
    deduplicated = df.withColumns(dedup_keys).groupBy(*dedup_keys).agg(first_load)
    columns = (
        coalesce(nullif(col("parts")[i], lit(_NULL_MARK)), col("cells")[i]).alias(name)
        for i, name in enumerate(feed.columns)
    )
    return deduplicated.withColumn("parts", split("line", _SEPARATOR)).select(
        *columns, "first_load.*"
    )


def dedupe_warehouse(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Remove duplicate rows loaded by reruns and write the tables to `deduplicated/`."""
    tables = read_feed_tables(spark, data_dir)
    deduplicated = {feed: deduplicate_rows(df, feed) for feed, df in tables.items()}
    written = write_feed_tables(
        Workspace(spark, workspace_dir), "deduplicated", deduplicated
    )
    return (
        daily_row_counts(tables, "rows_before")
        .join(
            daily_row_counts(written, "rows_after"), ["table_name", "load_date"], "left"
        )
        .fillna(0)
        .selectExpr(
            "* EXCEPT (rows_after)",
            "rows_before - rows_after AS rows_removed",
            "rows_after",
        )
    )
