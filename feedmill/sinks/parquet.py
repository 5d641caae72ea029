"""Append-only tables and batch writers backed by plain Parquet files."""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedmill.feeds import FeedTables
from feedmill.functions.text import quote_identifier
from feedmill.operators.frames import (
    cached,
    filter_by_keys,
    create_literal_df,
    run_together,
)
from feedmill.sources.tables import read_feed_tables
from feedmill.workspace import Workspace


def partitioned_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a partitioned writer, rebalanced to avoid small files and split skewed partitions."""
    return rows.hint("rebalance", *columns).write.partitionBy(*columns)


def schema_to_ddl(rows: DataFrame) -> str:
    """Return a DataFrame's schema as DDL, with every column nullable as it is in Parquet."""
    return ", ".join(f"{quote_identifier(name)} {dtype}" for name, dtype in rows.dtypes)


class AppendTable:
    """A workspace table with idempotent, key-based appends.

    Rows whose key already exists are skipped, so a rerun completes an interrupted write without
    adding duplicates. If the table is partitioned by `day`, a key must always map to the same day.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        keys: Sequence[str],
        day: str | None = None,
    ):
        self._workspace = workspace
        self._schema = schema
        self._keys = list(keys)
        self._day = day
        self.path = workspace.path(name)

    def exists(self) -> bool:
        return self._workspace.storage.exists(self.path)

    def read(self) -> DataFrame:
        """Read the table (empty if not yet written). The `day` partition column comes last."""
        spark = self._workspace.spark
        if not self.exists():
            return create_literal_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(self.path)

    def append_new(self, rows: DataFrame) -> None:
        if not self.exists():
            self._append(rows)
            return
        with cached(rows):
            self._append(self.absent(rows))

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, pruning files by their min/max range."""
        if not self.exists():
            return rows
        column = self._day or self._keys[0]
        lower, upper = rows.agg(F.min(column), F.max(column)).first()
        existing_keys = (
            self.read().filter(col(column).between(lower, upper)).select(*self._keys)
        )
        return rows.join(existing_keys, self._keys, "left_anti")

    def _append(self, rows: DataFrame) -> None:
        partition_columns = [self._day] if self._day else []
        # With the default attempt ID, the commit would include task files left by a killed run.
        options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        partitioned_writer(rows, *partition_columns).options(**options).mode(
            "append"
        ).parquet(self.path)


def append_new(
    workspace: Workspace,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    day: str | None = None,
) -> AppendTable:
    """Append rows with new keys and return the table, taking its schema from `rows`."""
    table = AppendTable(workspace, name, schema_to_ddl(rows), keys, day)
    table.append_new(rows)
    return table


def filter_new_rows(
    workspace: Workspace,
    rows: DataFrame,
    key: str,
    *table_names: str,
    arrival: str | None = None,
) -> DataFrame:
    """Filter out rows whose `key` exists in any of the tables, to avoid parsing them again.

    Only the key is read for rows that precede the first new row by `arrival` (default: `key`).
    """
    tables = [
        AppendTable(workspace, name, f"{key} bigint", [key]) for name in table_names
    ]
    if not any(table.exists() for table in tables):
        return rows
    new_rows = reduce(lambda acc, table: table.absent(acc), tables, rows)
    return filter_by_keys(rows, new_rows, key, arrival or key)


@contextmanager
def unhandled_files(
    workspace: Workspace, job: str, files: DataFrame
) -> Iterator[DataFrame]:
    """Yield a job's unprocessed files and mark them as processed if the block succeeds."""
    new_files = filter_new_rows(
        workspace, files, "file_id", f"state/handled/{job}", arrival="modified_at"
    )
    yield new_files
    append_new(
        workspace, f"state/handled/{job}", new_files.select("file_id"), ["file_id"]
    )


def write_batch(
    workspace: Workspace,
    name: str,
    rows: DataFrame,
    batch_id: str | int,
    column: str = "_batch",
) -> None:
    """Write rows to a table's `batch_id` partition, overwriting any previous attempt."""
    writer = (
        rows.withColumn(column, lit(batch_id))
        .write.partitionBy(column)
        .mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(workspace.path(name))


def write_output(workspace: Workspace, name: str, rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a new workspace directory and read it back."""
    output_dir = workspace.new_output(name)
    rows.write.parquet(output_dir)
    return workspace.spark.read.schema(schema_to_ddl(rows)).parquet(output_dir)


def write_feed_tables(
    workspace: Workspace, name: str, tables: FeedTables
) -> FeedTables:
    """Write warehouse tables to a new data directory in the workspace and read them back."""
    spark = workspace.spark
    output_dir = workspace.new_output(name)
    writes = [
        partial(rows.write.parquet, f"{output_dir}/{f.table}")
        for f, rows in tables.items()
    ]
    run_together(spark, writes)
    return read_feed_tables(spark, output_dir, tables)
