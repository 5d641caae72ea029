"""Ingest a schemaless JSON feed with schema evolution, adding columns as new keys appear."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
)

from feedmill.feeds import INVENTORY
from feedmill.operators.frames import (
    cached,
    evaluate_once,
    materialize_as_table,
    union_all,
)
from feedmill.session import clone_session
from feedmill.sinks.files import Quarantine
from feedmill.sinks.parquet import AppendTable, append_new, unhandled_files
from feedmill.sources.feed_files import parse_files, read_feed_files, explode_records
from feedmill.workspace import Workspace

_METADATA_COLUMNS = ["_load_date", "_source_file", "_file_id", "_record_no"]


def keys_to_column_names(keys: list[str]) -> list[str]:
    """Map JSON keys to column names, suffixing empty or reserved keys with `_` until unique."""
    used_names = {"", *_METADATA_COLUMNS, *keys}
    names = []
    for key in keys:
        name = key
        if not key or key in _METADATA_COLUMNS:
            while name in used_names:
                name += "_"
        names.append(name)
    return names


def _key_history(workspace: Workspace, table: str) -> AppendTable:
    """Return the table of non-null counts per file and key. A null key holds the file's row count."""
    schema = "file_id bigint, _load_date date, key string, filled bigint"
    return AppendTable(workspace, f"{table}_keys", schema, ["file_id"])


def _key_counts(records: DataFrame) -> DataFrame:
    file_columns = ["file_id", "_load_date"]
    key_values = records.selectExpr(
        *file_columns, "inline(arrays_zip(names, cells)) AS (key, cell)"
    )
    with_row_markers = union_all(
        [key_values, records.selectExpr(*file_columns, "'' AS cell")]
    )
    return with_row_markers.groupBy(*file_columns, "key").agg(
        count("cell").alias("filled")
    )


def _pivot_to_columns(records: DataFrame, keys: list[str]) -> DataFrame:
    null_map = from_json(lit(json.dumps(dict.fromkeys(keys))), "map<string, string>")
    value_map = map_zip_with(
        null_map, map_from_arrays("names", "cells"), lambda k, _, v: v
    )
    lineage_columns = ["_load_date", "_source_file", "file_id", "record_no"]
    with_values = evaluate_once(records, ordered=map_values(value_map))
    rows = with_values.selectExpr(
        *(f"ordered[{i}]" for i in range(len(keys))), *lineage_columns
    )
    return rows.toDF(*keys_to_column_names(keys), *_METADATA_COLUMNS)


def ingest_evolving(files: DataFrame, workspace: Workspace, table: str) -> None:
    """Append routed JSON files to a table of string columns. Requires a case-sensitive session.

    Each load writes only the columns present in its files, so one very wide file does not slow
    down later loads. Read the table with `mergeSchema` to get all columns.
    """
    with unhandled_files(workspace, table, files) as new_files, cached(
        parse_files(new_files)
    ) as parsed:
        Quarantine(workspace).hold(parsed.filter("verdict <> 'valid'"))
        records = explode_records(parsed.filter("verdict = 'valid'"))
        counts = materialize_as_table(_key_counts(records))
        keys = sorted(
            row.key for row in counts.select("key").dropna().distinct().collect()
        )
        rows = _pivot_to_columns(records, keys)
        append_new(workspace, table, rows, ["_file_id", "_record_no"], "_load_date")
        _key_history(workspace, table).append_new(counts)


def describe_columns(workspace: Workspace, table: str) -> DataFrame:
    """Return each column's first and last seen dates and null counts without scanning the table."""
    history = _key_history(workspace, table).read()
    (row_count,) = history.filter("key IS NULL").agg(F.sum("filled")).first()
    per_key = history.filter("key IS NOT NULL").groupBy(col("key").alias("column_name"))
    return per_key.agg(
        F.min("_load_date").alias("first_seen"),
        F.max("_load_date").alias("last_seen"),
        count("*").alias("file_count"),
        F.sum("filled").alias("filled_rows"),
        ((row_count or 0) - F.sum("filled")).alias("null_rows"),
    )


def ingest_inventory_evolving(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Load the inventory feed into `evolving/vendor_a_inventory`, whatever keys it sends.

    Rows loaded before a column appeared read as null in it. The result tells when each column was
    seen and how well it is filled.
    """
    workspace = Workspace(spark, workspace_dir)
    table = f"evolving/{INVENTORY.table}"
    # Keys that differ only in case are different columns.
    case_sensitive_spark = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    files = read_feed_files(case_sensitive_spark, data_dir, ["json"], INVENTORY)
    ingest_evolving(files, Workspace(case_sensitive_spark, workspace.root), table)
    return describe_columns(workspace, table)
