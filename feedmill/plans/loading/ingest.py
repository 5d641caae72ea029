"""Ingest a feed's delivered files into a typed, cleaned table.

Each job parses the feed's CSV and JSON files against its declared schema and appends the records to
`typed/<table>`, partitioned by load date. Malformed JSON files, filler records and records with the
wrong field count go to `quarantine/<table>` with a reason. A rerun parses only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.feeds import (
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    TRANSACTIONS,
    Feed,
)
from feedmill.operators.frames import cached, union_all
from feedmill.sinks.parquet import append_new, unhandled_files
from feedmill.sources.feed_files import (
    parse_files,
    read_feed_files,
    explode_records,
    structure_error,
)
from feedmill.sources.typed_records import to_typed_rows
from feedmill.workspace import Workspace

_RECORD_KEY = ["file_id", "record_no"]
_LINEAGE_COLUMNS = ["_load_date", "_source_file"]


def ingest_files(files: DataFrame, feed: Feed, workspace: Workspace) -> DataFrame:
    """Append a feed's routed files to its typed table and return the table."""
    with (
        unhandled_files(workspace, f"ingest_{feed.table}", files) as new_files,
        cached(parse_files(new_files)) as parsed,
    ):
        records = explode_records(parsed).withColumn("reason", structure_error())
        bad_records = records.filter("reason IS NOT NULL").selectExpr(
            *_RECORD_KEY, *_LINEAGE_COLUMNS, "reason", "raw_line AS raw_text"
        )
        # Record numbers start at 1, so 0 means the entire file is quarantined.
        bad_files = parsed.filter("verdict IN ('empty', 'invalid_json')").selectExpr(
            "file_id",
            "0L AS record_no",
            *_LINEAGE_COLUMNS,
            "verdict AS reason",
            "content AS raw_text",
        )
        quarantined = union_all([bad_records, bad_files])
        append_new(workspace, f"quarantine/{feed.table}", quarantined, _RECORD_KEY)
        rows = to_typed_rows(
            records.filter("reason IS NULL"), feed, _RECORD_KEY, _LINEAGE_COLUMNS
        )
        table = append_new(
            workspace, f"typed/{feed.table}", rows, _RECORD_KEY, "_load_date"
        )
    return table.read().selectExpr(*rows.columns)


def _ingest(
    feed: Feed, spark: SparkSession, data_dir: str, workspace_dir: str | None
) -> DataFrame:
    files = read_feed_files(spark, data_dir, feed=feed)
    return ingest_files(files, feed, Workspace(spark, workspace_dir))


def ingest_orders(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Ingest order files into a typed table with decimal amounts and normalised phone numbers."""
    return _ingest(ORDERS, spark, data_dir, workspace_dir)


def ingest_transactions(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Ingest transaction files into a typed table with decimal amounts and UTC timestamps."""
    return _ingest(TRANSACTIONS, spark, data_dir, workspace_dir)


def ingest_shipments(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Ingest shipment files into a typed table, parsing day-month-year dates."""
    return _ingest(SHIPMENTS, spark, data_dir, workspace_dir)


def ingest_customers(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Ingest customer files into a typed table, preserving leading zeros in zip codes."""
    return _ingest(CUSTOMERS, spark, data_dir, workspace_dir)


def ingest_products(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Ingest catalogue files into a typed product table."""
    return _ingest(PRODUCTS, spark, data_dir, workspace_dir)


def ingest_inventory(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Ingest the declared columns of inventory files into a typed table."""
    return _ingest(INVENTORY, spark, data_dir, workspace_dir)
