"""Upsert orders into a current-state table with one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, isnull, lit

from feedmill.feeds import ORDERS
from feedmill.functions.text import scrubbed
from feedmill.operators.frames import cached, union_all
from feedmill.operators.latest import max_row_per_key
from feedmill.sinks.parquet import schema_to_ddl, unhandled_files, write_output
from feedmill.sinks.versioned import CurrentStateTable
from feedmill.sources.feed_files import (
    feed_select_exprs,
    parse_files,
    read_feed_files,
    explode_records,
    structure_error,
)
from feedmill.sources.tables import read_table
from feedmill.sources.typed_records import COLUMN_PARSERS
from feedmill.workspace import Workspace

# Historical rows have no `_modified_at`, so delivered records take precedence on the same load date.
_PRECEDENCE = [
    "_load_date",
    "_modified_at",
    "_file_id",
    "_record_no",
    "_source_file",
    "_raw_order_id",
    *ORDERS.columns[1:],
]


def parse_order_files(files: DataFrame) -> DataFrame:
    """Parse well-formed order files into the orders schema, dropping filler records."""
    records = explode_records(parse_files(files).filter("verdict = 'valid'"))
    return records.filter(isnull(structure_error())).selectExpr(
        *feed_select_exprs(ORDERS),
        "_load_date",
        "_source_file",
        "modified_at AS _modified_at",
        "file_id AS _file_id",
        "record_no AS _record_no",
        "false AS _in_history",
    )


def _deduplicate_by_precedence(rows: DataFrame, keys: list[str]) -> DataFrame:
    return max_row_per_key(
        rows, keys, _PRECEDENCE, bool_or("_in_history").alias("_in_history")
    )


def merge_orders(
    history: DataFrame, files: DataFrame, workspace: Workspace
) -> DataFrame:
    """Merge order files into the current orders table, seeded from `history`, and return it."""
    updates = parse_order_files(files)
    schema = f"{schema_to_ddl(updates)}, _raw_order_id string"
    table = CurrentStateTable(workspace, f"current/{ORDERS.table}", schema, ORDERS.key)
    version = table.next_version()
    if version == 0:
        updates = union_all([updates, history.withColumn("_in_history", lit(True))])
    order_id = col(ORDERS.key)
    rows = updates.withColumns(
        {"_raw_order_id": order_id, ORDERS.key: scrubbed(order_id)}
    )
    with cached(rows):
        write_output(
            workspace, "quarantine/keyless_orders", rows.filter(order_id.isNull())
        )
        table.upsert(
            version, rows.filter(order_id.isNotNull()), _deduplicate_by_precedence
        )
    return table.read()


def upsert_orders(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Upsert delivered order files, keeping the latest row for each order.

    The table `current/vendor_a_orders` keeps all columns and stays readable if the job fails.
    `action` marks each order as inserted, updated or kept relative to the append-only history.
    """
    workspace = Workspace(spark, workspace_dir)
    files = read_feed_files(spark, data_dir, feed=ORDERS)
    with unhandled_files(workspace, "upsert_orders", files) as new_files:
        current = merge_orders(
            read_table(spark, data_dir, ORDERS.table), new_files, workspace
        )
    output_columns = [
        "customer_id",
        "product_code",
        "quantity",
        "total_amount",
        "order_date",
        "status",
    ]
    return current.select(
        ORDERS.key,
        *(
            COLUMN_PARSERS[ORDERS].get(name, scrubbed)(col(name)).alias(name)
            for name in output_columns
        ),
        "_load_date",
        "_source_file",
        expr("""CASE WHEN NOT _in_history THEN 'inserted'
                    WHEN _file_id IS NOT NULL THEN 'updated'
                    ELSE 'kept' END AS action"""),
    )
