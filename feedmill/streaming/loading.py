"""Incremental loading of files and rows, as an alternative to the nightly batch load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedmill.feeds import FEEDS, TRANSACTIONS
from feedmill.functions.dates import read_instant
from feedmill.functions.numbers import read_amount
from feedmill.functions.text import is_missing
from feedmill.operators.frames import repartition_if_small, union_all
from feedmill.operators.latest import max_row_per_key, recency_columns
from feedmill.plans.loading.staging import load_new_files
from feedmill.sinks.parquet import write_batch
from feedmill.sinks.versioned import CurrentStateTable
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.feed_files import filter_feed_files
from feedmill.sources.tables import stream_table
from feedmill.streaming.runner import catch_up
from feedmill.workspace import Workspace

_SYNC = "sync"


def incremental_sync(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Load each newly delivered file exactly once, regardless of its timestamp.

    Loaded files are archived and the rest are quarantined for retry. Returns every warehouse row
    that originated from a delivered file.
    """
    workspace = Workspace(spark, workspace_dir)
    warehouse = Warehouse(workspace)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_new_files(
            repartition_if_small(filter_feed_files(batch_df)),
            workspace,
            warehouse,
            _SYNC,
        )

    catch_up(
        stream_table(spark, data_dir, "landed_files"), workspace, _SYNC, load_batch
    )
    warehouse_rows = union_all(
        warehouse.table(feed, with_origin=True).selectExpr(
            "_file_id AS file_id",
            "_record_no AS record_no",
            f"'{feed.table}' AS target_table",
            "_record_key AS record_key",
            "_load_date",
            "_source_file",
        )
        for feed in FEEDS
    )
    return warehouse_rows.filter("file_id IS NOT NULL")


def _get_latest_transactions(rows: DataFrame, keys: list[str]) -> DataFrame:
    first_load_date = F.min("first_load_date").alias("first_load_date")
    return max_row_per_key(rows, keys, recency_columns(TRANSACTIONS), first_load_date)


def stream_transaction_upsert(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Upsert the latest row for each transaction into `current/vendor_b_transactions`.

    A late-arriving older row never overwrites a newer one. Rows with a missing key are quarantined.
    """
    workspace = Workspace(spark, workspace_dir)
    schema = f"{TRANSACTIONS.schema}, first_load_date date"
    table = CurrentStateTable(
        workspace, f"current/{TRANSACTIONS.table}", schema, TRANSACTIONS.key
    )
    is_key_missing = is_missing(col(TRANSACTIONS.key))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            workspace,
            "quarantine/keyless_transactions",
            batch_df.filter(is_key_missing),
            batch_id,
        )
        valid_df = batch_df.filter(~is_key_missing).withColumn(
            "first_load_date", col("_load_date")
        )
        table.upsert(batch_id, valid_df, _get_latest_transactions)

    catch_up(
        stream_table(spark, data_dir, TRANSACTIONS.table),
        workspace,
        "transactions",
        upsert_batch,
    )
    return table.read().select(
        "transaction_id",
        "account_id",
        "transaction_type",
        read_amount(col("amount")).alias("amount"),
        "currency",
        read_instant(col("timestamp")).alias("transaction_at"),
        "status",
        "_load_date",
        "first_load_date",
    )
