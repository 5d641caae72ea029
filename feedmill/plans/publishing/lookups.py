"""Download lookup files that other teams publish to the lake and use them to enrich orders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from feedmill.functions.text import scrubbed
from feedmill.operators.frames import skew_safe_join, create_literal_df, union_all
from feedmill.operators.latest import get_latest_records
from feedmill.sinks.csv import CSV_OPTIONS
from feedmill.sinks.outbox import Outbox
from feedmill.sources.folders import copy_files, list_files
from feedmill.sources.tables import read_table
from feedmill.storage import Storage, escape_glob
from feedmill.workspace import Workspace

log = logging.getLogger(__name__)

_READER_OPTIONS = {
    "json": {},
    # Read only unquoted empty fields as null; the default `nullValue` also matches quoted ones.
    "csv": CSV_OPTIONS
    | {
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "nullValue": "\uffff",
    },
}


def download(spark: SparkSession, prefix: str, destination: str) -> tuple[int, int]:
    """Copy new and changed files, except `.tmp`; return the copied and destination file counts."""
    if not Storage(spark, prefix).exists(prefix):
        raise FileNotFoundError(f"The lake has no prefix {prefix}")
    target_df = list_files(spark, destination).toDF("path", "held_bytes", "held_since")
    source_df = list_files(spark, prefix).filter("NOT endswith(path, '.tmp')")
    files_df = source_df.join(target_df, "path", "full")
    needs_copy = "size_bytes <> coalesce(held_bytes, -1) OR modified_at > held_since"
    return (
        copy_files(files_df.filter(needs_copy), prefix, destination),
        files_df.count(),
    )


def read_lookup(spark: SparkSession, lookup_dir: str, feed: Feed) -> DataFrame:
    """Read and clean a feed's CSV and JSON Lines files, returning the latest record per key.

    Reads the files under `lookup_dir` whose path starts with the feed's file prefix. A truncated
    file or a schema mismatch fails the read.
    """
    dfs = [create_literal_df(spark, feed.schema)]
    if paths := Storage(spark, lookup_dir).find(lookup_dir, f"{feed.file_prefix}*"):
        for file_format, options in _READER_OPTIONS.items():
            reader = spark.read.options(
                **options,
                mode="FAILFAST",
                recursiveFileLookup=True,
                pathGlobFilter=f"*.{file_format}",
            )
            dfs.append(
                reader.load(list(map(escape_glob, paths)), file_format, feed.schema)
            )
    cleaned_columns = {name: scrubbed(col(name)) for name in feed.columns}
    return get_latest_records(union_all(dfs).withColumns(cleaned_columns), feed)


def enrich_orders(
    orders_df: DataFrame, products_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Left join product and customer attributes onto orders, leaving nulls where unmatched."""
    join_keys = [scrubbed(col(key)).alias(key) for key in (PRODUCTS.key, CUSTOMERS.key)]
    products_df = products_df.selectExpr(
        PRODUCTS.key, "true AS has_product", "name", "category"
    )
    customers_df = customers_df.selectExpr(
        CUSTOMERS.key, "true AS has_customer", "segment", "country"
    )
    joined_df = skew_safe_join(
        orders_df.select("order_id", "_load_date", *join_keys),
        products_df,
        [PRODUCTS.key],
        "left",
    )
    return skew_safe_join(joined_df, customers_df, [CUSTOMERS.key], "left").selectExpr(
        "order_id",
        "_load_date",
        "product_code",
        "customer_id",
        "has_product IS NOT NULL AS product_found",
        "name AS product_name",
        "category",
        "has_customer IS NOT NULL AS customer_found",
        "segment",
        "country",
    )


def lake_lookup_enrichment(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    prefix: str,
    destination: str | None = None,
) -> DataFrame:
    """Download the lake's lookup files and enrich orders with product and customer attributes.

    New and changed files under `prefix` are copied to `destination`, by default `input/lookups` in
    the workspace, and lookups are read only from there. No order is dropped or duplicated.
    """
    workspace = Workspace(spark, workspace_dir)
    destination = destination or workspace.path("input/lookups")
    with Outbox(workspace, "lookups").critical_on_failure(f"Download of {prefix}"):
        copied_count, total_count = download(spark, prefix, destination)
    log.info("Copied %d files; %s now holds %d", copied_count, destination, total_count)
    lookup_dfs = (
        read_lookup(spark, destination, feed) for feed in (PRODUCTS, CUSTOMERS)
    )
    return enrich_orders(read_table(spark, data_dir, ORDERS.table), *lookup_dfs)
