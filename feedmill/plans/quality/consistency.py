"""Consistency checks: referential integrity, late-arriving data and cross-feed reconciliation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit, lower, struct, to_date

from feedmill.feeds import (
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    TRANSACTIONS,
    Feed,
    FeedTables,
)
from feedmill.functions.dates import read_date, read_instant
from feedmill.functions.numbers import read_amount, read_whole_number
from feedmill.functions.text import scrubbed
from feedmill.operators.frames import skew_safe_join, evaluate_once, union_all
from feedmill.operators.latest import get_latest_records, get_daily_latest_records
from feedmill.sources.tables import read_feed_tables


@dataclass(frozen=True)
class ForeignKey:
    """A column of `child` that references the business key of `parent`."""

    name: str
    child: Feed
    column: str
    parent: Feed


FOREIGN_KEYS = (
    ForeignKey("order_customer", ORDERS, "customer_id", CUSTOMERS),
    ForeignKey("order_product", ORDERS, "product_code", PRODUCTS),
    ForeignKey("inventory_product", INVENTORY, "product_code", PRODUCTS),
    ForeignKey("shipment_order", SHIPMENTS, "order_reference", ORDERS),
)


def check_referential_integrity(
    tables: FeedTables, foreign_keys: tuple[ForeignKey, ...] = FOREIGN_KEYS
) -> DataFrame:
    """Count missing, matched, early and orphaned references per foreign key and load date.

    Both sides are aggregated before the join, so a hot key joins to its parent only once per day.
    """

    def select_keys(foreign_key: ForeignKey, feed: Feed, column: str) -> DataFrame:
        return tables[feed].selectExpr(
            f"'{foreign_key.name}' AS relation",
            f"{column} AS key",
            "_load_date AS load_date",
        )

    child_df = union_all(select_keys(fk, fk.child, fk.column) for fk in foreign_keys)
    child_df = child_df.groupBy("relation", "key", "load_date").agg(
        count("*").alias("times")
    )
    parent_df = union_all(
        select_keys(fk, fk.parent, fk.parent.key) for fk in foreign_keys
    )
    parent_df = parent_df.groupBy("relation", "key").agg(
        F.min("load_date").alias("known_since")
    )
    state_sql = """CASE WHEN coalesce(key, '') = '' THEN 'missing'
                    WHEN known_since <= load_date THEN 'matched'
                    WHEN known_since > load_date THEN 'early'
                    ELSE 'orphan' END"""
    count_exprs = [
        expr(f"sum(if(state = '{state}', times, 0)) AS {state}_count")
        for state in ("missing", "matched", "early", "orphan")
    ]
    classified_df = child_df.join(parent_df, ["relation", "key"], "left").withColumn(
        "state", expr(state_sql)
    )
    return classified_df.groupBy("relation", "load_date").agg(*count_exprs)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that orders, shipments and inventory reference known customers, products and orders."""
    feeds = [feed for fk in FOREIGN_KEYS for feed in (fk.child, fk.parent)]
    return check_referential_integrity(read_feed_tables(spark, data_dir, feeds))


def arrival_lags(tables: FeedTables) -> DataFrame:
    """Count the keys first loaded early, on time or late, per table and event date."""
    event_date_exprs = {
        ORDERS: read_date(col("order_date")),
        TRANSACTIONS: to_date(read_instant(col("timestamp"))),
        SHIPMENTS: read_date(col("ship_date")),
    }
    events_df = union_all(
        evaluate_once(
            tables[feed].filter(f"{feed.key} <> ''"), event_date=date_expr
        ).selectExpr(
            f"'{feed.table}' AS table_name",
            f"{feed.key} AS key",
            "_load_date",
            "event_date",
        )
        for feed, date_expr in event_date_exprs.items()
    )
    first_loads_df = (
        events_df.filter("event_date IS NOT NULL")
        .groupBy("table_name", "key")
        .agg(F.min(struct("_load_date", "event_date")).alias("first"))
        .selectExpr(
            "table_name",
            "first.*",
            "datediff(first._load_date, first.event_date) AS lag",
        )
    )
    return first_loads_df.groupBy("table_name", "event_date").agg(
        expr("count(*) AS key_count"),
        expr("count_if(lag < 0) AS ahead_count"),
        expr("count_if(lag IN (0, 1)) AS on_time_count"),
        expr("count_if(lag > 1) AS late_count"),
        expr("max(_load_date) AS complete_on"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how complete each event date was when first loaded, to help choose backfill ranges."""
    return arrival_lags(
        read_feed_tables(spark, data_dir, [ORDERS, TRANSACTIONS, SHIPMENTS])
    )


def reconcile_shipments(orders_df: DataFrame, shipments_df: DataFrame) -> DataFrame:
    """Reconcile the latest records of both feeds, returning one finding per order in either."""
    latest_orders_df = get_latest_records(orders_df, ORDERS).select(
        "order_id",
        lower(scrubbed(col("status"))).alias("order_status"),
        read_date(col("order_date")).alias("order_date"),
        lit(True).alias("known"),
    )
    shipment_summary_df = (
        get_latest_records(shipments_df, SHIPMENTS)
        .filter("order_reference <> ''")
        .groupBy(col("order_reference").alias("order_id"))
        .agg(
            count("*").alias("parcels"),
            F.min(read_date(col("ship_date"))).alias("first_ship_date"),
        )
    )
    return latest_orders_df.join(shipment_summary_df, "order_id", "full").selectExpr(
        "order_id",
        "order_status",
        "order_date",
        "coalesce(parcels, 0) AS shipment_count",
        "first_ship_date",
        """CASE
             WHEN known IS NULL THEN 'unknown_order'
             WHEN order_status = 'cancelled' AND first_ship_date IS NOT NULL
               THEN 'cancelled_but_shipped'
             WHEN order_status IN ('shipped', 'delivered') AND parcels IS NULL
               THEN 'shipment_absent'
             WHEN first_ship_date < order_date THEN 'shipped_before_order'
             ELSE 'ok'
           END AS finding""",
    )


def order_shipment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order and shipment feeds and flag orders with discrepancies."""
    tables = read_feed_tables(spark, data_dir, [ORDERS, SHIPMENTS])
    return reconcile_shipments(tables[ORDERS], tables[SHIPMENTS])


def build_price_history(catalog_df: DataFrame) -> DataFrame:
    """Return each product's prices, valid from their load date until the next load, if any."""
    next_load_date = lead("_load_date").over(
        Window.partitionBy("product_code").orderBy("_load_date")
    )
    return get_daily_latest_records(catalog_df, PRODUCTS).select(
        col("product_code").alias("priced_product"),
        col("_load_date").alias("valid_from"),
        next_load_date.alias("valid_to"),
        read_amount(col("unit_price")).alias("catalog_price"),
    )


def check_prices(orders_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compare each order's latest record with the catalog price as of its order date."""
    parsed_orders_df = get_latest_records(orders_df, ORDERS).select(
        "order_id",
        "product_code",
        read_date(col("order_date")).alias("order_date"),
        read_whole_number(col("quantity")).alias("quantity"),
        read_amount(col("unit_price")).alias("unit_price"),
        read_amount(col("total_amount")).alias("total_amount"),
    )
    as_of_condition = expr(
        """product_code = priced_product
           AND order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)"""
    )
    return skew_safe_join(
        parsed_orders_df, build_price_history(catalog_df), as_of_condition, "left"
    ).selectExpr(
        *parsed_orders_df.columns,
        "catalog_price",
        "unit_price = catalog_price AS price_matches",
        "quantity * unit_price = total_amount AS total_matches",
    )


def order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order's total, and its unit price against the catalog as of the order date."""
    tables = read_feed_tables(spark, data_dir, [ORDERS, PRODUCTS])
    return check_prices(tables[ORDERS], tables[PRODUCTS])
