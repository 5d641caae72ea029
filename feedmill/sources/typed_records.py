"""Parse the feeds' string columns into their declared types."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform

from feedmill.feeds import (
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    TRANSACTIONS,
    Feed,
)
from feedmill.functions.dates import read_date, read_instant
from feedmill.functions.numbers import (
    read_amount,
    read_boolean,
    read_measure,
    read_whole_number,
)
from feedmill.functions.phones import standard_phone
from feedmill.functions.text import scrubbed
from feedmill.sources.feed_files import feed_select_exprs

# Columns not listed here remain strings.
COLUMN_PARSERS: dict[Feed, dict[str, Callable[[Column], Column]]] = {
    ORDERS: {
        "phone": standard_phone,
        "quantity": read_whole_number,
        "unit_price": read_amount,
        "total_amount": read_amount,
        "order_date": read_date,
        "ship_date": read_date,
    },
    INVENTORY: {
        "quantity_on_hand": read_whole_number,
        "quantity_reserved": read_whole_number,
        "counted_at": read_instant,
    },
    TRANSACTIONS: {"amount": read_amount, "timestamp": read_instant},
    SHIPMENTS: {
        "ship_date": read_date,
        "delivery_date": read_date,
        "weight_lbs": read_measure,
    },
    CUSTOMERS: {
        "phone": standard_phone,
        "created_date": read_date,
        "last_order_date": read_date,
        "total_orders": read_whole_number,
        "lifetime_value": read_amount,
    },
    PRODUCTS: {
        "unit_price": read_amount,
        "cost": read_amount,
        "weight_lbs": read_measure,
        "active": read_boolean,
        "min_order_qty": read_whole_number,
        "lead_time_days": read_whole_number,
        "last_updated": read_date,
    },
}


def to_typed_rows(
    records: DataFrame,
    feed: Feed,
    id_columns: Sequence[str],
    lineage_columns: Sequence[str],
) -> DataFrame:
    """Select `id_columns`, the feed's scrubbed and typed columns, then `lineage_columns`.

    Unparseable values become null and their rows are kept. The `timestamp` field is renamed to
    `transaction_at` because it is a reserved word in most databases.
    """
    return (
        records.withColumn("cells", transform("cells", scrubbed))
        .selectExpr(*id_columns, *feed_select_exprs(feed), *lineage_columns)
        .withColumns(
            {name: parser(col(name)) for name, parser in COLUMN_PARSERS[feed].items()}
        )
        .withColumnRenamed("timestamp", "transaction_at")
    )
