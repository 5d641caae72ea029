"""Definitions of the six vendor feeds and their target warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Feed:
    """A feed's target table, file name prefix and string columns (business key first)."""

    table: str
    file_prefix: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> str:
        """The table's DDL schema: the feed columns, followed by load date and source file."""
        columns_ddl = ", ".join(f"`{name}` string" for name in self.columns)
        return f"{columns_ddl}, _load_date date, _source_file string"


def _split_column_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


ORDERS = Feed(
    table="vendor_a_orders",
    file_prefix="vendor-a_orders",
    columns=_split_column_names(
        """order_id customer_id customer_name email phone product_code quantity unit_price
        total_amount order_date ship_date status payment_method shipping_address notes"""
    ),
)
INVENTORY = Feed(
    table="vendor_a_inventory",
    file_prefix="vendor-a_inventory",
    columns=_split_column_names(
        "product_code warehouse quantity_on_hand quantity_reserved counted_at"
    ),
)
TRANSACTIONS = Feed(
    table="vendor_b_transactions",
    file_prefix="vendor-b_transactions",
    columns=_split_column_names(
        """transaction_id account_id transaction_type amount currency timestamp merchant_name
        category status reference_number"""
    ),
)
SHIPMENTS = Feed(
    table="vendor_c_shipments",
    file_prefix="vendor-c_shipments",
    columns=_split_column_names(
        """shipment_id order_reference tracking_number carrier ship_date delivery_date
        origin_warehouse destination_address weight_lbs dimensions status special_instructions"""
    ),
)
CUSTOMERS = Feed(
    table="customer_data",
    file_prefix="customer_",
    columns=_split_column_names(
        """customer_id first_name last_name email phone company address city state zip country
        created_date last_order_date total_orders lifetime_value segment"""
    ),
)
PRODUCTS = Feed(
    table="product_catalog",
    file_prefix="product_",
    columns=_split_column_names(
        """product_code name category subcategory unit_price cost weight_lbs dimensions supplier
        sku active min_order_qty lead_time_days last_updated"""
    ),
)

FEEDS = (ORDERS, INVENTORY, TRANSACTIONS, SHIPMENTS, CUSTOMERS, PRODUCTS)

FeedTables = Mapping[Feed, DataFrame]


def get_feed_by_table(table: str) -> Feed:
    """Return the feed whose target table is `table`."""
    for feed in FEEDS:
        if feed.table == table:
            return feed
    raise ValueError(
        f"Unknown table {table!r}; choose from {[feed.table for feed in FEEDS]}"
    )


def filter_feeds(table_filter: str | None) -> list[Feed]:
    """Return feeds whose table name contains any comma-separated term, or all if none is given."""
    terms = [term.strip() for term in (table_filter or "").split(",") if term.strip()]
    return [
        feed for feed in FEEDS if not terms or any(term in feed.table for term in terms)
    ]
