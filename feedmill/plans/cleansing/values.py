"""Jobs that map raw values to their normalised form. All are row-wise and need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws

from feedmill.feeds import CUSTOMERS, ORDERS, SHIPMENTS, TRANSACTIONS, Feed
from feedmill.functions.dates import DATE_FORMAT_PATTERNS, parse_date_with_format
from feedmill.functions.numbers import read_amount
from feedmill.functions.phones import classify_phone, standard_phone
from feedmill.functions.text import count_untransliterable_chars, scrubbed, to_ascii
from feedmill.operators.cells import unpivot_tables
from feedmill.sources.tables import read_feed_tables, read_table

PHONE_COLUMNS = {ORDERS: ["phone"], CUSTOMERS: ["phone"]}
AMOUNT_COLUMNS = {
    ORDERS: ["total_amount"],
    TRANSACTIONS: ["amount"],
    CUSTOMERS: ["lifetime_value"],
}
DATE_COLUMNS = {
    ORDERS: ["order_date", "ship_date"],
    SHIPMENTS: ["ship_date", "delivery_date"],
    CUSTOMERS: ["created_date", "last_order_date"],
}
NAME_COLUMNS = ["first_name", "last_name", "company", "city"]


def _read_scrubbed_cells(
    spark: SparkSession, data_dir: str, columns: dict[Feed, list[str]]
) -> DataFrame:
    cells = unpivot_tables(read_feed_tables(spark, data_dir, columns), columns)
    return cells.withColumn("text", scrubbed(col("raw_value")))


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise order and customer phone numbers to +1 format and flag those that do not fit."""
    phones = _read_scrubbed_cells(spark, data_dir, PHONE_COLUMNS).select(
        "table_name",
        "record_key",
        col("raw_value").alias("raw_phone"),
        standard_phone(col("text")).alias("phone"),
    )
    return phones.withColumn("kind", classify_phone(col("phone")))


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts with currency symbols, separators or accounting negatives as exact decimals."""
    cells = _read_scrubbed_cells(spark, data_dir, AMOUNT_COLUMNS)
    return cells.withColumn("amount", read_amount(col("text"))).selectExpr(
        "table_name",
        "record_key",
        "raw_value",
        "amount",
        "if(text IS NULL, 'missing', if(amount IS NULL, 'unreadable', 'ok')) AS state",
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vendors' mixed date formats and flag dates with ambiguous day/month order."""
    dates_by_format = {
        fmt: parse_date_with_format(col("text"), fmt) for fmt in DATE_FORMAT_PATTERNS
    }
    format_cases = " ".join(
        f"WHEN `{fmt}` IS NOT NULL THEN '{fmt}'" for fmt in DATE_FORMAT_PATTERNS
    )
    return (
        _read_scrubbed_cells(spark, data_dir, DATE_COLUMNS)
        .withColumns(dates_by_format)
        .withColumn("parsed_date", coalesce(*DATE_FORMAT_PATTERNS))
        .selectExpr(
            "table_name",
            "column_name",
            "record_key",
            "raw_value",
            "parsed_date",
            f"CASE WHEN text IS NULL THEN 'missing' {format_cases} ELSE 'unreadable' END AS layout",
            "coalesce(`M/d/yyyy` <> `d/M/yyyy`, false) AS ambiguous",
        )
    )


def transliterate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate customer names, companies and cities for ASCII-only systems."""
    return read_table(spark, data_dir, CUSTOMERS.table).select(
        "customer_id",
        "_load_date",
        *(to_ascii(col(name)).alias(name) for name in NAME_COLUMNS),
        count_untransliterable_chars(concat_ws("", *NAME_COLUMNS)).alias(
            "lost_characters"
        ),
    )
