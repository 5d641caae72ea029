"""End-to-end load of the legacy vendor's fixed-width files into the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull

from feedmill.feeds import ORDERS
from feedmill.functions.dates import read_date
from feedmill.functions.numbers import read_amount
from feedmill.operators.frames import skew_safe_join, union_all
from feedmill.plans.conversion.legacy_orders import ORDER_LAYOUT, convert_new_files
from feedmill.plans.intake.pickup import DailyFileCollector
from feedmill.plans.loading.staging import load_new_files
from feedmill.sinks.files import converted_files
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.feed_files import CONVERTED_FOLDER, route_files
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace

_DELIVERY_KEY = ["_load_date", "_source_file"]


def _summarise_loaded_deliveries(files: DataFrame, orders: DataFrame) -> DataFrame:
    """Return file counts and order metrics per load date and file name, plus daily row totals."""
    columns = ["total_amount" if name == "amount" else name for name in ORDER_LAYOUT]
    loaded_rows = orders.join(
        files.selectExpr("file_id AS _file_id"), "_file_id", "left_semi"
    ).select(
        *_DELIVERY_KEY,
        sum(isnull(name).cast("int") for name in columns).alias("nulls"),
        read_amount(col("total_amount")).cast("decimal(38,2)").alias("amount"),
        read_date(col("order_date")).alias("ordered_on"),
    )
    deliveries = (
        union_all([files.select(*_DELIVERY_KEY, "file_id"), loaded_rows])
        .groupBy(*_DELIVERY_KEY)
        .agg(
            expr("count(file_id) AS deliveries"),
            expr("count(nulls) AS rows_loaded"),
            expr("coalesce(sum(nulls), 0) AS null_cells"),
            expr("sum(amount) AS amount_total"),
            expr("max(ordered_on) AS last_order_date"),
        )
    )
    daily_counts = orders.groupBy("_load_date").agg(count("*").alias("rows_after"))
    return skew_safe_join(deliveries, daily_counts, ["_load_date"], "left").fillna(
        {"rows_after": 0}
    )


def legacy_orders_load(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Convert fixed-width order files, collect them, and append them to the orders table.

    Converted files are validated, cleaned and archived like any CSV feed, with `amount` mapped to
    `total_amount`. Each delivery is loaded once, by whichever job processes it first. Returns a
    summary of the loaded rows per load date and file name.
    """
    workspace = Workspace(spark, workspace_dir)
    warehouse = Warehouse(workspace).start_from(data_dir)
    convert_new_files(workspace, read_table(spark, data_dir, "landed_files"))
    collector = DailyFileCollector(workspace, "converted_pickups")
    collector.collect(converted_files(workspace).read())
    collected = route_files(
        collector.input_area.read().filter(col("folder") == CONVERTED_FOLDER)
    )
    load_new_files(collected, workspace, warehouse, "legacy")
    return _summarise_loaded_deliveries(
        collected, warehouse.table(ORDERS, with_origin=True)
    )
