"""Storage usage reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.sinks.parquet import write_batch
from feedmill.sources.folders import to_stored_files, list_files
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace


def usage_by_prefix(stored_files: DataFrame) -> DataFrame:
    """Roll up file counts and sizes to every parent prefix, including each area's root."""
    depths_expr = "sequence(0, size(split(path, '/')) - 1)"
    prefix_expr = "if(depth = 0, '', substring_index(path, '/', depth) || '/')"
    return (
        stored_files.selectExpr("*", f"explode({depths_expr}) AS depth")
        .groupBy("area", expr(f"{prefix_expr} AS prefix"), "depth")
        .agg(
            expr("count(*) AS file_count"),
            expr("sum(size_bytes) AS total_bytes"),
            expr("min(modified_at) AS oldest"),
            expr("max(modified_at) AS newest"),
        )
    )


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recursive file and byte totals per area and folder, including lake prefixes."""
    return usage_by_prefix(read_table(spark, data_dir, "stored_files"))


def capture_listing(
    spark: SparkSession, workspace_dir: str, *, hosts_dir: str
) -> DataFrame:
    """Snapshot the file listing of `<hosts_dir>/<host>/<area>/` to `tables/stored_files`."""
    workspace = Workspace(spark, workspace_dir)
    listing = to_stored_files(list_files(spark, hosts_dir))
    write_batch(workspace, "tables/stored_files", listing, "listing")
    return storage_usage(spark, workspace.path("tables")).filter("depth = 0")
