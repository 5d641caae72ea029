"""Customer change history (SCD Type 2) and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lag,
    lead,
    lower,
    row_number,
    struct,
)

from feedmill.feeds import CUSTOMERS
from feedmill.functions.phones import PLACEHOLDER_PHONE, standard_phone
from feedmill.functions.text import scrubbed
from feedmill.operators.components import connected_components
from feedmill.operators.frames import skew_safe_join, materialize
from feedmill.operators.latest import get_daily_latest_records
from feedmill.sinks.parquet import write_output
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace


def _clean_email() -> Column:
    return lower(scrubbed(col("email"))).alias("email")


def _clean_phone() -> Column:
    return standard_phone(scrubbed(col("phone"))).alias("phone")


def build_scd2_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's email, phone, address and segment.

    Rows are first deduplicated per customer and day, so the number of days bounds the size of
    each window partition.
    """
    tracked_attributes = struct(
        _clean_email(),
        _clean_phone(),
        scrubbed(col("address")).alias("address"),
        scrubbed(col("segment")).alias("segment"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("_load_date")
    changes = (
        get_daily_latest_records(customers, CUSTOMERS)
        .select("customer_id", "_load_date", tracked_attributes.alias("tracked"))
        .withColumn("previous", lag("tracked").over(customer_window))
        .filter("NOT (tracked <=> previous)")
    )
    return changes.select(
        "customer_id",
        row_number().over(customer_window).alias("version_no"),
        "tracked.*",
        col("_load_date").alias("valid_from"),
        lead("_load_date").over(customer_window).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def customer_change_history(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Build SCD Type 2 history from appended customer updates and write `customer_history/`."""
    history = build_scd2_history(read_table(spark, data_dir, CUSTOMERS.table))
    return write_output(Workspace(spark, workspace_dir), "customer_history", history)


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each customer id with its cluster id (the smallest connected id) and cluster size.

    Ids that share a contact are linked to the smallest of them rather than pairwise, so the
    number of edges grows linearly with the number of ids.
    """
    contact_expr = f"""explode(array(
        if(contains(email, '@'), 'email:' || email, NULL),
        if(startswith(phone, '+') AND phone <> '{PLACEHOLDER_PHONE}', 'phone:' || phone, NULL)))"""
    customer_contacts = materialize(
        customers.filter("customer_id <> ''")
        .select("customer_id", _clean_email(), _clean_phone())
        .selectExpr("customer_id", f"{contact_expr} AS contact")
        .distinct()
    )
    valid_contacts = customer_contacts.filter("contact IS NOT NULL")
    min_ids = valid_contacts.groupBy("contact").agg(
        F.min("customer_id").alias("anchor")
    )
    edges = skew_safe_join(valid_contacts, min_ids, ["contact"]).select(
        "customer_id", "anchor"
    )
    members = materialize(
        customer_contacts.selectExpr("customer_id", "customer_id AS cluster_id")
        .union(connected_components(edges))
        .groupBy("customer_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return skew_safe_join(members, sizes, ["cluster_id"]).select(
        *members.columns, "cluster_size"
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared emails or phone numbers."""
    return build_identity_clusters(read_table(spark, data_dir, CUSTOMERS.table))
