"""Table loading jobs: typed ingestion, the nightly ETL, retries and backfills."""

from feedmill.plans.loading.backfill import archive_replay, reprocess_date_range
from feedmill.plans.loading.evolving import ingest_inventory_evolving
from feedmill.plans.loading.ingest import (
    ingest_customers,
    ingest_inventory,
    ingest_orders,
    ingest_products,
    ingest_shipments,
    ingest_transactions,
)
from feedmill.plans.loading.legacy import legacy_orders_load
from feedmill.plans.loading.nightly import nightly_etl, nightly_run_trail
from feedmill.plans.loading.retry import retry_failed_loads
from feedmill.plans.loading.upsert import upsert_orders

__all__ = [
    "ingest_customers",
    "ingest_inventory",
    "ingest_inventory_evolving",
    "ingest_orders",
    "ingest_products",
    "ingest_shipments",
    "ingest_transactions",
    "legacy_orders_load",
    "nightly_etl",
    "nightly_run_trail",
    "reprocess_date_range",
    "retry_failed_loads",
    "upsert_orders",
]
