"""Vendor feed ingestion, warehouse loading, data quality checks and log analytics on Spark."""

__version__ = "0.1.0"
