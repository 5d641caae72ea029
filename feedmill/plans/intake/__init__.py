"""Intake jobs that fetch, collect, validate and archive source data."""

from feedmill.plans.intake.api import api_fetch, api_pull, api_transaction_records
from feedmill.plans.intake.deliveries import archive_landed_files, redelivered_files
from feedmill.plans.intake.pickup import collect_file_drops
from feedmill.plans.intake.validation import (
    quarantine_bad_rows,
    schema_drift,
    validate_landed_files,
)
from feedmill.plans.intake.vendors import api_reliability, api_repeated_pages

__all__ = [
    "api_fetch",
    "api_pull",
    "api_reliability",
    "api_repeated_pages",
    "api_transaction_records",
    "archive_landed_files",
    "collect_file_drops",
    "quarantine_bad_rows",
    "redelivered_files",
    "schema_drift",
    "validate_landed_files",
]
