"""Backup, restore, retention and storage usage jobs."""

from feedmill.plans.housekeeping.backup_files import backup_listing, backup_retention
from feedmill.plans.housekeeping.retention import (
    archive_copy_gaps,
    cleanup_old_data,
    released_folders,
    table_retention,
    warehouse_vacuum,
)
from feedmill.plans.housekeeping.usage import capture_listing, storage_usage

__all__ = [
    "archive_copy_gaps",
    "backup_listing",
    "backup_retention",
    "capture_listing",
    "cleanup_old_data",
    "released_folders",
    "storage_usage",
    "table_retention",
]
