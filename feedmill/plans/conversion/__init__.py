"""Jobs that convert landed files of any layout to standard CSV."""

from feedmill.plans.conversion.csv_files import csv_transform, vendor_data_fix
from feedmill.plans.conversion.json_files import json_to_csv
from feedmill.plans.conversion.legacy_orders import legacy_fixed_width_sync

__all__ = ["csv_transform", "json_to_csv", "legacy_fixed_width_sync", "vendor_data_fix"]
