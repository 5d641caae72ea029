"""Jobs that publish data to the data lake, SQL exports and external databases."""

from feedmill.plans.publishing.lake import lake_publish, lake_sync
from feedmill.plans.publishing.lookups import lake_lookup_enrichment
from feedmill.plans.publishing.sql_export import sql_file_export

__all__ = [
    "lake_lookup_enrichment",
    "lake_publish",
    "lake_sync",
    "sql_file_export",
]
