"""Warehouse cleansing jobs: value normalisation, deduplication and customer identity resolution."""

from feedmill.plans.cleansing.customers import (
    customer_change_history,
    customer_identity_clusters,
)
from feedmill.plans.cleansing.tables import dedupe_warehouse, null_word_scrub
from feedmill.plans.cleansing.values import (
    normalize_amounts,
    normalize_dates,
    normalize_phones,
    transliterate_customers,
)

__all__ = [
    "customer_change_history",
    "customer_identity_clusters",
    "dedupe_warehouse",
    "normalize_amounts",
    "normalize_dates",
    "normalize_phones",
    "null_word_scrub",
    "transliterate_customers",
]
