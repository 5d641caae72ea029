"""Data quality jobs: daily checks, profiling and cross-feed consistency."""

from feedmill.plans.quality.consistency import (
    late_arrivals,
    order_price_check,
    order_shipment_reconciliation,
    orphan_references,
)
from feedmill.plans.quality.history import (
    dq_business_rules,
    dq_daily_scorecard,
    dq_duplicate_keys,
    dq_freshness,
    dq_null_rates,
    dq_row_counts,
)
from feedmill.plans.quality.profile import approx_key_growth, column_profile
from feedmill.plans.quality.run import data_quality_run

__all__ = [
    "approx_key_growth",
    "column_profile",
    "data_quality_run",
    "dq_business_rules",
    "dq_daily_scorecard",
    "dq_duplicate_keys",
    "dq_freshness",
    "dq_null_rates",
    "dq_row_counts",
    "late_arrivals",
    "order_price_check",
    "order_shipment_reconciliation",
    "orphan_references",
]
