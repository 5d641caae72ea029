"""Models that learn thresholds, baselines and labels from the data instead of hard-coding them."""

from feedmill.plans.modelling.categories import transaction_category_fill
from feedmill.plans.modelling.load_volume import load_volume_model
from feedmill.plans.modelling.outliers import amount_outlier_limits
from feedmill.plans.modelling.templates import log_message_templates
from feedmill.plans.modelling.traffic import traffic_forecast

__all__ = [
    "amount_outlier_limits",
    "load_volume_model",
    "log_message_templates",
    "traffic_forecast",
    "transaction_category_fill",
]
