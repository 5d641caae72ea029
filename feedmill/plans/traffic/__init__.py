"""API usage, billing and capacity metrics from web server access logs."""

from feedmill.plans.traffic.capacity import peak_traffic
from feedmill.plans.traffic.estimates import (
    approx_distinct_clients,
    approx_heavy_clients,
    approx_response_percentiles,
)
from feedmill.plans.traffic.usage import (
    access_log_parse,
    access_log_report,
    client_monthly_usage,
)

__all__ = [
    "access_log_parse",
    "access_log_report",
    "approx_distinct_clients",
    "approx_heavy_clients",
    "approx_response_percentiles",
    "client_monthly_usage",
    "peak_traffic",
]
