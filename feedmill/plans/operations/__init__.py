"""Pipeline monitoring jobs based on run logs, data quality reports and health probes."""

from feedmill.plans.operations.errors import error_pattern_samples, error_rate_sla
from feedmill.plans.operations.health import health_outages, health_status
from feedmill.plans.operations.log_tables import (
    alert_routing,
    dq_report_streaks,
    job_log_parse,
)
from feedmill.plans.operations.monthly import monthly_report
from feedmill.plans.operations.runs import (
    etl_run_sla,
    etl_step_durations,
    load_total_gaps,
)

__all__ = [
    "alert_routing",
    "dq_report_streaks",
    "error_pattern_samples",
    "error_rate_sla",
    "etl_run_sla",
    "etl_step_durations",
    "health_outages",
    "health_status",
    "job_log_parse",
    "load_total_gaps",
    "monthly_report",
]
