"""Incremental streaming jobs.

Each call processes the data that has arrived since the previous run, then stops. Progress is
checkpointed in the workspace, and results do not depend on arrival order, batch boundaries or
restarts.
"""

from feedmill.streaming.alerts import (
    disk_usage_alerts,
    health_change_alerts,
    stream_alert_cooldown,
)
from feedmill.streaming.capture import capture_deliveries, capture_logs, tail_logs
from feedmill.streaming.loading import incremental_sync, stream_transaction_upsert
from feedmill.streaming.monitors import log_monitor, stream_access_error_rate
from feedmill.streaming.quality import stream_quality_checks

__all__ = [
    "capture_deliveries",
    "capture_logs",
    "disk_usage_alerts",
    "health_change_alerts",
    "incremental_sync",
    "log_monitor",
    "stream_access_error_rate",
    "stream_alert_cooldown",
    "stream_quality_checks",
    "stream_transaction_upsert",
    "tail_logs",
]
