"""Outbox table that queues alerts and emails for delivery. This module does not send them."""

from __future__ import annotations

import logging
import socket
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, now, struct, to_json

from feedmill.operators.frames import create_literal_df
from feedmill.sinks.parquet import AppendTable
from feedmill.workspace import Workspace, generate_unique_name

log = logging.getLogger(__name__)

_COLUMNS = {
    "alert_id": "string",
    "channel": "string",
    "host": "string",
    "raised_at": "timestamp",
    "severity": "string",
    "message": "string",
    "color": "string",
    "mention": "boolean",
    "payload": "string",
}
_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
_KEY = ["alert_id", "channel"]


class Alert(NamedTuple):
    """An alert that a job raises about its own run."""

    severity: str
    message: str
    alert_id: str


def route_alerts(alerts: DataFrame) -> DataFrame:
    """Fan out `(host, raised_at, severity, message)` rows to one row per delivery channel.

    All alerts go to Slack; warnings also go to email, and critical alerts to email and PagerDuty.
    """
    channels_sql = """CASE severity WHEN 'CRITICAL' THEN array('slack', 'email', 'pagerduty')
                                WHEN 'WARNING' THEN array('slack', 'email')
                                ELSE array('slack') END"""
    color_sql = """CASE severity WHEN 'CRITICAL' THEN 'danger'
                             WHEN 'WARNING' THEN 'warning'
                             ELSE 'good' END"""
    return alerts.selectExpr("*", f"explode({channels_sql}) AS channel").selectExpr(
        "*",
        f"if(channel = 'slack', {color_sql}, NULL) AS color",
        "channel = 'slack' AND severity = 'CRITICAL' AS mention",
        "to_json(struct(severity, message, host, raised_at AS time)) AS payload",
    )


def with_alert_metadata(alerts: DataFrame) -> DataFrame:
    """Add `host` and `raised_at` columns to alerts raised by the running job."""
    return alerts.withColumns({"host": lit(socket.gethostname()), "raised_at": now()})


def read_outbox(workspace: Workspace) -> DataFrame:
    """Read the queued messages across all `topic` partitions."""
    return AppendTable(workspace, "outbox", f"{_SCHEMA}, topic string", _KEY).read()


class Outbox:
    """A job's outgoing message queue. Each `alert_id` is queued once per channel.

    Each topic has its own partition directory, so different jobs can write concurrently.
    """

    def __init__(self, workspace: Workspace, topic: str):
        self._spark = workspace.spark
        self._table = AppendTable(workspace, f"outbox/topic={topic}", _SCHEMA, _KEY)

    def post(self, alerts: DataFrame) -> None:
        """Queue `(alert_id, host, raised_at, severity, message)` rows."""
        self._queue(route_alerts(alerts))

    def alert(self, severity: str, message: str, alert_id: str | None = None) -> None:
        """Log and queue an alert about the running job; without an ID it is never deduplicated."""
        log.log(logging.getLevelNamesMapping()[severity], message)
        self.alert_all([Alert(severity, message, alert_id or generate_unique_name())])

    def alert_all(self, alerts: Iterable[Alert]) -> None:
        """Queue several alerts about the running job in one write."""
        self.post(self._rows(alerts))

    @contextmanager
    def critical_on_failure(self, title: str) -> Iterator[None]:
        """Queue a critical alert if the block raises, then re-raise the exception."""
        try:
            yield
        except Exception as error:
            cause = str(error).partition("\n")[0]
            self.alert("CRITICAL", f"{title} failed: {cause}")
            raise

    def email(self, subject: str, body: str) -> None:
        """Queue an email-only message, deduplicated by subject."""
        routed_alerts = route_alerts(self._rows([Alert("INFO", subject, subject)]))
        payload = to_json(
            struct(lit(subject).alias("subject"), lit(body).alias("body"))
        )
        email_columns = {
            "channel": lit("email"),
            "color": lit(None),
            "payload": payload,
        }
        self._queue(routed_alerts.withColumns(email_columns))

    def _rows(self, alerts: Iterable[Alert]) -> DataFrame:
        schema = "severity string, message string, alert_id string"
        return with_alert_metadata(create_literal_df(self._spark, schema, alerts))

    def _queue(self, routed_alerts: DataFrame) -> None:
        columns = (f"cast({name} AS {dtype})" for name, dtype in _COLUMNS.items())
        self._table.append_new(routed_alerts.selectExpr(*columns))
