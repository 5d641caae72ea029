"""Audit trail for monitoring nightly runs: logs, quality reports and alerts.

Logs are written to the data directory `<workspace>/logs` in the format the operations jobs read, so
`etl_run_sla`, `etl_step_durations`, `load_total_gaps` and `dq_report_streaks` work on the engine's
own runs. Timestamps are offset from the day's scheduled start; a rerun overwrites that day's log.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    regexp_extract,
    to_date,
    when,
)

from feedmill.operators.calendar import DateRange
from feedmill.plans.operations.runs import RUN_STATUS_BY_MESSAGE
from feedmill.plans.quality.run import QualityReport
from feedmill.sinks.outbox import Alert
from feedmill.sources.log_lines import parse_job_log
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace

STEPS = ("Fetch", "Collect", "Validate", "Transform", "Load", "Archive")
START_HOUR = 2
HOST = "feedmill"


class StepTimer:
    """Times steps that may overlap. Elapsed time is split evenly across the days in the range."""

    def __init__(self, days: DateRange):
        self._began = time.monotonic()
        self._n_days = len(list(days))
        self.steps: dict[str, tuple[int, int]] = {}

    def seconds(self) -> int:
        return int((time.monotonic() - self._began) / self._n_days)

    def timed[T](self, action: Callable[[], T], *steps: str) -> Callable[[], T]:
        def wrapper() -> T:
            start, result = self.seconds(), action()
            self.steps.update(dict.fromkeys(steps, (start, self.seconds())))
            return result

        return wrapper


@dataclass(frozen=True)
class NightlyRun:
    """Results of one day's run. `loads` maps each table to (rows loaded, total rows after load)."""

    day: date
    loads: dict[str, tuple[int, int]]
    inputs_rejected: int
    fetches_failed: int
    inputs_unplaced: int
    checks: list[Row]
    steps: dict[str, tuple[int, int]]
    duration_seconds: int

    def _at(self, offset_seconds: int) -> datetime:
        midnight = datetime.combine(self.day, datetime.min.time(), timezone.utc)
        return midnight + timedelta(hours=START_HOUR, seconds=offset_seconds)

    @property
    def run_id(self) -> str:
        return f"ETL_{self._at(0):%Y%m%d_%H%M%S}"

    @cached_property
    def report(self) -> QualityReport:
        return QualityReport(
            self.run_id, self.day, self.checks, self._at(self.duration_seconds)
        )

    @property
    def has_errors(self) -> bool:
        return bool(self.inputs_rejected or self.report.severity)

    @property
    def ending(self) -> str:
        return f"ETL {self.run_id} completed {'with errors' if self.has_errors else 'successfully'}"

    def summary(self) -> dict[str, int]:
        """Return the run's metrics. The run fails only if a valid input has no target table."""
        return {
            "duration_seconds": self.duration_seconds,
            "steps_completed": len(STEPS) - bool(self.fetches_failed),
            "steps_failed": self.inputs_unplaced,
            "rows_loaded": sum(rows for rows, _ in self.loads.values()),
            "inputs_rejected": self.inputs_rejected,
            "exit_code": int(self.inputs_unplaced > 0),
        }

    def _figures(self) -> str:
        return " ".join(f"{name}={value}" for name, value in self.summary().items())

    def alerts(self) -> list[Alert]:
        severity = "WARNING" if self.has_errors else "INFO"
        run_alert = Alert(
            severity,
            f"{self.ending}: {self._figures()}",
            f"{self.run_id}/run/{severity}",
        )
        return [run_alert, *self.report.alerts()]

    def _entries(self) -> list[tuple[int, str, str]]:
        """Return log entries as (offset in seconds, level, message), in chronological order."""
        entries = [(0, "INFO", f"Starting ETL Pipeline: {self.run_id}")]
        for step_no, step in enumerate(STEPS, 1):
            (start, end), title = (
                self.steps[step],
                f"[Step {step_no}/{len(STEPS)}] {step}",
            )
            entries.append((start, "INFO", f"{title}..."))
            for table, (rows, total) in self.loads.items() if step == "Load" else ():
                entries.append(
                    (end, "INFO", f"Loaded {rows} rows into {table} (total: {total})")
                )
            if step == "Fetch" and self.fetches_failed:
                entries.append(
                    (end, "ERROR", f"{title} lacks {self.fetches_failed} feeds")
                )
            else:
                entries.append((end, "INFO", f"{title} complete"))
        final_entries = [
            *(
                ("WARN", f"Queued alert [{a.severity}]: {a.message}")
                for a in self.report.alerts()
            ),
            ("INFO", f"Summary of {self.run_id}: {self._figures()}"),
            ("WARN" if self.has_errors else "INFO", self.ending),
        ]
        entries += [(self.duration_seconds, *entry) for entry in final_entries]
        return sorted(entries, key=lambda entry: entry[0])

    def write(self, workspace: Workspace) -> None:
        """Write the quality report and one small `job_log` file with the log and report lines."""
        log_file, lines = f"etl_{self.day:%Y%m%d}.log", []
        for line_no, (offset, level, message) in enumerate(self._entries(), 1):
            line = f"[{self._at(offset):%Y-%m-%d %H:%M:%S}] [{level}] [nightly:{line_no}] {message}"
            lines.append((log_file, self._at(offset), line))
        lines += [
            (self.report.name, self.report.made_at, line)
            for line in self.report.lines()
        ]
        first_id = self.day.toordinal() * 1000
        columns = dict(
            zip(["log_file", "written_at", "line"], map(list, zip(*lines)))
        ) | {
            "line_id": list(range(first_id, first_id + len(lines))),
            "host": [HOST] * len(lines),
            "rotation": pa.array([0] * len(lines), pa.int32()),
        }
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), buffer)
        path = workspace.path(f"logs/job_log/etl_{self.day:%Y%m%d}.parquet")
        workspace.storage.write_bytes(path, buffer.getvalue().to_pybytes())
        self.report.write(workspace)


def read_audit_trail(workspace: Workspace, days: DateRange) -> DataFrame:
    """Parse the logs and quality reports for `days` into one summary row per run."""

    def extract_from_messages(pattern: str) -> Column:
        return F.max(nullif(regexp_extract("message", pattern, 1), lit("")))

    def extract_metric(name: str, data_type: str = "bigint") -> Column:
        return (
            extract_from_messages(rf"^Summary of .* {name}=(\d+)")
            .cast(data_type)
            .alias(name)
        )

    def count_findings(status: str) -> Column:
        return count_if((col("kind") == "finding") & (col("level") == status)).cast(
            "int"
        )

    status_message = extract_from_messages(r"^ETL \S+ (.+)")
    lines = read_table(workspace.spark, workspace.path("logs"), "job_log")
    run_date = to_date(regexp_extract("log_file", r"\d{8}", 0), "yyyyMMdd")
    parsed = parse_job_log(
        lines.withColumn("run_date", run_date).filter(days.holds("run_date"))
    )
    return parsed.groupBy("run_date").agg(
        extract_from_messages("^Starting ETL Pipeline: (.+)").alias("run_id"),
        extract_metric("rows_loaded"),
        extract_metric("inputs_rejected"),
        extract_metric("steps_completed", "int"),
        extract_metric("steps_failed"),
        extract_metric("exit_code", "int"),
        count_findings("WARN").alias("checks_warned"),
        count_findings("FAIL").alias("checks_failed"),
        extract_from_messages(r"^Queued alert \[(\w+)\]").alias("quality_alert"),
        coalesce(
            *(when(status_message == k, v) for k, v in RUN_STATUS_BY_MESSAGE.items())
        ).alias("outcome"),
        extract_metric("duration_seconds"),
    )
