"""Post-load data quality job."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from feedmill import period
from feedmill.feeds import FEEDS
from feedmill.operators.calendar import DateRange
from feedmill.operators.frames import materialize, union_all
from feedmill.plans.quality import checks
from feedmill.plans.quality.checks import STANDARD_SUITE, CheckSuite
from feedmill.sinks.outbox import Alert, Outbox
from feedmill.sinks.parquet import write_batch
from feedmill.sources.tables import read_feed_tables
from feedmill.workspace import Workspace

RESULTS_TABLE = "quality/results"

# Aggregates results into an exit code: 1 if any check fails, else 2 if any warns, else 0.
EXIT_CODE_SQL = (
    "coalesce(min(CASE status WHEN 'FAIL' THEN 1 WHEN 'WARN' THEN 2 END), 0)"
)


@dataclass(frozen=True)
class _CheckType:
    """A check type's suite field, evaluation function and SQL for formatting its results."""

    check_type: str
    suite_field: str
    judge: Callable[[DataFrame, CheckSuite], DataFrame]
    target: str
    metric: str
    details: str

    def results(self, metrics: DataFrame, suite: CheckSuite) -> DataFrame:
        return self.judge(metrics, suite).selectExpr(
            "check_date",
            f"'{self.check_type}' AS check_type",
            f"{self.target} AS target",
            f"cast({self.metric} AS decimal(18,2)) AS metric",
            "status",
            f"concat({self.details}) AS details",
        )


_KEY_TARGETS = " ".join(
    f"WHEN '{feed.table}' THEN '{feed.table}.{feed.key}'" for feed in FEEDS
)

_CHECK_TYPES = (
    _CheckType(
        check_type="row_count",
        suite_field="steady_volume",
        judge=checks.judge_row_counts,
        target="table_name",
        metric="row_count",
        details="row_count, ' rows against a usual ', baseline",
    ),
    _CheckType(
        check_type="null_rate",
        suite_field="null_limits",
        judge=checks.judge_null_rates,
        target="table_name || '.' || column_name",
        metric="null_pct",
        details="missing_count, ' of ', row_count, ' are missing; the limit is ', max_pct, '%'",
    ),
    _CheckType(
        check_type="duplicates",
        suite_field="unique_keys",
        judge=checks.judge_duplicate_keys,
        target=f"CASE table_name {_KEY_TARGETS} END",
        metric="duplicate_keys",
        details="duplicate_keys, ' keys repeat, in ', surplus_rows, ' surplus rows'",
    ),
    _CheckType(
        check_type="freshness",
        suite_field="loaded_daily",
        judge=checks.judge_freshness,
        target="table_name",
        metric="days_stale",
        details="coalesce('last loaded on ' || last_load_date, 'never loaded')",
    ),
    _CheckType(
        check_type="biz_rule",
        suite_field="rules",
        judge=checks.judge_business_rules,
        target="rule_name",
        metric="violations",
        details="violations, ' of ', row_count, ' break the rule; ', unreadable, ' are unreadable'",
    ),
)


def evaluate_checks(metrics: DataFrame, suite: CheckSuite) -> DataFrame:
    """Return a suite's results in one schema: date, type, target, metric, status and details."""
    metrics = materialize(metrics)
    enabled_checks = [
        check for check in _CHECK_TYPES if getattr(suite, check.suite_field)
    ]
    results = union_all(check.results(metrics, suite) for check in enabled_checks)
    return materialize(results.hint("rebalance"))


def store_results(workspace: Workspace, results: DataFrame, run_id: str) -> None:
    """Write a run's results to the results table, overwriting its `run_id` partition."""
    write_batch(workspace, RESULTS_TABLE, results, run_id, column="run_id")


@dataclass(frozen=True)
class QualityReport:
    """Text report and alert for one day's check results."""

    run_id: str
    check_date: date
    results: list[Row]
    made_at: datetime

    @property
    def name(self) -> str:
        return f"dq_report_{self.check_date:%Y%m%d}.txt"

    @property
    def severity(self) -> str | None:
        statuses = {result.status for result in self.results}
        return (
            "CRITICAL"
            if "FAIL" in statuses
            else "WARNING" if "WARN" in statuses else None
        )

    def lines(self) -> list[str]:
        """Return a header, one line per result in the format the log jobs parse, and totals."""
        ts = f"{self.made_at:%Y-%m-%d %H:%M:%S}"
        results = self.results
        counts = Counter(result.status for result in results)
        return [
            f"Quality run {self.run_id} on the loads of {self.check_date}",
            "",
            *(
                f"[{ts}] [{r.status}] {r.check_type}:{r.target}: {r.details}"
                for r in results
            ),
            "",
            f"total {len(results)}, passed {counts['PASS']}, warned {counts['WARN']},"
            f" failed {counts['FAIL']}",
        ]

    def write(self, workspace: Workspace) -> None:
        text = "".join(f"{line}\n" for line in self.lines())
        workspace.storage.write_text(workspace.path(f"reports/{self.name}"), text)

    def alerts(self) -> list[Alert]:
        """Return a critical alert if any check failed, else a warning if any warned, else none."""
        issue_count = sum(result.status != "PASS" for result in self.results)
        message = (
            f"Quality run {self.run_id}: {issue_count} of {len(self.results)} checks did not pass;"
            f" see reports/{self.name}"
        )
        return [Alert(self.severity, message, f"{self.run_id}/{self.severity}")] * bool(
            issue_count
        )


def data_quality_run(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    run_id: str | None = None,
    run_date: date = period.LAST_DAY,
    deviation_limit: int = STANDARD_SUITE.deviation_limit,
) -> DataFrame:
    """Run the 24 quality checks on the data loaded on `run_date`, then report and alert.

    Results are stored under `run_id` and a text report is written to `reports/`. Any failure gives
    a critical alert and exit code 1; otherwise any warning gives a warning alert and exit code 2.
    A check that cannot run (e.g. on a missing table) raises an exception instead of passing.
    """
    run_id = run_id or f"quality_{run_date:%Y%m%d}"
    suite = replace(STANDARD_SUITE, deviation_limit=deviation_limit)
    workspace = Workspace(spark, workspace_dir)
    outbox = Outbox(workspace, "quality")
    with outbox.critical_on_failure(f"Quality run {run_id}"):
        tables = read_feed_tables(spark, data_dir)
        results = evaluate_checks(
            checks.compute_metrics(tables, suite, DateRange(run_date, run_date)), suite
        )
        store_results(workspace, results, run_id)

    report = QualityReport(
        run_id, run_date, results.collect(), datetime.now(timezone.utc)
    )
    report.write(workspace)
    for alert in report.alerts():
        outbox.alert(*alert)
    exit_code = {"CRITICAL": 1, "WARNING": 2, None: 0}[report.severity]
    return results.drop("check_date").withColumn("exit_code", lit(exit_code))
