import json
from datetime import date

from feedmill.plans import operations
from feedmill.plans.operations.monthly import SECTION_TITLES, previous_month
from feedmill.sinks.outbox import read_outbox
from tests.support import assert_rows, local_path


def test_alerts_are_written_to_outbox_once_with_valid_payload(
    spark, awkward_dir, workspace
):
    for _ in range(2):
        routed_df = operations.alert_routing(spark, awkward_dir, workspace.root)
    expected = [
        (str(line_id), *rest, "logged_alerts") for line_id, *rest in routed_df.collect()
    ]
    assert_rows(read_outbox(workspace), expected)
    for alert in routed_df.collect():
        payload = json.loads(alert.payload)
        assert payload.pop("time").startswith(alert.raised_at.isoformat())
        assert payload == dict(
            severity=alert.severity, message=alert.message, host=alert.host
        )


def test_previous_month_crosses_year_boundary():
    assert previous_month(date(2025, 1, 31)) == "2024-12"


def test_monthly_report_for_empty_month_has_zero_metrics_and_is_emailed(
    spark, awkward_dir, workspace
):
    metrics = operations.monthly_report(
        spark, awkward_dir, workspace.root, month="2024-06"
    ).collect()
    assert {metric.value for metric in metrics if metric.section != "storage"} == {0}
    assert len(metrics) == 6 + 3 + 3 + 4
    report = local_path(
        workspace.path("reports/monthly_report_2024-06.txt")
    ).read_text()
    assert all(title in report for title in SECTION_TITLES.values())
    (email,) = read_outbox(workspace).collect()
    assert (email.channel, json.loads(email.payload)["body"]) == ("email", report)
