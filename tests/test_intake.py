import json
from datetime import date, datetime
from urllib.parse import parse_qs, urlsplit

import pytest

from feedmill.feeds import FEEDS, TRANSACTIONS
from feedmill.operators.frames import create_literal_df
from feedmill.plans import intake
from feedmill.sinks.outbox import read_outbox
from feedmill.sources.tables import read_table
from feedmill.sources.vendor_api import VendorApi, fetch_pages, paginate
from tests import by_hand
from tests.support import assert_rows, make_landed_file, local_path, write_tables


def _expected_rejection_reason(file, record):
    def has_parse_error(columns, parse):
        return any(
            by_hand.scrub(record.fields[c]) and parse(record.fields[c]) is None
            for c in columns
        )

    amount_columns = {"amount", "total_amount", "unit_price", "cost", "lifetime_value"}
    violations = {
        "repeated_header": record.cells == file.header,
        "empty_row": not any(record.cells),
        "column_count": not file.fits(record),
        "missing_key": not by_hand.scrub(record.fields.get(file.feed.key)),
        "bad_date": has_parse_error(
            [c for c in record.fields if c.endswith("_date")], by_hand.day
        ),
        "bad_amount": has_parse_error(
            amount_columns & set(record.fields), by_hand.amount
        ),
    }
    return next((reason for reason, applies in violations.items() if applies), None)


def test_rows_are_either_accepted_or_quarantined_with_a_reason(
    spark, data_dir, workspace
):
    classified_rows = [
        (
            file.id,
            record.line_no,
            file.table,
            _expected_rejection_reason(file, record),
            record.line,
        )
        for file in by_hand.read_feed_files(data_dir)
        if file.is_csv and file.feed
        for record in file.records
    ]
    quarantined_df = intake.quarantine_bad_rows(spark, data_dir, workspace.root)
    assert_rows(quarantined_df, [row for row in classified_rows if row[3]])
    accepted_df = spark.read.parquet(
        *(workspace.path(f"accepted/{feed.table}") for feed in FEEDS)
    )
    assert_rows(
        accepted_df.select("file_id", "line_no"),
        [row[:2] for row in classified_rows if not row[3]],
    )


def test_schema_drift(spark, data_dir):
    expected = []
    for file in by_hand.read_feed_files(data_dir):
        if file.feed and (file.header or file.records):
            expected_cols = file.feed.columns
            actual_cols = file.header or [
                name for record in file.records for name in record.fields
            ]
            added = sorted(set(actual_cols) - set(expected_cols))
            missing = sorted(set(expected_cols) - set(actual_cols))
            positions = [
                actual_cols.index(name) for name in expected_cols if name in actual_cols
            ]
            is_reordered = file.is_csv and positions != sorted(positions)
            if added or missing or is_reordered:
                column_diff = ",".join(added), ",".join(missing)
                expected.append(
                    (file.id, file.table, file.day, *column_diff, is_reordered)
                )
    assert_rows(intake.schema_drift(spark, data_dir), expected)


def test_api_transaction_records(spark, data_dir):
    expected = [
        (
            fetch.run_id,
            page_no,
            record_no,
            *by_hand.parse_fields(record.fields, TRANSACTIONS.columns),
            fetch.day,
        )
        for fetch in by_hand.read_fetches(data_dir)
        if fetch.name == "vendor-b_transactions"
        for page_no, page in enumerate(fetch.pages or [], 1)
        for record_no, record in enumerate(page, 1)
    ]
    assert_rows(intake.api_transaction_records(spark, data_dir), expected)


def test_api_fetch_writes_finished_fetches_and_warns_on_incomplete(
    spark, awkward_dir, workspace
):
    fetches = intake.api_fetch(spark, awkward_dir, workspace.root).collect()
    output_dir = local_path(workspace.finished_outputs("api_records")[0])
    for fetch in fetches:
        partition = f"vendor={fetch.vendor}/endpoint={fetch.endpoint}/fetch_date={fetch.fetch_date}"
        lines = [
            line
            for part in output_dir.glob(f"{partition}/part*")
            for line in part.open()
        ]
        assert (
            sum(json.loads(line)["run_id"] == fetch.run_id for line in lines)
            == fetch.record_count
        )
    warnings = [
        row.message
        for row in read_outbox(workspace).filter("channel = 'email'").collect()
    ]
    assert len(warnings) == sum(fetch.outcome != "complete" for fetch in fetches)
    assert (
        "Fetch 10 of vendor-c/shipments stopped at the limit of 100 pages" in warnings
    )
    assert "Fetch 1 of vendor-b/transactions failed at page 2" in warnings


def test_api_repeated_pages(spark, data_dir):
    expected = []
    for fetch in by_hand.read_fetches(data_dir):
        pages = fetch.pages or []
        if duplicate_indices := [
            i for i, page in enumerate(pages) if page and page in pages[:i]
        ]:
            stats = (
                duplicate_indices[0] + 1,
                len(duplicate_indices),
                sum(len(pages[i]) for i in duplicate_indices),
            )
            expected.append((fetch.run_id, *fetch.name.split("_", 1), *stats))
    assert_rows(intake.api_repeated_pages(spark, data_dir), expected)


def test_api_repeated_pages_ignores_pages_that_are_not_loaded(spark, tmp_path):
    sizes_by_endpoint = {
        "after the short page": [1, 1],
        "failed": [200, 200],
        "loaded": [200, 200, 0],
    }
    base_response = dict(
        run_id=1, vendor="vendor-c", attempt=1, fetched_at=datetime(2025, 2, 3)
    )
    pages = [
        dict(
            base_response,
            endpoint=endpoint,
            page_no=page_no,
            http_status=200,
            body=_make_page_response(size)[1],
        )
        for endpoint, page_sizes in sizes_by_endpoint.items()
        for page_no, size in enumerate(page_sizes, 1)
    ]
    result_df = intake.api_repeated_pages(
        spark, write_tables(tmp_path, api_pages=pages)
    )
    assert_rows(result_df, [(1, "vendor-c", "loaded", 2, 1, 200)])


def test_file_collection_resumes_from_checkpoint(spark, tmp_path, workspace):
    def run_collection(day, *files):
        data_dir = write_tables(tmp_path, landed_files=files)
        result_df = intake.collect_file_drops(
            spark, data_dir, workspace.root, run_date=date(2025, 2, day)
        )
        return {
            r.file_id: r.pickup_date.day if r.pickup_date else r.outcome
            for r in result_df.collect()
        }

    on_time_files = [
        make_landed_file(1, "a.csv", "x", "2025-02-01", "ftp"),
        make_landed_file(2, "b.bin", "x", "2025-02-02", "drops/2025/02/03"),
        make_landed_file(3, "c.csv", "x", "2025-02-05", "ftp"),
    ]
    assert run_collection(3, *on_time_files) == {1: 1, 2: 3, 3: "waiting"}
    backdated_files = [
        make_landed_file(4, "d.csv", "x", "2025-02-01", "ftp"),
        make_landed_file(5, "e.csv", "x", "2025-02-02", "drops/2025/02/02"),
    ]
    assert run_collection(5, *backdated_files) == {1: 1, 2: 3, 3: 5, 4: 4, 5: "missed"}
    assert read_table(spark, workspace.path("input"), "landed_files").count() == 4


def test_file_collection_without_new_files_does_not_advance_checkpoint(
    spark, tmp_path, workspace
):
    ftp_file = make_landed_file(1, "a.csv", "x", "2025-02-03", "ftp")
    on_time_file = make_landed_file(
        2, "b.csv", "x", "2025-02-04 08:00", "drops/2025/02/04"
    )
    for files in [ftp_file], [], [on_time_file]:
        data_dir = write_tables(tmp_path, landed_files=files)
        result_df = intake.collect_file_drops(spark, data_dir, workspace.root)
    outcomes_df = result_df.selectExpr("outcome", "day(pickup_date)")
    assert_rows(outcomes_df, [("collected", 3), ("collected", 4)])


SHIPMENT_FETCH = dict(
    run_id=1, vendor="vendor-c", endpoint="shipments", fetch_date=date(2025, 2, 3)
)


def _make_page_response(record_count):
    return 200, json.dumps({"records": [{}] * record_count})


@pytest.mark.parametrize(
    ("answers", "requests"),
    [
        (
            [_make_page_response(200), (503, None), _make_page_response(199)],
            [(1, 1), (2, 1), (2, 2)],
        ),
        ([_make_page_response(200), (0, None), (500, None)], [(1, 1), (2, 1), (2, 2)]),
        ([(200, "<html>")], [(1, 1)]),
        ([_make_page_response(200)] * 100, [(page, 1) for page in range(1, 101)]),
    ],
)
def test_pagination_retries_once_throttles_and_terminates(
    monkeypatch, answers, requests
):
    sleep_durations = []
    mock_responses = iter(answers)
    monkeypatch.setattr("time.sleep", sleep_durations.append)
    responses = paginate(
        SHIPMENT_FETCH,
        VendorApi("https://vendor.test"),
        lambda *_: next(mock_responses),
    )
    assert [(r["page_no"], r["attempt"]) for r in responses] == requests
    assert sleep_durations == [0.5 if attempt == 1 else 10 for _, attempt in requests]


@pytest.mark.parametrize(
    ("auth", "header"),
    [
        ("api_key", {"X-Api-Key": "a:b"}),
        ("bearer", {"Authorization": "Bearer a:b"}),
        ("basic", {"Authorization": "Basic YTpi"}),
    ],
)
def test_vendor_secrets_are_read_from_environment(monkeypatch, auth, header):
    # Dummy credential used only in this test.
    monkeypatch.setenv("VENDOR_SECRET", "a:b")
    assert (
        VendorApi("https://vendor.test", auth, "VENDOR_SECRET").auth_headers() == header
    )


def test_pages_are_fetched_once_across_multiple_actions(spark, tmp_path):
    request_log = tmp_path / "calls"

    def fake_http_get(url, headers, timeout):
        with request_log.open("a") as log_file:
            print(url, file=log_file)
        page_size = 200 if parse_qs(urlsplit(url).query)["page"] == ["1"] else 3
        return 200, json.dumps({"data": [{}] * page_size})

    schema = "run_id bigint, vendor string, endpoint string, fetch_date date"
    apis = {"vendor-c": VendorApi("https://vendor.test/export", page_wait_seconds=0)}
    pages_df = fetch_pages(
        create_literal_df(spark, schema, [list(SHIPMENT_FETCH.values())]),
        apis,
        2,
        fake_http_get,
    )
    assert pages_df.count() == 2
    assert all(isinstance(page.fetched_at, datetime) for page in pages_df.collect())
    assert request_log.read_text().split() == [
        f"https://vendor.test/export/shipments?page={page}&per_page=200&date=2025-02-03"
        for page in (1, 2)
    ]


def test_unreachable_vendor_is_recorded_as_failed_fetch(spark, tmp_path, workspace):
    config_path = tmp_path / "vendors.ini"
    config_path.write_text(
        f"[vendor-b]\nbase_url = {(tmp_path / 'nowhere').as_uri()}\n"
        "page_wait_seconds = 0\nretry_wait_seconds = 0\n"
    )
    result_df = intake.api_pull(
        spark, workspace.root, vendors_file=str(config_path), run_date=date(2025, 2, 3)
    )
    assert_rows(result_df.select("endpoint", "outcome"), [("transactions", "failed")])
    pages_df = read_table(spark, workspace.path("tables"), "api_pages")
    assert_rows(pages_df.select("attempt", "http_status"), [(1, 0), (2, 0)])
