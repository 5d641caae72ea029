import json
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from feedmill.feeds import (
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    TRANSACTIONS,
)
from feedmill.plans import loading
from feedmill.plans.quality.duckdb_sql import DQ_DAILY_SCORECARD
from feedmill.sources.feed_files import parse_files
from tests import by_hand
from tests.support import (
    assert_rows,
    make_landed_file,
    local_path,
    run_sql,
    read_table_rows,
    write_tables,
)

FEBRUARY_3 = date(2025, 2, 3)


def make_order_file(file_id, *order_ids, at="2025-02-03 10:00"):
    return make_landed_file(
        file_id,
        f"vendor-a_orders_{file_id}.csv",
        "\n".join(["order_id", *order_ids]),
        at,
    )


def count_rows_per_day(data_dir):
    return Counter(
        (feed.table, row["_load_date"])
        for feed in FEEDS
        for row in read_table_rows(data_dir, feed.table)
    )


def expected_rows_after_load(
    data_dir,
    feed,
    files,
    clean_cell=lambda cell, name: cell,
    date_filter=lambda day: True,
):
    """Return the expected table rows after appending the feed's loadable `files`."""
    rows = [
        row
        for row in read_table_rows(data_dir, feed.table)
        if date_filter(row["_load_date"])
    ]
    for file in files:
        for record in file.records if file.loads and file.feed == feed else []:
            fields = record.fields
            if file.is_csv:
                fields = {
                    name: clean_cell(cell, name) or None
                    for name, cell in fields.items()
                }
            rows.append(fields | {"_load_date": file.day, "_source_file": file.name})
    return [
        [row.get(name) for name in (*feed.columns, "_source_file", "_load_date")]
        for row in rows
    ]


def repair_and_standardize_cell(cell, column_name):
    return by_hand.standardize_cell(by_hand.repair_cell(cell, column_name))


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (loading.ingest_orders, ORDERS),
        (loading.ingest_transactions, TRANSACTIONS),
        (loading.ingest_shipments, SHIPMENTS),
        (loading.ingest_customers, CUSTOMERS),
        (loading.ingest_products, PRODUCTS),
        (loading.ingest_inventory, INVENTORY),
    ],
)
def test_typed_ingest(spark, data_dir, workspace, job, feed):
    expected_typed, expected_quarantined = [], []
    for file in by_hand.read_feed_files(data_dir):
        if file.feed != feed:
            continue
        if file.verdict in ("empty", "invalid_json"):
            expected_quarantined.append((file.id, 0))
        for record_no, record in enumerate(file.records, 1):
            if file.is_filler(record) or not file.fits(record):
                expected_quarantined.append((file.id, record_no))
            else:
                values = by_hand.parse_fields(record.fields, feed.columns)
                expected_typed.append(
                    (file.id, record_no, *values, file.day, file.name)
                )
    assert_rows(job(spark, data_dir, workspace.root), expected_typed)
    quarantine_df = spark.read.parquet(workspace.path(f"quarantine/{feed.table}"))
    assert_rows(
        quarantine_df.filter("reason IS NOT NULL").select("file_id", "record_no"),
        expected_quarantined,
    )


def test_incremental_ingest_appends_only_new_files(spark, tmp_path, workspace):
    for file in make_order_file(1, "A", "A"), make_order_file(2, "B"):
        orders_df = loading.ingest_orders(
            spark, write_tables(tmp_path, landed_files=[file]), workspace.root
        )
    assert_rows(orders_df.select("order_id"), [("A",), ("A",), ("B",)])


def test_evolving_ingest_profiles_every_json_key(spark, data_dir):
    files = [
        f
        for f in by_hand.read_feed_files(data_dir)
        if f.feed == INVENTORY and not f.is_csv
    ]
    records = [record.fields for file in files for record in file.records]
    expected = []
    for key in {key for fields in records for key in fields}:
        days = [
            file.day for file in files if any(key in r.fields for r in file.records)
        ]
        non_null_count = sum(fields.get(key) is not None for fields in records)
        expected.append(
            (
                key,
                min(days),
                max(days),
                len(days),
                non_null_count,
                len(records) - non_null_count,
            )
        )
    assert_rows(loading.ingest_inventory_evolving(spark, data_dir), expected)


def test_schema_evolution_adds_column_from_later_load(spark, tmp_path, workspace):
    for file_id, content in enumerate(['{"a": 1}', '{"a": 2, "b": {"c": [1.0]}}']):
        data_dir = write_tables(
            tmp_path,
            landed_files=[
                make_landed_file(file_id, "vendor-a_inventory.json", content)
            ],
        )
        loading.ingest_inventory_evolving(spark, data_dir, workspace.root)
    inventory_df = spark.read.parquet(
        workspace.path("evolving/vendor_a_inventory"), mergeSchema=True
    )
    assert_rows(inventory_df.select("a", "b"), [("1", None), ("2", '{"c":[1.0]}')])


def test_very_wide_json_loads_without_blocking_later_files(spark, tmp_path, workspace):
    wide_json = json.dumps({f"key {i}": i for i in range(10_001)})
    for file_id, content in enumerate([wide_json, '{"a": 1}']):
        files = [make_landed_file(file_id, "vendor-a_inventory.json", content)]
        data_dir = write_tables(tmp_path, landed_files=files)
        profile_df = loading.ingest_inventory_evolving(spark, data_dir, workspace.root)
    assert_rows(
        profile_df.groupBy("filled_rows", "null_rows").count(), [(1, 1, 10_002)]
    )
    reader = spark.read.schema("a string, `key 10000` string")
    inventory_df = reader.parquet(workspace.path("evolving/vendor_a_inventory"))
    assert_rows(inventory_df.drop("_load_date"), [(None, "10000"), ("1", None)])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize(
    "job", [loading.ingest_orders, loading.upsert_orders, loading.retry_failed_loads]
)
def test_rerun_does_not_reparse_processed_files(
    spark, tmp_path, workspace, monkeypatch, job
):
    def parse_files_spy(files_df, *options):
        parsed_file_ids.extend(row.file_id for row in files_df.collect())
        return parse_files(files_df, *options)

    parsed_file_ids = []
    monkeypatch.setattr(f"{job.__module__}.parse_files", parse_files_spy)
    for files in [make_order_file(1, "A"), make_order_file(2, "B,surplus")], [
        make_order_file(3, "C")
    ]:
        job(
            spark,
            write_tables(tmp_path, landed_files=files, vendor_a_orders=[]),
            workspace.root,
        )
    assert sorted(parsed_file_ids) == [1, 2, 3]


def _row_count_status(counts, table, day):
    prior_counts = [
        n for lag in range(1, 8) if (n := counts[table, day - timedelta(days=lag)])
    ]
    row_count = counts[table, day]
    baseline = int(sum(prior_counts) / len(prior_counts) + 0.5) if prior_counts else 0
    if not baseline:
        return "PASS" if row_count else "WARN"
    return (
        "PASS"
        if abs(row_count - baseline) * 100 // baseline <= 20
        else "WARN" if row_count else "FAIL"
    )


def assert_audit_trail(audit_df, daily_loads, data_dir, scratch_dir):
    """Check each nightly run against the SQL quality scorecard computed on reference tables."""
    files = by_hand.read_feed_files(data_dir)
    fetches = by_hand.read_fetches(data_dir)
    for feed in FEEDS:
        cleaned_rows = expected_rows_after_load(
            data_dir, feed, files, lambda cell, _: by_hand.standardize_cell(cell)
        )
        rows = [
            dict(zip((*feed.columns, "_source_file", "_load_date"), row))
            for row in cleaned_rows
        ]
        for fetch in (
            fetch for fetch in fetches if by_hand.resolve_feed(fetch.name) == feed
        ):
            rows += [
                r.fields | {"_load_date": fetch.day}
                for p in fetch.pages or []
                for r in p
            ]
        write_tables(scratch_dir, **{feed.table: rows})
    runs_by_date = {run.run_date: run for run in audit_df.collect()}
    for scorecard in run_sql(DQ_DAILY_SCORECARD, str(scratch_dir)):
        day, alert = (
            scorecard["check_date"],
            [None, "CRITICAL", "WARNING"][scorecard["exit_code"]],
        )
        rows, rejected = (
            sum(load[n] for load in daily_loads if load[0] == day) for n in (4, 3)
        )
        completed_steps = 6 - any(
            fetch.day == day and not fetch.pages for fetch in fetches
        )
        outcome = "errors" if rejected or alert else "ok"
        assert runs_by_date[day][1:5] == (
            f"ETL_{day:%Y%m%d}_020000",
            rows,
            rejected,
            completed_steps,
        )
        assert runs_by_date[day][7:11] == (
            scorecard["warned"],
            scorecard["failed"],
            alert,
            outcome,
        )


def test_retry_dry_run_lists_files_without_writing(spark, awkward_dir, workspace):
    retry_df = loading.retry_failed_loads(
        spark, awkward_dir, workspace.root, dry_run=True
    )
    malformed = [
        file for file in by_hand.read_feed_files(awkward_dir) if file.verdict != "valid"
    ]
    assert_rows(
        retry_df.select("file_id", "reason"),
        [(file.id, file.verdict) for file in malformed],
    )
    assert not local_path(workspace.root).exists()


@pytest.mark.parametrize(
    "options", [dict(end=date(2025, 1, 1)), dict(tables="nothing")]
)
def test_backfill_rejects_invalid_arguments(spark, awkward_dir, workspace, options):
    with pytest.raises(ValueError):
        loading.reprocess_date_range(spark, awkward_dir, workspace.root, **options)
    assert not local_path(workspace.root).exists()


def test_upsert_orders_is_idempotent(spark, data_dir, workspace):
    candidates = defaultdict(list)
    for row in read_table_rows(data_dir, ORDERS.table):
        tiebreaker = [
            (row[name] is not None, row[name])
            for name in ("_source_file", *ORDERS.columns)
        ]
        candidates[by_hand.scrub(row["order_id"])].append(
            ((row["_load_date"], False, tiebreaker), row)
        )
    for file in by_hand.read_feed_files(data_dir):
        for record_index, record in enumerate(
            file.records if file.loads and file.feed == ORDERS else []
        ):
            if not file.is_filler(record):
                sort_key = file.day, True, (file.modified_at, file.id, record_index)
                row = record.fields | {"_source_file": file.name}
                candidates[by_hand.scrub(row.get("order_id"))].append((sort_key, row))
    null_key_rows = candidates.pop(None, [])
    output_columns = "order_id customer_id product_code quantity total_amount order_date status".split()
    expected = []
    for rows in candidates.values():
        (day, is_new, _), row = max(rows, key=lambda candidate: candidate[0])
        action = (
            "inserted"
            if all(sort_key[1] for sort_key, _ in rows)
            else "updated" if is_new else "kept"
        )
        expected.append(
            (
                *by_hand.parse_fields(row, output_columns),
                day,
                row["_source_file"],
                action,
            )
        )

    for _ in range(2):
        assert_rows(loading.upsert_orders(spark, data_dir, workspace.root), expected)
    quarantine_path = workspace.finished_outputs("quarantine/keyless_orders")[0]
    assert spark.read.parquet(quarantine_path).count() == len(null_key_rows)
