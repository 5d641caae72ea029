import json
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from feedmill.feeds import FEEDS, ORDERS
from feedmill.plans import housekeeping
from feedmill.sources.tables import read_table
from tests.support import assert_rows, read_table_rows, write_tables


def february_timestamp(day):
    return datetime(2025, 2, day, 23, tzinfo=timezone.utc)


@pytest.fixture
def orders_dir(tmp_path):
    orders = [
        dict(order_id=order_id, _load_date=date(2025, 2, day))
        for day in (1, 2, 3)
        for order_id in ("", "", None)
    ]
    return write_tables(
        tmp_path, **{feed.table: orders if feed == ORDERS else [] for feed in FEEDS}
    )


def test_retention_is_idempotent_and_only_modifies_workspace(
    spark, orders_dir, workspace
):
    for expected_dropped in (3, 0):
        result_df = housekeeping.table_retention(
            spark, orders_dir, workspace.root, run_date=date(2025, 2, 4), keep_days=2
        )
        assert_rows(
            result_df.filter("rows_kept > 0").select("rows_dropped", "rows_kept"),
            [(expected_dropped, 6)],
        )
    assert read_table(spark, workspace.path("tables"), ORDERS.table).count() == 6
    assert len(read_table_rows(orders_dir, ORDERS.table)) == 9
    assert spark.read.parquet(workspace.path(f"tables/{ORDERS.table}")).count() == 6
    assert housekeeping.released_folders(spark, workspace.root).isEmpty()


def test_cleanup_accounts_for_every_file(spark, awkward_dir, workspace):
    def read_output(name):
        return spark.read.parquet(*workspace.finished_outputs(f"cleanup/{name}"))

    actions = housekeeping.cleanup_old_data(
        spark, awkward_dir, workspace.root
    ).collect()
    assert_rows(read_output("actions"), actions)
    files = read_table_rows(awkward_dir, "stored_files")
    files_removed, freed_bytes = (
        read_output("totals")
        .selectExpr("sum(files_removed)", "sum(freed_bytes)")
        .first()
    )
    expected_remaining = (
        len(files) - files_removed,
        sum(file["size_bytes"] for file in files) - freed_bytes,
    )
    assert_rows(
        read_output("remaining").selectExpr("count(*)", "sum(size_bytes)"),
        [expected_remaining],
    )


def test_backup_retention_lists_all_files_of_expired_backups(
    spark, awkward_dir, workspace
):
    expired_df = housekeeping.backup_retention(spark, awkward_dir, workspace.root)
    files_df = spark.read.parquet(*workspace.finished_outputs("expired_backup_files"))
    key_columns = ["host", "backup_type", "backup_name"]
    assert_rows(
        files_df.groupBy(*key_columns).count(),
        expired_df.select(*key_columns, "file_count").collect(),
    )
