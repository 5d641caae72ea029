import csv
import json
import uuid
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from feedmill.feeds import CUSTOMERS, FEEDS, ORDERS
from feedmill.plans import housekeeping, publishing
from feedmill.plans.publishing.lake import read_published
from feedmill.plans.publishing.lookups import download
from feedmill.sinks.csv import CSV_OPTIONS
from feedmill.sources.tables import read_table
from tests.support import assert_rows, local_path, read_table_rows, write_tables

MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)


def test_republish_overwrites_only_target_partition(spark, tmp_path, workspace):
    def list_partition_files(day):
        return set(
            local_path(f"{lake_dir}/processed/{day:%Y/%m/%d}/{ORDERS.table}").iterdir()
        )

    lake_dir = workspace.path("lake")
    orders = [dict(order_id="first", _load_date=day) for day in (MONDAY, TUESDAY)]
    data_dir = write_tables(
        tmp_path, **{f.table: orders if f == ORDERS else [] for f in FEEDS}
    )
    publishing.lake_publish(spark, data_dir, workspace.root)
    for non_data_file in ("upload.tmp", "writer.lock", ".DS_Store"):
        next(iter(list_partition_files(MONDAY))).with_name(non_data_file).write_text(
            "not Parquet"
        )
    original_files = list_partition_files(MONDAY)

    write_tables(
        tmp_path, vendor_a_orders=[dict(row, order_id="second") for row in orders]
    )
    publishing.lake_publish(spark, data_dir, workspace.root, load_date=TUESDAY)
    assert list_partition_files(MONDAY) == original_files
    assert_rows(
        read_published(spark, lake_dir, ORDERS, [MONDAY, TUESDAY]).select(
            "order_id", "_load_date"
        ),
        [("first", MONDAY), ("first", TUESDAY), ("second", TUESDAY)],
    )
    assert len(list(local_path(lake_dir).glob("processed/*/*/*/*"))) == 2


def test_emptied_partition_reads_as_empty_until_repopulated(spark, tmp_path, workspace):
    def publish_and_verify(name, *days):
        orders = [dict(order_id=name, _load_date=day) for day in days]
        tables = {feed.table: [dict(_load_date=TUESDAY)] for feed in FEEDS} | {
            ORDERS.table: orders
        }
        publishing.lake_publish(
            spark, write_tables(tmp_path / name, **tables), workspace.root
        )
        published_df = read_published(
            spark, workspace.path("lake"), ORDERS, [MONDAY, TUESDAY]
        )
        assert_rows(
            published_df.select("order_id", "_load_date"), [(name, day) for day in days]
        )
        released_df = housekeeping.released_folders(spark, workspace.root)
        return [row.reason for row in released_df.collect()]

    assert publish_and_verify("first", MONDAY, TUESDAY) == []
    assert publish_and_verify("emptied", MONDAY) == ["withdrawn"]
    assert publish_and_verify("refilled", MONDAY, TUESDAY) == []


def test_orders_are_enriched_from_downloaded_lookups(spark, tmp_path, workspace):
    lake_dir = tmp_path / "lake"
    download_dir = tmp_path / "copy"
    products = [
        dict(product_code=" P1", name="old", _load_date="2025-02-03", _source_file="z"),
        dict(product_code="P1", name="new", category="N/A", _load_date="2025-02-04"),
        dict(product_code="none", name="keyless", _load_date="2025-02-04"),
    ]
    customers = [
        dict(customer_id="C1", segment='a,"b"\r\nc', country="DE", _source_file="b"),
        dict(customer_id="C1", segment="z", country="ZZ", _source_file="a"),
    ]
    (lake_dir / "customer_data").mkdir(parents=True)
    (lake_dir / "product_list.json").write_text("\n".join(map(json.dumps, products)))
    (lake_dir / "product_list.json.tmp").write_text('{"product_code": "P')
    with (lake_dir / "customer_data" / "all.csv").open("w", newline="") as file:
        header = [*CUSTOMERS.columns, "_load_date", "_source_file"]
        writer = csv.DictWriter(file, header, lineterminator="\n")
        writer.writeheader()
        writer.writerows(customers)
    orders = [("A", "P1 ", "C1"), ("A", "P1 ", "C1"), ("B", "none", "c1")]
    rows = [
        dict(zip(("order_id", "product_code", "customer_id"), order))
        for order in orders
    ]
    job_args = spark, write_tables(tmp_path, vendor_a_orders=rows), workspace.root
    path_options = dict(prefix=str(lake_dir), destination=str(download_dir))
    enriched_df = publishing.lake_lookup_enrichment(*job_args, **path_options)
    matched_row = ("A", None, "P1", "C1", True, "new", None, True, 'a,"b"\r\nc', "DE")
    assert_rows(
        enriched_df,
        [matched_row, matched_row, ("B", None, None, "c1", *[False, None, None] * 2)],
    )

    assert download(spark, str(lake_dir), str(download_dir)) == (0, 2)
    (lake_dir / "product_list.json").write_text("")
    assert download(spark, str(lake_dir), str(download_dir)) == (1, 2)
    with pytest.raises(FileNotFoundError, match="no prefix"):
        publishing.lake_lookup_enrichment(*job_args, prefix=str(lake_dir / "absent"))


def test_one_way_sync_with_custom_prefix(spark, awkward_dir):
    sync_plan_df = publishing.lake_sync(
        spark, awkward_dir, direction="download", prefix="archive/"
    )
    expected = [
        (file["host"], "download", file["path"])
        for file in read_table_rows(awkward_dir, "stored_files")
        if file["area"] == "lake" and file["path"].startswith("archive/")
    ]
    assert_rows(sync_plan_df.select("host", "direction", "target_path"), expected)


def test_sql_export_writes_query_results(spark, awkward_dir, tmp_path):
    sql_file = tmp_path / "notes.sql"
    output_dir = str(tmp_path / "notes")
    sql_file.write_text(
        "SELECT notes, count(*) AS n FROM vendor_a_orders WHERE notes <> '' GROUP BY 1;"
    )
    options = dict(sql_file=str(sql_file), output=output_dir, delimiter="|")
    result_df = publishing.sql_file_export(spark, awkward_dir, **options)
    reader = spark.read.options(**CSV_OPTIONS, sep="|", multiLine=True, lineSep="\n")
    assert_rows(reader.csv(output_dir, result_df.schema), result_df.collect())
    with pytest.raises(AnalysisException, match="already exists"):
        publishing.sql_file_export(spark, awkward_dir, **options)


def test_missing_or_invalid_sql_file_raises_with_file_name(
    spark, awkward_dir, tmp_path
):
    sql_file = tmp_path / "faulty.sql"
    with pytest.raises(FileNotFoundError, match="faulty.sql"):
        publishing.sql_file_export(spark, awkward_dir, sql_file=str(sql_file))
    sql_file.write_text("SELECT nothing FROM vendor_a_orders WHERE")
    with pytest.raises(ValueError, match="faulty.sql"):
        publishing.sql_file_export(spark, awkward_dir, sql_file=str(sql_file))
