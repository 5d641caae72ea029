"""Ingest paginated vendor API responses as feeds."""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.feeds import TRANSACTIONS
from feedmill.functions.strict_json import page_record_texts
from feedmill.operators.frames import cached, create_literal_df, repartition_if_small
from feedmill.sinks.outbox import Outbox, with_alert_metadata
from feedmill.sinks.parquet import append_new, partitioned_writer
from feedmill.sources.api_pages import (
    ENDPOINTS,
    FETCH,
    PAGE_LIMIT,
    RESPONSE,
    decode_pages,
    delivered_record_count,
    delivered_records,
    judge_fetches,
)
from feedmill.sources.tables import read_table
from feedmill.sources.typed_records import to_typed_rows
from feedmill.sources.vendor_api import fetch_pages, read_vendor_apis
from feedmill.workspace import Workspace


def summarise_fetches(fetches: DataFrame) -> DataFrame:
    """Return each fetch's outcome with its page, retry and record counts."""
    return fetches.withColumn("record_count", delivered_record_count()).selectExpr(
        *FETCH,
        "fetch_date",
        "outcome",
        "size(taken) AS pages_read",
        "size(filter(taken, page -> page.attempt > 1)) AS retries",
        "record_count",
    )


def _build_fetch_alerts(fetches: DataFrame) -> DataFrame:
    return fetches.filter("outcome <> 'complete'").selectExpr(
        "concat_ws('/', run_id, vendor, endpoint) AS alert_id",
        "'WARNING' AS severity",
        f"""concat('Fetch ', run_id, ' of ', vendor, '/', endpoint, CASE outcome
                WHEN 'page_limit' THEN ' stopped at the limit of {PAGE_LIMIT} pages'
                WHEN 'failed' THEN concat(' failed at page ', size(taken) + 1)
                ELSE ' names an unknown vendor' END) AS message""",
    )


def _write_json_lines(records: DataFrame, output_dir: str) -> None:
    partition_cols = ["vendor", "endpoint", "fetch_date"]
    line_expr = """concat('{"run_id":', run_id, ',"page_no":', page_no, ',"record_no":', record_no,
                     ',"record":', record, '}')"""
    partitioned_writer(
        records.selectExpr(*partition_cols, f"{line_expr} AS line"), *partition_cols
    ).text(output_dir)


def api_fetch(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Assemble paginated API responses into one feed per fetch and return each fetch's outcome.

    Records are written as JSON Lines under `api_records/`, partitioned by vendor, endpoint and
    date. A fetch with a missing page yields no records and triggers a warning alert. Reaching the
    page limit also triggers a warning.
    """
    workspace = Workspace(spark, workspace_dir)
    pages = repartition_if_small(read_table(spark, data_dir, "api_pages"))
    with cached(decode_pages(pages, page_record_texts)) as decoded:
        fetches = judge_fetches(decoded)
        _write_json_lines(
            delivered_records(decoded, fetches), workspace.new_output("api_records")
        )
    Outbox(workspace, "fetches").post(with_alert_metadata(_build_fetch_alerts(fetches)))
    return summarise_fetches(fetches)


def api_transaction_records(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Load records from the transaction vendor's finished fetches into `typed/api_transactions`."""
    pages = read_table(spark, data_dir, "api_pages")
    pages = pages.filter(
        (col("vendor") == "vendor-b") & (col("endpoint") == "transactions")
    )
    key_cols = ["run_id", "page_no", "record_no"]
    with cached(decode_pages(repartition_if_small(pages))) as decoded:
        records = delivered_records(decoded, judge_fetches(decoded)).selectExpr(
            *key_cols, "record.names", "record.cells", "fetch_date AS _load_date"
        )
        rows = to_typed_rows(records, TRANSACTIONS, key_cols, ["_load_date"])
        workspace = Workspace(spark, workspace_dir)
        return append_new(
            workspace, "typed/api_transactions", rows, key_cols, "_load_date"
        ).read()


def api_pull(
    spark: SparkSession, workspace_dir: str, *, vendors_file: str, run_date: date
) -> DataFrame:
    """Pull a day's feeds from the vendors' HTTP endpoints into `tables/api_pages`.

    `vendors_file` configures each vendor's URL, authentication method and rate limit.
    """
    apis = read_vendor_apis(vendors_file)
    run_id = time.time_ns() // 1_000_000
    fetch_requests = [
        (run_id, vendor, name, run_date)
        for vendor in apis
        for name in ENDPOINTS[vendor]
    ]
    schema = "run_id bigint, vendor string, endpoint string, fetch_date date"
    workspace = Workspace(spark, workspace_dir)
    pages = fetch_pages(create_literal_df(spark, schema, fetch_requests), apis)
    append_new(workspace, "tables/api_pages", pages, RESPONSE)
    return summarise_fetches(judge_fetches(decode_pages(pages)))
