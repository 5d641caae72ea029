"""Pre-load validation of landed files: file structure, row-level checks and schema drift."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    isnotnull,
    isnull,
    transform,
    when,
)

from feedmill.feeds import FEEDS
from feedmill.functions.dates import read_date
from feedmill.functions.delimited import get_cell_by_name
from feedmill.functions.numbers import read_amount
from feedmill.functions.strict_json import file_keys
from feedmill.functions.text import scrubbed
from feedmill.operators.frames import cached, evaluate_once, materialize, run_together
from feedmill.sinks.files import Quarantine
from feedmill.sinks.parquet import append_new
from feedmill.sources.feed_files import (
    FILE_COLUMNS,
    feed_select_exprs,
    malformed_csv_records,
    parse_csv_files,
    parse_files,
    read_feed_files,
    record_key,
    explode_records,
    structure_error,
    target_columns,
)
from feedmill.workspace import Workspace

# Fields that must parse as monetary amounts when populated.
AMOUNT_FIELDS = ("amount", "total_amount", "unit_price", "cost", "lifetime_value")


def validate_files(parsed_files: DataFrame) -> DataFrame:
    """Return each parsed file's validation result and supporting metrics."""
    return parsed_files.withColumn(
        "misfits", when(isnotnull("header"), malformed_csv_records())
    ).selectExpr(
        "file_id",
        "file_name",
        "format",
        "verdict",
        "array_size(header) AS header_columns",
        "bigint(array_size(misfits)) AS bad_lines",
        "get(misfits, 0).line_no AS first_bad_line",
        "bigint(record_count) AS record_count",
    )


def validate_landed_files(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Validate every line of each landed CSV and JSON file, and quarantine invalid files.

    Valid files are written to `validated/`, which downstream jobs can use as their `data_dir`.
    """
    workspace = Workspace(spark, workspace_dir)
    with cached(
        parse_files(read_feed_files(spark, data_dir), file_keys)
    ) as parsed_files:
        results = materialize(validate_files(parsed_files))
        valid_files = parsed_files.filter("verdict = 'valid'").select(*FILE_COLUMNS)
        run_together(
            spark,
            [
                partial(
                    append_new,
                    workspace,
                    "validated/landed_files",
                    valid_files,
                    ["file_id"],
                ),
                partial(
                    Quarantine(workspace).hold,
                    parsed_files.filter("verdict <> 'valid'"),
                ),
            ],
        )
    return results


def _has_unparseable_field(
    name_predicate: str, parse: Callable[[Column], Column]
) -> Column:
    """Check if `parse` fails on any populated field whose `name` matches the SQL predicate."""
    names, cells = col("names"), col("cells")
    values = transform(
        expr(f"filter(names, name -> {name_predicate})"),
        lambda name: get_cell_by_name(name, names, cells),
    )
    return exists(
        values, lambda value: isnotnull(scrubbed(value)) & isnull(parse(value))
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each routed CSV record, or null if the record is valid."""
    content_error = (
        when(isnull(record_key()), "missing_key")
        .when(_has_unparseable_field("endswith(name, '_date')", read_date), "bad_date")
        .when(
            _has_unparseable_field(f"name IN {AMOUNT_FIELDS}", read_amount),
            "bad_amount",
        )
    )
    return evaluate_once(records, reason=coalesce(structure_error(), content_error))


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Split CSV feeds into valid and invalid rows so that one bad row does not block its file.

    Valid rows are written to `accepted/<table>` with lineage columns. Invalid rows are written to
    `quarantine/rows` with their rejection reason and raw line. Returns the quarantined rows.
    """
    workspace = Workspace(spark, workspace_dir)
    files = read_feed_files(spark, data_dir, ["csv"]).filter("target_table IS NOT NULL")
    key_cols = ["file_id", "line_no"]
    lineage_cols = ["_load_date", "_source_file"]
    validated = validate_records(explode_records(parse_csv_files(files))).selectExpr(
        *key_cols,
        "target_table",
        "reason",
        "if(reason IS NULL, NULL, raw_line) AS raw_line",
        "names",
        "cells",
        *lineage_cols,
    )
    with cached(validated):
        bad_rows = validated.filter("reason IS NOT NULL").drop("names", "cells")
        quarantine = append_new(workspace, "quarantine/rows", bad_rows, key_cols)
        writes = []
        for feed in FEEDS:
            rows = validated.filter(f"reason IS NULL AND target_table = '{feed.table}'")
            rows = rows.selectExpr(*key_cols, *feed_select_exprs(feed), *lineage_cols)
            writes.append(
                partial(append_new, workspace, f"accepted/{feed.table}", rows, key_cols)
            )
        run_together(spark, writes)
    return quarantine.read().drop(*lineage_cols)


def detect_schema_drift(parsed_files: DataFrame) -> DataFrame:
    """Return files whose columns differ from the target schema, along with the differences."""
    file_schemas = evaluate_once(
        parsed_files.filter("header IS NOT NULL OR array_size(json_records) > 0"),
        found=expr("array_distinct(coalesce(header, flatten(json_records.names)))"),
        expected=target_columns(),
    )
    order_differs = (
        "array_intersect(found, expected) <> array_intersect(expected, found)"
    )
    return (
        file_schemas.withColumn(
            "reordered", expr(f"format = 'csv' AND {order_differs}")
        )
        .filter("reordered OR sort_array(found) <> sort_array(expected)")
        .selectExpr(
            "file_id",
            "target_table",
            "_load_date AS file_day",
            "array_join(sort_array(array_except(found, expected)), ',') AS added_columns",
            "array_join(sort_array(array_except(expected, found)), ',') AS lost_columns",
            "reordered",
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with added, missing or reordered columns before a load drops their data."""
    files = read_feed_files(spark, data_dir).filter("target_table IS NOT NULL")
    return detect_schema_drift(parse_files(files, file_keys))
