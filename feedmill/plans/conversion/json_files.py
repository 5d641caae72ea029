"""Flatten JSON feed files into CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, transform, when

from feedmill.functions.delimited import get_cell_by_name, join_cells
from feedmill.operators.frames import evaluate_once, materialize
from feedmill.plans.conversion.lineage import header_with_lineage, lines_with_lineage
from feedmill.sinks.csv import write_csv_by_layout
from feedmill.sinks.parquet import append_new
from feedmill.sources.feed_files import parse_files, read_feed_files
from feedmill.workspace import Workspace


def _format_csv_line(cells: Column) -> Column:
    """Format cells as a CSV line.

    Also quotes values with line breaks, which JSON strings may contain, and empty strings, to
    distinguish them from null.
    """
    return when(size(cells) > 0, join_cells(cells, quote_if=r'[",\r\n]|\A\z'))


def json_to_csv_lines(parsed: DataFrame) -> DataFrame:
    """Convert each parsed JSON file to a header of all its keys and one CSV line per record."""
    all_keys = expr("sort_array(array_distinct(flatten(json_records.names)))")
    files_with_keys = evaluate_once(parsed, keys=all_keys)
    keys = col("keys")
    aligned_records = transform(
        "json_records",
        lambda record: transform(
            keys, lambda key: get_cell_by_name(key, record.names, record.cells)
        ),
    )
    return files_with_keys.select(
        "file_id",
        header_with_lineage(_format_csv_line(keys)).alias("header_line"),
        lines_with_lineage(transform(aligned_records, _format_csv_line)).alias("lines"),
    )


def explode_json_fields(parsed: DataFrame) -> DataFrame:
    """Explode parsed JSON files into one row for each key present in each record."""
    lineage_cols = ["_load_date", "_source_file"]
    return (
        parsed.selectExpr(
            "file_id", *lineage_cols, "posexplode(json_records) AS (at, record)"
        )
        .selectExpr(
            "* EXCEPT (record)",
            "inline(arrays_zip(record.names, record.kinds, record.cells)) AS (name, kind, cell)",
        )
        .selectExpr(
            "file_id",
            "bigint(at) + 1 AS record_no",
            "name AS column_name",
            "kind",
            "if(kind = 'number', NULL, cell) AS text_value",
            "double(if(kind = 'number', cell, NULL)) AS number_value",
            *lineage_cols,
        )
    )


def json_to_csv(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Flatten JSON of any schema into CSV, aligning by key and keeping nested values as text.

    Writes CSV to `flattened/`. Missing keys and nulls become empty cells, so columns stay aligned.
    Malformed files are listed in `unconverted/` instead.
    """
    workspace = Workspace(spark, workspace_dir)
    parsed = parse_files(read_feed_files(spark, data_dir, ["json"]))
    files = materialize(
        parsed.select(
            "file_id", "verdict", "_load_date", "_source_file", "json_records"
        )
    )
    valid_files = files.filter("verdict = 'valid'")
    write_csv_by_layout(
        json_to_csv_lines(valid_files), workspace.new_output("flattened")
    )
    rejected_files = files.filter("verdict <> 'valid'").select(
        "file_id", "_source_file", "verdict"
    )
    append_new(workspace, "unconverted", rejected_files, ["file_id"])
    return explode_json_fields(valid_files)
