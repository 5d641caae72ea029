"""Standardise and repair CSV files whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, struct, transform, when

from feedmill.functions.cleaning import standard_cells, vendor_fixed_cells
from feedmill.functions.delimited import is_filler, join_cells, drop_extra_empty_cells
from feedmill.functions.text import to_ascii
from feedmill.operators.frames import materialize
from feedmill.plans.conversion.lineage import header_with_lineage, lines_with_lineage
from feedmill.sinks.csv import write_csv_by_layout
from feedmill.sinks.parquet import append_new
from feedmill.sources.feed_files import (
    FILE_COLUMNS,
    filter_feed_files,
    parse_csv_files,
    read_feed_files,
)
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace


def standardise_files(parsed: DataFrame) -> DataFrame:
    """Return each parsed CSV file's header line and, if the file is valid, its `cleaned` lines."""
    cleaned_lines = transform(
        "csv_records",
        lambda record: struct(
            record.line_no.alias("line_no"),
            join_cells(standard_cells(record.cells)).alias("cleaned_line"),
        ),
    )
    return parsed.select(
        "file_id",
        "verdict",
        "_load_date",
        "_source_file",
        join_cells(col("header")).alias("header_line"),
        when(col("verdict") == "valid", cleaned_lines).alias("cleaned"),
    )


def csv_transform(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    delimiter: str | None = None,
) -> DataFrame:
    """Standardise delimiters, whitespace, US dates, phones and null placeholders in any CSV file.

    Writes comma-separated output with lineage columns to `transformed/`. Empty or malformed files
    are listed in `unconverted/` instead. Each file's delimiter is inferred from its header unless
    `delimiter` is set.
    """
    workspace = Workspace(spark, workspace_dir)
    parsed = parse_csv_files(read_feed_files(spark, data_dir, ["csv"]), delimiter)
    files = materialize(standardise_files(parsed))
    output = files.filter("verdict = 'valid'").select(
        "file_id",
        header_with_lineage(col("header_line")).alias("header_line"),
        lines_with_lineage(col("cleaned.cleaned_line")).alias("lines"),
    )
    write_csv_by_layout(output, workspace.new_output("transformed"))
    rejected_files = files.filter("verdict <> 'valid'").select(
        "file_id", "_source_file", "verdict"
    )
    append_new(workspace, "unconverted", rejected_files, ["file_id"])
    return files.selectExpr("file_id", "inline(cleaned)", "_load_date", "_source_file")


def repair_files(parsed: DataFrame) -> DataFrame:
    """Return each CSV file's header and `fixed` lines, dropping empty rows and repeated headers."""
    header = col("header")
    records = transform(
        F.filter("csv_records", lambda record: ~is_filler(record.cells, header)),
        lambda record: record.withField(
            "cells", vendor_fixed_cells(record.cells, header)
        ),
    )
    records = transform(
        records,
        lambda record: record.withField(
            "cells", drop_extra_empty_cells(record.cells, header)
        ),
    )
    fixed_lines = transform(
        records,
        lambda record: struct(
            record.line_no.alias("line_no"),
            join_cells(record.cells).alias("fixed_line"),
            (size(record.cells) == size(header)).alias("fits_header"),
        ),
    )
    return parsed.select(
        "file_id",
        "folder",
        "file_name",
        "modified_at",
        join_cells(transform(header, to_ascii)).alias("header_line"),
        fixed_lines.alias("fixed"),
    )


def vendor_data_fix(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Repair known vendor data issues in CSV files, including malformed files.

    Removes repeated headers, empty rows and trailing delimiters, and normalises amounts, dates and
    non-ASCII text. Repaired CSV files and unmodified JSON files are written under their original
    names to `repaired/`, which downstream jobs can use as their `data_dir`.
    """
    parsed = parse_csv_files(read_feed_files(spark, data_dir, ["csv"]))
    files = materialize(repair_files(parsed))
    content_expr = "if(header_line IS NULL, '', concat_ws('\\n', header_line, fixed.fixed_line, ''))"
    repaired = files.withColumn("content", expr(content_expr)).select(*FILE_COLUMNS)
    json_files = filter_feed_files(
        read_table(spark, data_dir, "landed_files"), ["json"]
    )
    append_new(
        Workspace(spark, workspace_dir),
        "repaired/landed_files",
        repaired.unionByName(json_files.select(*FILE_COLUMNS)),
        ["file_id"],
    )
    return files.selectExpr("file_id", "inline(fixed)")
