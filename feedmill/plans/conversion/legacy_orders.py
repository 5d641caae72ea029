"""Parse the legacy vendor's fixed-width order files and convert them to CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    regexp_replace,
    transform,
    translate,
    xxhash64,
)

from feedmill.functions.dates import parse_date_with_format
from feedmill.functions.delimited import split_non_blank_lines, join_cells
from feedmill.functions.numbers import read_amount
from feedmill.sinks.files import converted_files
from feedmill.sources.feed_files import CONVERTED_FOLDER
from feedmill.sources.fixed_width import parse_fixed_width
from feedmill.sources.tables import read_table
from feedmill.workspace import Workspace

# The fields of a 180-character line, in order, with their widths.
ORDER_LAYOUT = {
    "order_id": 10,
    "customer_name": 20,
    "product_code": 15,
    "order_date": 10,
    "amount": 15,
    "status": 10,
    "notes": 100,
}


def _fields(line: Column) -> dict[str, Column]:
    fields = parse_fixed_width(line, ORDER_LAYOUT)
    return fields | {
        "order_date": parse_date_with_format(fields["order_date"], "M/d/yyyy"),
        "amount": read_amount(fields["amount"]),
        "notes": translate(fields["notes"], ",", ";"),
    }


def _select_legacy_files(landed_files: DataFrame) -> DataFrame:
    files = landed_files.filter("endswith(file_name, '.dat')")
    return files.withColumn("csv_name", regexp_replace("file_name", r"\.dat\z", ".csv"))


def parse_legacy_orders(landed_files: DataFrame) -> DataFrame:
    """Parse each non-blank line of every `.dat` file into a typed order record."""
    lines = _select_legacy_files(landed_files).select(
        "*", inline(split_non_blank_lines(col("content")))
    )
    fields = (value.alias(name) for name, value in _fields(col("raw_line")).items())
    return lines.select("file_id", "line_no", *fields, "csv_name")


def _format_csv_line(line: Column) -> Column:
    cells = array(*(value.cast("string") for value in _fields(line.raw_line).values()))
    return join_cells(cells, quote_if=r'[",\r\uFEFF]')


def convert_new_files(workspace: Workspace, landed_files: DataFrame) -> None:
    """Write each unconverted `.dat` file to the FTP pickup location as CSV with a header row."""
    converted = converted_files(workspace)
    files = _select_legacy_files(landed_files).withColumn(
        "file_id", xxhash64(lit("converted"), "file_id")
    )
    lines = transform(split_non_blank_lines(col("content")), _format_csv_line)
    if not (new_files := converted.absent(files)).isEmpty():
        converted.append_new(
            new_files.select(
                "file_id",
                lit(CONVERTED_FOLDER).alias("folder"),
                col("csv_name").alias("file_name"),
                "modified_at",
                concat_ws("\n", lit(",".join(ORDER_LAYOUT)), lines, lit("")).alias(
                    "content"
                ),
            )
        )


def legacy_fixed_width_sync(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Convert each fixed-width order file into a seven-column CSV file for the nightly pickup.

    Files are written to `converted/landed_files` under their `csv_name`, where the pickup and the
    nightly run read them. If there are no new `.dat` files, the job succeeds and writes nothing.
    """
    landed_files = read_table(spark, data_dir, "landed_files")
    convert_new_files(Workspace(spark, workspace_dir), landed_files)
    return parse_legacy_orders(landed_files)
