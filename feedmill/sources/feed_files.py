"""Parse delivered CSV and JSON files into records.

Each file is a single row of `landed_files` and is parsed and validated within that row. Accepting
or rejecting a file as a whole therefore needs no shuffle, regardless of the number of files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    get,
    lit,
    size,
    substring_index,
    to_date,
    transform,
    when,
)

from feedmill.feeds import FEEDS, ORDERS, Feed
from feedmill.functions import delimited
from feedmill.functions.strict_json import FILE_RECORDS_TYPE, file_records
from feedmill.functions.text import scrubbed, sql_string
from feedmill.operators.frames import evaluate_once, repartition_if_small
from feedmill.sources.tables import read_table

FORMATS = ("csv", "json")
FILE_COLUMNS = ("file_id", "folder", "file_name", "modified_at", "content")

# Location of the legacy vendor's converted files. They contain orders regardless of file name,
# and use `amount` instead of `total_amount`.
CONVERTED_FOLDER = "ftp/converted_orders"
_HEADER_EXPR = f"""if(folder = '{CONVERTED_FOLDER}',
    transform(get(_rows, 0).cells, name -> if(name = 'amount', 'total_amount', name)),
    get(_rows, 0).cells)"""


def resolve_target_table(file_name: Column) -> Column:
    """Return the target table for a file name, or null if no feed prefix matches."""
    return coalesce(
        *(when(file_name.startswith(feed.file_prefix), feed.table) for feed in FEEDS)
    )


def route_files(landed_files: DataFrame) -> DataFrame:
    """Add each file's `format`, `target_table` and lineage columns."""
    name = col("file_name")
    is_converted = col("folder") == CONVERTED_FOLDER
    return landed_files.withColumns(
        {
            "format": substring_index(name, ".", -1),
            "target_table": when(is_converted, ORDERS.table).otherwise(
                resolve_target_table(name)
            ),
            "_load_date": to_date("modified_at"),
            "_source_file": name,
        }
    )


def filter_feed_files(
    landed_files: DataFrame, formats: Iterable[str] = FORMATS
) -> DataFrame:
    """Select and route the files whose extension is in `formats` (case-sensitive)."""
    predicate = " OR ".join(
        f"endswith(file_name, '.{extension}')" for extension in formats
    )
    return route_files(landed_files.filter(predicate))


def read_feed_files(
    spark: SparkSession,
    data_dir: str,
    formats: Iterable[str] = FORMATS,
    feed: Feed | None = None,
) -> DataFrame:
    """Read and route the feed files in `data_dir` for parsing, optionally for a single feed."""
    landed_files = read_table(spark, data_dir, "landed_files")
    if feed:
        landed_files = landed_files.filter(
            col("file_name").startswith(feed.file_prefix)
        )
    return repartition_if_small(filter_feed_files(landed_files, formats))


def _with_csv_records(files: DataFrame, delimiter: str | None = None) -> DataFrame:
    def with_cells(line: Column) -> Column:
        return line.withField(
            "cells", delimited.split_cells(line.raw_line, col("_delimiter"))
        )

    text = when(col("format") == "csv", col("content"))
    detected_delimiter = delimited.detect_delimiter(get("_lines", 0).raw_line)
    df = evaluate_once(files, _lines=delimited.split_non_blank_lines(text))
    df = evaluate_once(
        df, _delimiter=lit(delimiter) if delimiter else detected_delimiter
    )
    df = evaluate_once(df, _rows=transform("_lines", with_cells))
    return df.selectExpr(
        "* EXCEPT (_lines, _delimiter, _rows)",
        f"{_HEADER_EXPR} AS header",
        "slice(_rows, 2, array_size(_rows)) AS csv_records",
    )


def _with_json_records(
    files: DataFrame, text: Column, json_parser: Callable = file_records
) -> DataFrame:
    return evaluate_once(
        files, json_records=json_parser(when(col("format") == "json", text))
    )


def malformed_csv_records() -> Column:
    """Return a parsed file's CSV records whose column count differs from the header's."""
    return expr("filter(csv_records, record -> size(record.cells) <> size(header))")


def _validate_structure(parsed: DataFrame) -> DataFrame:
    status = (
        when(~delimited.has_non_blank_line(col("content")), "empty")
        .when(expr("format = 'json' AND json_records IS NULL"), "invalid_json")
        .when(array_size(malformed_csv_records()) > 0, "inconsistent_columns")
        .otherwise("valid")
    )
    record_count = expr(
        "if(header IS NULL, array_size(json_records), array_size(csv_records))"
    )
    return evaluate_once(parsed, verdict=status, record_count=record_count)


def parse_files(
    files: DataFrame, json_parser: Callable[[Column], Column] = file_records
) -> DataFrame:
    """Parse routed files and validate their structure, keeping one row per file.

    Adds `header` and `csv_records` (line_no, raw_line, cells) for CSV files. For JSON files,
    `json_records` holds the output of `json_parser` (by default names, cells, kinds). All files get
    `record_count` and a `verdict`: `valid`, `empty`, `invalid_json` or `inconsistent_columns`.
    """
    return _validate_structure(
        _with_csv_records(_with_json_records(files, col("content"), json_parser))
    )


def parse_csv_files(files: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Like `parse_files`, but CSV only, with no Python UDF and an optional explicit delimiter."""
    null_json = lit(None).cast(FILE_RECORDS_TYPE)
    return _validate_structure(
        _with_csv_records(files, delimiter).withColumn("json_records", null_json)
    )


def repair_and_parse_files(files: DataFrame) -> DataFrame:
    """Like `parse_files`, but apply safe structural repairs before validation.

    For JSON, strips a leading byte order mark. For CSV, drops filler records (counted in
    `fillers_dropped`) and trailing empty cells beyond the header's column count. Short records are
    never padded.
    """
    header = col("header")
    parsed = _with_csv_records(
        _with_json_records(files, delimited.strip_bom(col("content")))
    )
    cleaned_records = transform(
        F.filter(
            "csv_records", lambda record: ~delimited.is_filler(record.cells, header)
        ),
        lambda record: record.withField(
            "cells", delimited.drop_extra_empty_cells(record.cells, header)
        ),
    )
    repaired = evaluate_once(parsed, _kept=cleaned_records).selectExpr(
        "* EXCEPT (csv_records, _kept)",
        "_kept AS csv_records",
        "coalesce(array_size(csv_records) - array_size(_kept), 0) AS fillers_dropped",
    )
    return _validate_structure(repaired)


def explode_records(parsed: DataFrame, file_columns: Sequence[str] = ()) -> DataFrame:
    """Explode parsed files into one row per record, with parallel `names` and `cells` arrays.

    If `file_columns` is given, a file with no records still produces one row with those columns.
    """
    explode_fn = "posexplode_outer" if file_columns else "posexplode"
    lineage = [
        "file_id",
        "modified_at",
        "format",
        "target_table",
        "_load_date",
        "_source_file",
    ]
    lineage += file_columns
    # A file has either CSV or JSON records, so zipping both arrays gives one element per record.
    records_by_format = {fmt: coalesce(f"{fmt}_records", array()) for fmt in FORMATS}
    return (
        parsed.withColumns(records_by_format)
        .selectExpr(
            *lineage, "header", f"{explode_fn}(arrays_zip(csv, json)) AS (at, record)"
        )
        .selectExpr(
            *lineage,
            "bigint(at) + 1 AS record_no",
            "record.csv.line_no",
            "record.csv.raw_line",
            "coalesce(header, record.json.names) AS names",
            "coalesce(record.csv.cells, record.json.cells) AS cells",
        )
    )


def structure_error() -> Column:
    """Return the structural error for an `explode_records` row, or null. Always null for JSON."""
    names, cells = col("names"), col("cells")
    error = (
        when(cells == names, "repeated_header")
        .when(delimited.is_empty_row(cells), "empty_row")
        .when(size(cells) != size(names), "column_count")
    )
    return when(col("format") == "csv", error)


def target_columns() -> Column:
    """Return the column names of a row's `target_table`, business key first."""
    cases = " ".join(
        f"WHEN '{feed.table}' THEN array{feed.columns!r}" for feed in FEEDS
    )
    return expr(f"CASE target_table {cases} END")


def record_key() -> Column:
    """Return a record's scrubbed business key, as defined by its `target_table`."""
    return scrubbed(
        delimited.get_cell_by_name(target_columns()[0], col("names"), col("cells"))
    )


def field(name: str) -> str:
    """Build SQL for the value of a record's last field named exactly `name`, or null if absent."""
    reverse_position = f"nullif(array_position(reverse(names), {sql_string(name)}), 0)"
    return f"get(cells, size(names) - int({reverse_position}))"


def feed_select_exprs(feed: Feed) -> list[str]:
    """Build select expressions that map a record's fields to a feed's columns by name."""
    return [f"{field(name)} AS `{name}`" for name in feed.columns]
