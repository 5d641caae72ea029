"""Parse delimited text into lines and cells.

Spark's CSV reader requires a single schema and delimiter per read, but both vary between vendor
files. These expressions operate on raw file content and represent cells as arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    call_function,
    concat,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from feedmill.functions.text import trim_whitespace, anchor_pattern

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def strip_bom(text: Column) -> Column:
    return regexp_replace(text, r"\A\uFEFF", "")


def has_non_blank_line(content: Column) -> Column:
    """Return true if any line contains more than whitespace and a leading byte order mark."""
    return content.rlike(r"[^ \t\r\n\uFEFF]|[^\n]\uFEFF")


def split_non_blank_lines(content: Column) -> Column:
    """Return non-blank lines as `(line_no, raw_line)`, with BOMs and line endings removed."""
    # Padding with line feeds avoids special-casing the first and last lines and numbers from 1.
    line_feed = lit("\n")
    text = concat(line_feed, content, line_feed)
    text = replace(replace(text, lit("\r\n"), line_feed), lit("\n\ufeff"), line_feed)
    numbered_lines = transform(
        split(text, "\n"),
        lambda line, index: struct(
            index.cast("bigint").alias("line_no"), line.alias("raw_line")
        ),
    )
    return F.filter(numbered_lines, lambda line: line.raw_line.rlike(r"[^ \t\r]"))


def detect_delimiter(header_line: Column) -> Column:
    """Detect the delimiter from the header: tab, then `|`, falling back to comma."""
    return (
        when(header_line.contains("\t"), "\t")
        .when(header_line.contains("|"), "|")
        .otherwise(",")
    )


def _unquote(cell: Column) -> Column:
    """Unquote and unescape a cell, preserving any text after the closing quote."""
    inner, suffix = (
        regexp_extract(cell, anchor_pattern(rf'"({_QUOTED_TEXT_PATTERN})"?(.*)'), n)
        for n in (1, 2)
    )
    unescaped = replace(inner, lit('""'), lit('"'))
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def split_cells(line: Column, delimiter: Column) -> Column:
    """Split a line into unquoted, trimmed cells. An unclosed quote runs to the end of the line."""
    template = lit(rf'\Q<d>\E((?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^\Q<d>\E]*+)')
    pattern = replace(template, lit("<d>"), delimiter)
    cells = regexp_extract_all(concat(delimiter, line), pattern, 1)
    return transform(cells, lambda cell: trim_whitespace(_unquote(cell)))


def join_cells(cells: Column, quote_if: str = '[",]') -> Column:
    """Join cells into a CSV line, quoting those that match `quote_if` and leaving nulls empty."""

    def format_cell(cell: Column) -> Column:
        quote = lit('"')
        quoted = concat(quote, replace(cell, quote, lit('""')), quote)
        return when(cell.rlike(quote_if), quoted).otherwise(cell)

    return array_join(transform(cells, format_cell), ",", "")


def is_empty_row(cells: Column) -> Column:
    return array_max(cells) == ""


def is_filler(cells: Column, header: Column) -> Column:
    """Return true for a repeated header row or a row containing only delimiters."""
    return (cells == header) | is_empty_row(cells)


def drop_extra_empty_cells(cells: Column, header: Column) -> Column:
    """Drop trailing empty cells beyond the header's column count."""
    last_non_empty = array_max(
        transform(cells, lambda cell, index: when(cell != "", index + 1))
    )
    return F.slice(cells, 1, greatest(size(header), last_non_empty))


def get_cell_by_name(name: Column, names: Column, cells: Column) -> Column:
    """Return the cell for the last occurrence of `name` in `names`, or null if not found."""
    reverse_pos = call_function("array_position", reverse(names), name)
    return when(reverse_pos > 0, get(cells, (size(names) - reverse_pos).cast("int")))
