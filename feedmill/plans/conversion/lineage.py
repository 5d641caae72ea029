"""Append the `_load_date` and `_source_file` lineage columns to converted CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, transform

from feedmill.functions.delimited import join_cells


def header_with_lineage(header_line: Column) -> Column:
    return concat_ws(",", header_line, lit("_load_date,_source_file"))


def lines_with_lineage(lines: Column) -> Column:
    """Append the load date and source file name to each of a file's CSV lines."""
    lineage = join_cells(expr("array(string(_load_date), _source_file)"))
    return transform(lines, lambda line: concat_ws(",", line, lineage))
