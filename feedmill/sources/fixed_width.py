"""Parse fixed-width text using a field layout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substring, when


def parse_fixed_width(line: Column, widths: Mapping[str, int]) -> dict[str, Column]:
    """Split a line into fields of the given widths.

    Widths are measured in code points. Leading and trailing spaces and tabs are trimmed. Empty
    fields, including those past the end of a short line, become null.
    """
    fields, start = {}, 1
    for name, width in widths.items():
        text = btrim(substring(line, start, width), lit(" \t"))
        fields[name] = when(text != "", text)
        start += width
    return fields
