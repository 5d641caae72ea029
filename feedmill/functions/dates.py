"""Parse vendor date and timestamp formats. Invalid dates return null and never roll over."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    timestamp_diff,
    timestamp_seconds,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from feedmill.functions.text import trim_whitespace, anchor_pattern

YEAR_PATTERN = r"(?!0000)\d{4}"
_MONTH_PATTERN = r"(?:0?[1-9]|1[0-2])"

# Vendor date formats in priority order, each mapped to the regex its input must match.
# Checking the regex first avoids the cost of failed parse attempts.
DATE_FORMAT_PATTERNS = {
    "yyyy-MM-dd": rf"{YEAR_PATTERN}-\d\d-\d\d",
    "d-MMM-yyyy": rf"\d\d?-[A-Za-z]{{3}}-{YEAR_PATTERN}",
    "M/d/yyyy": rf"{_MONTH_PATTERN}/\d\d?/{YEAR_PATTERN}",
    "d/M/yyyy": rf"\d\d?/{_MONTH_PATTERN}/{YEAR_PATTERN}",
    "yyyyMMdd": rf"{YEAR_PATTERN}[01]\d[0-3]\d",
    "M-d-yyyy": rf"{_MONTH_PATTERN}-\d\d?-{YEAR_PATTERN}",
}

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def parse_date_with_format(text: Column, fmt: str) -> Column:
    """Parse the entire string as a date using `fmt`, a key of `DATE_FORMAT_PATTERNS`."""
    return when(
        text.rlike(anchor_pattern(DATE_FORMAT_PATTERNS[fmt])), try_to_date(text, fmt)
    )


def read_date(text: Column) -> Column:
    """Parse the trimmed string using the first format that yields a valid date."""
    trimmed = trim_whitespace(text)
    return coalesce(
        *(parse_date_with_format(trimmed, fmt) for fmt in DATE_FORMAT_PATTERNS)
    )


def read_instant(text: Column) -> Column:
    """Parse a second-precision ISO 8601 timestamp ending in `Z` or an offset such as `+05:30`."""
    trimmed = trim_whitespace(text)
    pattern = anchor_pattern(
        rf"{YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)"
    )
    return when(
        trimmed.rlike(pattern),
        try_to_timestamp(trimmed, lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return timestamp_diff("SECOND", start, end)


def age_in_days(timestamp: Column | str, now: datetime) -> Column:
    """Return the number of 24-hour days from `timestamp` to `now`, rounded down."""
    elapsed_micros = unix_micros(lit(now)) - unix_micros(timestamp)
    return floor(elapsed_micros / (SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int")


def floor_to_interval(timestamp: Column | str, seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval of `seconds`."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)
