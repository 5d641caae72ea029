"""Parse amounts, integers and booleans, and compute exact percentages.

Unparseable input returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    translate,
    when,
)

from feedmill.functions.text import trim_whitespace, anchor_pattern

# Currency symbols and the thousands separator.
CURRENCY_FORMAT_CHARS = "$€£¥,"


def strip_currency_formatting(text: Column) -> Column:
    return translate(text, CURRENCY_FORMAT_CHARS, "")


def _normalize_sign(text: Column, pattern: str) -> Column:
    """Normalize a number matching `pattern` to a plain signed string.

    Accepts unsigned numbers, a leading minus sign, and accounting parentheses for negatives.
    """
    cleaned = strip_currency_formatting(trim_whitespace(text))
    matched = regexp_extract(cleaned, anchor_pattern(rf"-?{pattern}|\({pattern}\)"), 0)
    return nullif(translate(matched, "()", "-"), lit(""))


def read_amount(text: Column) -> Column:
    """Parse an amount such as `($1,234.50)` as a decimal, rounding half cents away from zero."""
    return _normalize_sign(text, r"\d+(?:\.\d+)?").try_cast("decimal(18,2)")


def read_measure(text: Column) -> Column:
    """Parse a measurement such as a weight as a double, using the same rules as `read_amount`."""
    return read_amount(text).cast("double")


def read_whole_number(text: Column) -> Column:
    """Parse an amount written without a fractional part as an int."""
    return _normalize_sign(text, r"\d+").try_cast("int")


def read_boolean(text: Column) -> Column:
    """Parse `true` or `false` case-insensitively; values such as `yes` and `1` return null."""
    trimmed = trim_whitespace(text)
    return when(trimmed.rlike(anchor_pattern("(?i)true|false")), trimmed).cast(
        "boolean"
    )


def divide_truncated(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero; return null if the divisor is 0."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide counts, rounding half up in integer arithmetic; return null if the divisor is 0."""
    return divide_truncated(dividend * 2 + divisor, divisor * 2)


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded half up to two decimals; 0 if total is 0."""
    basis_points = coalesce(divide_half_up(part * 10_000, total), lit(0))
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")
