"""Normalize North American phone numbers to E.164 (`+1`) format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from feedmill.functions.text import anchor_pattern

# Common ten-digit formats. The compact pattern allows at most one separator between digit groups.
NATIONAL_NUMBER_PATTERN = r"\(?(\d{3})(?:\) ?|[-. ])?(\d{3})[-. ]?(\d{4})"
COMPACT_NATIONAL_NUMBER_PATTERN = r"\(?(\d{3})[-). ]?(\d{3})[-. ]?(\d{4})"

PLACEHOLDER_PHONE = "+10000000000"


def standard_phone(text: Column, spelling: str = NATIONAL_NUMBER_PATTERN) -> Column:
    """Format a full match of the `spelling` regex as `+1` and ten digits; leave others as is."""
    return regexp_replace(text, anchor_pattern(spelling), "+1$1$2$3")


def classify_phone(phone: Column) -> Column:
    """Assign a data quality category to the output of `standard_phone`."""
    return (
        when(phone.isNull(), "missing")
        .when(phone == PLACEHOLDER_PHONE, "placeholder")
        .when(phone.rlike(anchor_pattern(r"\+1\d{10}")), "standard")
        .when(phone.startswith("+"), "international")
        .otherwise("unrecognised")
    )
