"""Severity rules for log lines and traffic error rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when

# Keywords that mark a log line as critical, matched as case-insensitive substrings.
CRITICAL_PATTERNS = (
    "fatal",
    "critical",
    "oom",
    "out of memory",
    "disk full",
    "connection refused",
    "permission denied",
    "segmentation fault",
    "killed",
    "no space left on device",
)

ERROR_RATE_WARNING_PCT = 5
ERROR_RATE_CRITICAL_PCT = 15


def has_critical_pattern(line: Column) -> Column:
    return line.rlike(f"(?i){'|'.join(CRITICAL_PATTERNS)}")


def find_critical_patterns(line: Column) -> Column:
    """Return the critical patterns found in a line, or null if none match (the common case)."""
    matches = [
        when(line.rlike(f"(?i){pattern}"), pattern) for pattern in CRITICAL_PATTERNS
    ]
    return when(has_critical_pattern(line), array_compact(array(*matches)))


def classify_error_rate(errors: Column, total: Column) -> Column:
    """Return the severity level for the unrounded error rate."""
    return (
        when(errors * 100 > total * ERROR_RATE_CRITICAL_PCT, "CRITICAL")
        .when(errors * 100 > total * ERROR_RATE_WARNING_PCT, "WARNING")
        .otherwise("INFO")
    )
