"""Summarize health probe runs by which checks ran and which failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def summarize_health_checks(health_runs: DataFrame) -> DataFrame:
    """Return each run's distinct check names as `observed` and its sorted failures as `failed`.

    A check that hung has a null `ok` and counts as failed. Unnamed checks are ignored.
    """
    df = health_runs.withColumn("named", expr("filter(checks, c -> c.name <> '')"))
    return df.selectExpr(
        "host",
        "checked_at",
        "array_distinct(named.name) AS observed",
        "sort_array(array_distinct(filter(named, c -> c.ok IS NOT TRUE).name)) AS failed",
    )
