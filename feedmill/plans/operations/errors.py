"""Error rates and critical error patterns for the scripts on the ETL hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, explode, expr, row_number, to_date

from feedmill.functions.numbers import percentage
from feedmill.functions.severity import classify_error_rate, find_critical_patterns
from feedmill.operators.frames import materialize
from feedmill.sources.log_lines import read_job_log_entries, filter_monitored_lines
from feedmill.sources.tables import read_table

SAMPLES_PER_PATTERN = 5


def error_rates(entries: DataFrame) -> DataFrame:
    """Compute the error rate and its severity per host, script and day."""
    daily_counts = entries.groupBy(
        "host", "script", to_date("logged_at").alias("log_date")
    ).agg(
        expr("count(*) AS entry_count"),
        expr("count_if(level = 'ERROR') AS error_count"),
        expr("count_if(level = 'WARN') AS warn_count"),
    )
    errors = col("error_count")
    total = col("entry_count")
    return daily_counts.withColumns(
        {
            "error_pct": percentage(errors, total),
            "severity": classify_error_rate(errors, total),
        }
    )


def error_rate_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each script's daily error rate against the 5% and 15% SLA thresholds."""
    return error_rates(read_job_log_entries(spark, data_dir))


def take_first_samples(matches: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each group's first `SAMPLES_PER_PATTERN` rows by `line_id`, numbered in `sample_no`.

    Spark also applies the row number limit before the shuffle, so each task shuffles only a few
    rows even for a heavily skewed group.
    """
    sample_no = row_number().over(Window.partitionBy(*group_keys).orderBy("line_id"))
    return matches.withColumn("sample_no", sample_no).filter(
        f"sample_no <= {SAMPLES_PER_PATTERN}"
    )


def sample_error_patterns(job_log: DataFrame) -> DataFrame:
    """Return the first matching lines and total match count per log file and critical pattern."""
    group_keys = ["host", "log_file", "pattern"]
    pattern = explode(find_critical_patterns(col("line"))).alias("pattern")
    lines = filter_monitored_lines(job_log)
    matches = materialize(lines.select("host", "log_file", "line_id", "line", pattern))
    counts = matches.groupBy(*group_keys).agg(count("*").alias("hit_count"))
    samples = take_first_samples(matches, group_keys).join(counts, group_keys)
    return samples.select(*group_keys, "sample_no", "line_id", "line", "hit_count")


def error_pattern_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per log file and critical pattern, and return the first five lines of each."""
    return sample_error_patterns(read_table(spark, data_dir, "job_log"))
