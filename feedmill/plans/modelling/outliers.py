"""Compute transaction outlier bounds by iterative sigma clipping of log absolute amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from feedmill.feeds import TRANSACTIONS
from feedmill.functions.numbers import read_amount
from feedmill.operators.frames import (
    evaluate_once,
    materialize,
    materialize_as_table,
    union_all,
)
from feedmill.plans.quality.checks import OUTLIER_AMOUNT
from feedmill.sources.tables import read_table

SIGMA_THRESHOLD = 3
MAX_TRIM_ITERATIONS = 20

# Keep values that lie exactly on a bound despite floating-point rounding error.
_TOLERANCE = 1e-12


def _amount_frequencies(transactions: DataFrame) -> DataFrame:
    """Count each absolute amount per transaction type; later iterations read only these counts."""
    with_type = transactions.filter("transaction_type <> ''")
    return (
        evaluate_once(with_type, size=F.abs(read_amount(col("amount"))))
        .filter("size > 0")
        .groupBy("transaction_type", "size")
        .agg(count("*").alias("times"))
        .selectExpr(
            "transaction_type",
            "times",
            "ln(size) AS x",
            f"size > {OUTLIER_AMOUNT} AS huge",
        )
    )


def _compute_trim_stats(inliers: DataFrame, iteration: int) -> DataFrame:
    """Compute the inliers' mean, scaled standard deviation and next clipping bounds per type.

    Sums are centred on the previous `mean` for numerical stability.
    """
    sums = inliers.groupBy("transaction_type").agg(
        expr("sum(times) AS kept"),
        expr("sum(if(huge, times, 0)) AS over_million"),
        expr("min(x) AS lowest"),
        expr("max(x) AS highest"),
        expr("min(mean) AS origin"),
        expr("sum(times * (x - mean)) / sum(times) AS shift"),
        expr("sum(times * (x - mean) * (x - mean)) / sum(times) AS square"),
    )
    moments = sums.selectExpr(
        "* EXCEPT (origin, shift, square)",
        f"{iteration} AS trims",
        "if(lowest = highest, lowest, origin + shift) AS mean",
        f"if(lowest = highest, 0, {SIGMA_THRESHOLD} * sqrt(abs(square - shift * shift))) AS reach",
    )
    return moments.selectExpr(
        "*",
        f"greatest(lowest, mean - reach - {_TOLERANCE}) AS keep_from",
        f"least(highest, mean + reach + {_TOLERANCE}) AS keep_to",
    )


def compute_outlier_bounds(
    transactions: DataFrame, max_trims: int = MAX_TRIM_ITERATIONS
) -> DataFrame:
    """Apply three-sigma clipping per transaction type until convergence; return the final bounds.

    Inliers always form a contiguous range, so each iteration only narrows two bounds per type and
    no rows are flagged or rewritten. Types that have converged are skipped in later iterations.
    """
    frequencies = materialize(_amount_frequencies(transactions))
    unconverged = materialize_as_table(
        frequencies.groupBy("transaction_type").agg(
            F.min("x").alias("keep_from"),
            F.max("x").alias("keep_to"),
            avg("x").alias("mean"),
        )
    )
    iteration_stats = []
    for iteration in range(max_trims + 1):
        bounds = unconverged.select("transaction_type", "keep_from", "keep_to", "mean")
        inliers = frequencies.join(bounds, "transaction_type").filter(
            "x BETWEEN keep_from AND keep_to"
        )
        iteration_stats.append(
            materialize_as_table(_compute_trim_stats(inliers, iteration))
        )
        unconverged = iteration_stats[-1].filter(
            "keep_from > lowest OR keep_to < highest"
        )
        if unconverged.isEmpty():
            break
    return (
        union_all(iteration_stats)
        .groupBy("transaction_type")
        .agg(
            expr("max(kept) AS row_count"),
            expr("max(kept) - min(kept) AS outlier_count"),
            expr("max(trims) AS rounds"),
            expr("max_by(exp(mean - reach), trims) AS lower_limit"),
            expr("max_by(exp(mean + reach), trims) AS upper_limit"),
            expr("max(over_million) AS over_million"),
        )
    )


def amount_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier bounds per transaction type, plus the count of amounts over one million."""
    return compute_outlier_bounds(read_table(spark, data_dir, TRANSACTIONS.table))
