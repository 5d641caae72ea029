"""Impute missing transaction categories from merchant names.

The model is a decision list (Yarowsky, 1994). Its features (`cue`) are the full merchant name, the
name without a branch number, and each word. Each feature maps to its most frequent category, and
the most reliable feature determines the prediction. The model is count-based, so it trains in two
aggregations, has no cardinality limits, and is deterministic regardless of partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feedmill import period
from feedmill.feeds import TRANSACTIONS
from feedmill.functions.text import scrubbed
from feedmill.operators.frames import skew_safe_join
from feedmill.sources.tables import read_table

# `doubt` is a smoothing pseudocount of misclassifications, so a word needs more supporting rows
# than a full name. The last feature is a fallback shared by all names, including unseen ones.
_FEATURES_SQL = r"""inline(concat(
    array(struct('name:' || merchant AS cue, 1 AS doubt)),
    array(struct('chain:' || btrim(regexp_replace(merchant, r'[\s#\d]+', ' ')) AS cue, 1 AS doubt)),
    transform(array_distinct(regexp_extract_all(merchant, r'\p{L}+', 0)),
              word -> struct('word:' || word AS cue, 5 AS doubt)),
    array(struct('any' AS cue, 5 AS doubt))))"""


def train(labelled: DataFrame) -> DataFrame:
    """Learn each feature's most frequent `category` and `reliability` from labelled merchants."""
    category_counts = (
        labelled.groupBy("merchant", "category")
        .count()
        .selectExpr("category", "count", _FEATURES_SQL)
        .groupBy("cue", "doubt", "category")
        .agg(F.sum("count").alias("votes"))
    )
    return category_counts.groupBy("cue").agg(
        expr("min(struct(-votes, category)).category AS category"),
        expr("max(votes) / (sum(votes) + max(doubt)) AS reliability"),
    )


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_category` to `rows`, scoring each distinct `merchant` once."""
    features = rows.select("merchant").distinct().selectExpr("merchant", _FEATURES_SQL)
    predictions = (
        skew_safe_join(features, model, ["cue"])
        .groupBy("merchant")
        .agg(expr("min(struct(-reliability, category)).category AS predicted_category"))
    )
    return skew_safe_join(rows, predictions, ["merchant"], "left")


def fill_categories(transactions: DataFrame, week_start: date) -> DataFrame:
    """Train on labelled rows loaded before `week_start`, and predict for all other rows."""
    rows = transactions.withColumns(
        {
            "category": scrubbed(col("category")),
            "merchant": expr("coalesce(lower(merchant_name), '')"),
        }
    )
    is_training = expr(f"category IS NOT NULL AND _load_date < DATE '{week_start}'")
    return predict(
        rows.filter(~is_training), train(rows.filter(is_training))
    ).selectExpr(
        "transaction_id",
        "merchant_name",
        "_load_date",
        "if(category IS NULL, 'fill', 'holdout') AS role",
        "category",
        "predicted_category",
    )


def transaction_category_fill(
    spark: SparkSession, data_dir: str, *, week_start: date = period.LAST_WEEK_START
) -> DataFrame:
    """Train on merchant names and predict a category for transactions that are missing one.

    Labelled rows from `week_start` onward are returned as a holdout set for measuring accuracy.
    """
    return fill_categories(read_table(spark, data_dir, TRANSACTIONS.table), week_start)
