"""Document quality filtering by perplexity under a language model trained on trusted text.

Perplexities are compared only within a language, as in Wenzek et al., "CCNet" (2020). The threshold
is a multiple of a high perplexity quantile of the language's held-out trusted documents, so a clean
corpus does not lose a fixed fraction of its documents and low-quality input cannot shift it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    log,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from feedmill.llm.kneser_ney import (
    HOT_NGRAMS,
    NgramModel,
    ngram_trainer,
    compute_perplexities,
)
from feedmill.operators.frames import skew_safe_join, materialize_as_table, union_all

QUANTILE = 0.99
TOLERANCE = 2.0
NUM_FOLDS = 2
# One rare word can push a very short text over the threshold, so allow this much excess per text.
SLACK_NATS = 12.0
BINS_PER_NAT = 1000
MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class QualityModel:
    """`ngrams` is trained on all trusted texts. `held_out` contains each text's `lang` and its
    out-of-fold `perplexity`."""

    ngrams: NgramModel
    held_out: DataFrame


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents labelled high quality and not toxic. A null `quality` does not qualify."""
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    trusted_ids = (
        broadcast(trusted_ids)
        if trusted_ids.count() <= MAX_BROADCAST_IDS
        else trusted_ids
    )
    return docs.join(trusted_ids, "doc_id", "left_semi")


def _is_blank() -> Column:
    # Regex matching decodes the whole string, so check a short prefix first.
    has_content = substring("text", 1, 64).rlike(r"\S") | col("text").rlike(r"\S")
    return ~coalesce(has_content, lit(False))


def train_quality_model(trusted_docs: DataFrame) -> QualityModel:
    """Train on every trusted `text` and cross-validate to get baseline perplexities per `lang`.

    Each text is held out once with its duplicates. Duplicates count once; blanks are not scored.
    """
    texts = trusted_docs.select(
        xxhash64("text", "lang").alias("doc_id"), "text", "lang"
    )
    folds = [
        pmod(xxhash64("text"), lit(NUM_FOLDS)) == fold for fold in range(NUM_FOLDS)
    ]

    def score_fold(in_fold: Column, fold_model: NgramModel) -> DataFrame:
        held_out = texts.filter(in_fold & ~_is_blank())
        # Training on all folds will need space for all their tokens anyway.
        scores = compute_perplexities(
            held_out, fold_model, ["lang"], wave_bytes=NUM_FOLDS * fold_model.n_bytes
        )
        fold_model.discard()
        return materialize_as_table(scores.select("lang", "perplexity"))

    with ngram_trainer(texts, [*(~in_fold for in_fold in folds), lit(True)]) as train:
        # Keep only one model on disk at a time.
        scores = [
            score_fold(in_fold, train(fold)) for fold, in_fold in enumerate(folds)
        ]
        return QualityModel(train(NUM_FOLDS), union_all(scores))


def _approx_perplexity_quantile(quantile: float) -> Column:
    """Compute a quantile of `perplexity` after rounding values up by at most 0.1 percent.

    Binning limits a task to a few thousand counts per language, regardless of data size.
    """
    rounded = f"exp((floor(ln(perplexity) * {BINS_PER_NAT}) + 1D) / {BINS_PER_NAT})"
    return expr(f"percentile_disc({quantile!r}D) WITHIN GROUP (ORDER BY {rounded})")


def compute_language_thresholds(
    scores: DataFrame, held_out: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    """Compute perplexity tertiles (`head_limit`, `middle_limit`) and a cutoff (`limit`) per `lang`.

    The tertiles use all `scores` after deduplication. `limit` depends only on `held_out`;
    a language missing from it falls back to the highest `limit` of any other language.
    """
    distinct_scores = scores.select("lang", "n_tokens", "perplexity").distinct()
    tertiles = distinct_scores.groupBy("lang").agg(
        _approx_perplexity_quantile(1 / 3).alias("head_limit"),
        _approx_perplexity_quantile(2 / 3).alias("middle_limit"),
    )
    thresholds = held_out.groupBy(col("lang").alias("trusted_lang")).agg(
        (_approx_perplexity_quantile(quantile) * tolerance).alias("limit")
    )
    max_threshold = thresholds.agg(F.max("limit")).scalar()
    joined = tertiles.join(
        thresholds, col("lang").eqNullSafe(col("trusted_lang")), "left"
    )
    return joined.select(
        *tertiles.columns, coalesce("limit", max_threshold).alias("limit")
    )


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    slack_nats: float = SLACK_NATS,
    hot_ngrams: int = HOT_NGRAMS,
) -> DataFrame:
    """Score each document's full text and classify it against trusted documents in its `lang`.

    Returns one row per `doc_id`: `lang`, `n_tokens`, `perplexity`, `tier` (the `head`, `middle`
    or `tail` tertile of the language), the language's `limit` (`tolerance` times the `quantile` of
    its held-out perplexities) and `keep` (whether the full text exceeds the limit by at most
    `slack_nats`). A language without trusted texts uses the highest limit; if there are no trusted
    texts at all, no limit applies.

    Identical texts get the same result. Null or blank texts are always rejected and excluded from
    quantiles. A null `lang` is treated as a separate language. Rows that share a `doc_id`, even a
    null one, are scored as one document. Empty input returns no rows; other columns are ignored.
    """
    flagged = docs.select("doc_id", "text", "lang", _is_blank().alias("is_blank"))
    # Each scoring wave may use as much space as the trusted tokens did during training.
    ngrams = model.ngrams
    scores = compute_perplexities(
        flagged, ngrams, ["lang", "is_blank"], hot_ngrams, ngrams.n_bytes
    )
    scores = materialize_as_table(scores)
    thresholds = compute_language_thresholds(
        scores.filter("NOT is_blank"), model.held_out, quantile, tolerance
    )
    same_language = col("lang").eqNullSafe(col("language"))
    joined = skew_safe_join(
        scores, thresholds.withColumnRenamed("lang", "language"), same_language, "left"
    )

    def is_within(threshold_col: str) -> Column:
        return ~col("is_blank") & (col("perplexity") <= col(threshold_col))

    excess_nats = col("n_tokens") * log(col("perplexity") / col("limit"))
    tier = when(is_within("head_limit"), "head").when(
        is_within("middle_limit"), "middle"
    )
    return joined.select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        tier.otherwise("tail").alias("tier"),
        "limit",
        (~col("is_blank") & (isnull("limit") | (excess_nats <= slack_nats))).alias(
            "keep"
        ),
    )


def drop_low_quality(docs: DataFrame, model: QualityModel, **options) -> DataFrame:
    """Return the rows of `docs` that pass `classify_quality`, unchanged."""
    join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    rejected_keys = (
        classify_quality(docs, model, **options).filter("NOT keep").select(join_key)
    )
    keyed_docs = docs.select(join_key, struct("*").alias("document"))
    return skew_safe_join(keyed_docs, rejected_keys, ["key"], "left_anti").select(
        "document.*"
    )
