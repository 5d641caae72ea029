"""An interpolated, modified Kneser-Ney language model, trained and scored with distributed joins.

Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

The vocabulary is open: frequent tokens get a small integer ID and all others use their 64-bit hash
as the ID. A context backs off to progressively fewer tokens, then to the shape of its last token,
then to the empty context, and finally to a byte-level spelling model. The less an unseen word
resembles the known ones, the lower its probability.

An n-gram's weight is the log-probability gain of its last token over backing off, and a context's
weight is its log backoff weight. The log-probability of a document is that of its spellings plus
the weights of all its n-grams and contexts found in the model.

Count arrays have these columns: the shape of the last context token, the context tokens in reverse
order, the predicted token, and the count. Their level is the number of columns before the predicted
token. Levels 2 and above are sharded by the last context token, so a token's lookups on those
levels all hit one shard. Levels 0 and 1 are sharded by the predicted token.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    floor,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from feedmill.llm.arrays import (
    map_blocks,
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    find_run_offsets,
)
from feedmill.llm.corpus import whole_text
from feedmill.llm.hashing import HashIndex, row_hashes, hash_words
from feedmill.llm.parcels import (
    ShuffleBlock,
    ShardStore,
    read_all_rows,
    partition_by_shard,
    sort_for_compression,
    sum_chunks_by_key,
    iter_row_chunks,
    pack_block,
    iter_shuffle_blocks,
    per_shard,
    sum_by_key,
    to_parcels,
)
from feedmill.llm.spelling import SpellingModel, train_spelling_model
from feedmill.llm.tasks import (
    WorkerSingleton,
    map_batches,
    map_texts,
    broadcast_singleton,
    rebatch,
)
from feedmill.llm.words import N_SHAPES, tokenize
from feedmill.operators.frames import materialize_as_table, scratch_table, union_all
from feedmill.session import setting

ORDER = 3
HOT_NGRAMS = 500_000
NUMBERED_WORDS = 500_000
# Each token expands to several 64-bit integers, so texts are processed in small batches.
BATCH_BYTES = 4 * 1024**2
# Training tokens per shard. Shards are made smaller if cores would otherwise be idle.
MIN_SHARD_TOKENS, SHARD_TOKENS = 50_000, 1_000_000
# Documents are scored in waves, and only one wave's tokens are on disk at a time. Every wave reads
# the whole model, so the number of waves is capped.
MIN_WAVE_BYTES, MAX_WAVES = 48 * 1024**2, 6
# Smoothed bigrams are on disk twice while shuffled to their shards, so they are moved in rounds.
MAX_ROUNDS = 2
# Bytes of input text per group when aggregating weights.
GROUP_BYTES = 16 * 1024**2
# Weights are fixed-point integers (millionths of a nat), so their sums do not depend on row order.
WEIGHT_UNIT = 1e-6
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
EAGER_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Real tokens are never empty and contain no spaces or tabs, so these markers cannot collide.
BEGIN, END, ECHO = "\t", "", " "
BEGIN_SHAPE, END_SHAPE, ECHO_SHAPE = range(N_SHAPES, N_SHAPES + 3)
# Padding for context positions before the start of a text. Token and shape IDs start at 1.
NULL_TOKEN = 0

# Shuffle block kinds, used for training, the trained model and scoring.
_COUNTS, _SPELLINGS, _PAIRS, _WORDS, _ASKED_NGRAMS, _ASKED_WORDS, _TOTALS = range(7)
# Sort columns for stored rows. Bigrams with the same shape and predicted token share a
# log-probability, which compresses well when they are adjacent.
_BY_CONTEXT, _BY_SUFFIX = (0, 1, 2), (0, 2, 1)


def _hash_tokens(words: pa.Array) -> np.ndarray:
    """Hash each word. An `ECHO` token's hash is derived from that of the word it repeats."""
    data, offsets = flatten_bytes(words)
    is_repeat = pc.starts_with(words, ECHO).to_numpy(zero_copy_only=False)
    hashes = hash_words(data, offsets[:-1] + is_repeat, offsets[1:])
    hashes[is_repeat] = row_hashes(hashes[is_repeat])
    return hashes


class TokenizedTexts(NamedTuple):
    """Tokenized batch: token `i` is `data[starts[i]:ends[i]]`; `bounds` has per-text offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    shapes: np.ndarray
    bounds: np.ndarray

    def words(self, at: np.ndarray) -> pa.Array:
        """Return the token strings at the given indices, which must be ascending."""
        offsets = np.append(0, np.column_stack([self.starts[at], self.ends[at]]))
        words = (
            to_binary_array(self.data, offsets)
            .take(np.arange(1, 2 * len(at), 2))
            .view(pa.large_string())
        )
        is_repeat = pa.array(self.shapes[at] == ECHO_SHAPE)
        marked_repeats = pc.binary_replace_slice(words.filter(is_repeat), 0, 0, ECHO)
        return pc.replace_with_mask(words, is_repeat, marked_repeats)


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split each text into the tokens to predict, ending with `END`.

    When a bigram immediately repeats, its second token becomes a distinct word prefixed with
    `ECHO`, so that loops of likely words do not score like natural prose.
    """
    # A newline is always a separate token, so append one as a placeholder for `END`.
    tokens = tokenize(
        pc.binary_join_element_wise(texts, *pa.array(["", "\n"], texts.type))
    )
    last_idx = tokens.bounds[1:] - 1
    ends = tokens.ends
    shapes = tokens.shapes
    ends[last_idx], shapes[last_idx] = tokens.starts[last_idx], END_SHAPE
    hashes = hash_words(tokens.data, tokens.starts, ends)
    matches_lag2 = (hashes[2:] == hashes[:-2]) & (shapes[2:] < N_SHAPES)
    repeat_idx = np.flatnonzero(matches_lag2[1:] & matches_lag2[:-1]) + 3
    hashes[repeat_idx], shapes[repeat_idx] = row_hashes(hashes[repeat_idx]), ECHO_SHAPE
    return TokenizedTexts(
        tokens.data, tokens.starts, ends, hashes, shapes, tokens.bounds
    )


def _lookup_by_token_id(values: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Index `values` by token ID. Out-of-range IDs get the last value."""
    return values.take(
        np.minimum(tokens.view(np.uint64), len(values) - 1).view(np.int64)
    )


def _hash_to_buckets(keys: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    return (keys.view(np.uint64) * 0xBF58476D1CE4E5B9 >> 32).view(
        np.int64
    ) * n_buckets >> 32


class _Vocabulary:
    """Maps words to token IDs and spelling weights, and n-grams to shards.

    A word that is too frequent for one shard is salted: its n-grams are distributed by the
    preceding token, and its bigrams are replicated to each of those shards.
    """

    def __init__(self, common: pa.Table, order: int, n_tokens: int, n_shards: int):
        self.order, self.n_shards = order, n_shards
        begin_hash, end_hash = _hash_tokens(pa.array([BEGIN, END]))
        hashes = common["key"].to_numpy()
        counts = common["uses"].to_numpy()
        self._words = HashIndex(np.append(begin_hash, hashes))
        self._begin = self.tokens(np.array([begin_hash]))
        self._spelled = np.pad(common["spelled"].to_numpy(), (2, 1))
        freqs = np.append([n_tokens, counts[hashes == end_hash].sum()], counts) / max(
            n_tokens, 1
        )
        n_salts = np.ceil(2 * freqs * n_shards).clip(1, n_shards).astype(int)
        self._salts = np.append(np.trim_zeros(n_salts - 1, "b"), 0) + 1

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        token_ids = self._words.find(hashes)
        token_ids += 1
        oov_idx = np.flatnonzero(token_ids == 0)
        token_ids[oov_idx] = hashes[oov_idx]
        return token_ids

    def ngrams(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Build one n-gram row per predicted token, each with a count of 1."""
        counts = np.empty((max(self.order, 2) + 2, len(tokenized.hashes)), np.int64)
        counts[-2], counts[-1], first_idx = (
            self.tokens(tokenized.hashes),
            1,
            tokenized.bounds[:-1],
        )
        if self.order == 1:
            counts[:2] = NULL_TOKEN
            return counts
        counts[0, 1:], counts[0, first_idx] = tokenized.shapes[:-1] + 1, BEGIN_SHAPE + 1
        counts[1, 1:], counts[1, first_idx] = counts[-2, :-1], self._begin
        for lag in range(2, self.order):
            counts[lag, 1:], counts[lag, first_idx] = counts[lag - 1, :-1], NULL_TOKEN
        return counts

    def spelled(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's spelling weight, or zero if it is out of vocabulary (OOV)."""
        return map_blocks(partial(_lookup_by_token_id, self._spelled), tokens)

    def _n_salts(self, tokens: np.ndarray) -> np.ndarray:
        return _lookup_by_token_id(self._salts, tokens)

    def shards(self, keys: np.ndarray) -> np.ndarray:
        return _hash_to_buckets(keys, self.n_shards)

    def _salted(self, tokens: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return np.tile(np.arange(self.n_shards), 2).take(self.shards(tokens) + salts)

    def ngram_shards(self, counts: np.ndarray) -> np.ndarray:
        def assign_shards(
            last: np.ndarray, prev: np.ndarray, predicted: np.ndarray
        ) -> np.ndarray:
            salt_keys = np.where(prev == NULL_TOKEN, predicted, prev)
            return self._salted(last, _hash_to_buckets(salt_keys, self._n_salts(last)))

        return map_blocks(assign_shards, counts[1], counts[2], counts[-2])

    def deal_pairs(self, bigrams: np.ndarray) -> Iterator[ShuffleBlock]:
        n_salts = self._n_salts(bigrams[1])
        replicas = np.repeat(bigrams, n_salts, axis=1)
        salts = np.arange(n_salts.sum()) - np.repeat(
            lengths_to_offsets(n_salts)[:-1], n_salts
        )
        return partition_by_shard(self._salted(replicas[1], salts), _PAIRS, replicas)


type _SharedLexicon = WorkerSingleton[_Vocabulary]
type _Batches = Iterator[pa.RecordBatch]


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats / WEIGHT_UNIT).astype(np.int64)


def _discounts(tallies: list[Row]) -> tuple[float, ...]:
    """Estimate the discounts for n-gram counts of 1, 2 and 3+ from the counts of counts."""
    hist = Counter()
    for row in tallies:
        hist[row.times] += row.n_grams
    if not all(hist[n] for n in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    base = hist[1] / (hist[1] + 2 * hist[2])
    discounts = tuple(n - (n + 1) * base * hist[n + 1] / hist[n] for n in (1, 2, 3))
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class _ContextStats:
    """Total counts and backoff weights for one level, indexed by context ID.

    Contexts without n-grams, including the last entry, have zero weight.
    """

    def __init__(
        self,
        discounts: Sequence[float],
        context_ids: np.ndarray,
        counts: np.ndarray,
        n_grams: np.ndarray | None,
        totals: np.ndarray,
    ):
        size = max(context_ids.max(initial=0), ECHO_SHAPE + 1) + 2
        hist = np.bincount(
            3 * context_ids + np.minimum(counts, 3) - 1, n_grams, 3 * size
        )
        reserved_mass = sum(
            hist[i::3] * discount for i, discount in enumerate(discounts)
        )
        self._discounts = np.append(0, discounts)
        self._totals = np.bincount(context_ids, totals, size)
        backoffs = np.divide(
            reserved_mass, self._totals, out=np.ones(size), where=self._totals > 0
        )
        self._backoffs = np.log(backoffs)
        self.weights = _to_fixed_point(self._backoffs)

    def interpolate(
        self,
        context_ids: np.ndarray | int,
        counts: np.ndarray,
        lower_log_probs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Interpolate seen n-grams with the level below; return log-probabilities and weights."""
        backoff_log_probs = self._backoffs[context_ids] + lower_log_probs
        discounted = (counts - self._discounts[np.minimum(counts, 3)]) / self._totals[
            context_ids
        ]
        log_probs = np.log(discounted + np.exp(backoff_log_probs))
        return log_probs, _to_fixed_point(log_probs - backoff_log_probs)


class _SmoothingParams(NamedTuple):
    """Parameters shared by all shards: per-level discounts, and empty and shape context stats."""

    discounts: list[tuple[float, ...]]
    empty: _ContextStats
    shapes: _ContextStats


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. Only `store` grows with the training text; the rest is bounded.

    `n_bytes` is the size of the training text, excluding whitespace between tokens.
    """

    spelling: SpellingModel
    order: int
    lexicon: _SharedLexicon
    smoothing: _SmoothingParams
    store: ShardStore
    n_bytes: int

    def discard(self) -> None:
        """Delete the model's files and release its broadcast. The model is unusable afterwards."""
        self.store.discard()
        self.lexicon.release()


def _filter_complete_ngrams(counts: np.ndarray) -> np.ndarray:
    """Drop n-grams whose context extends before the start of the text."""
    return (
        counts.compress(counts[-3] != NULL_TOKEN, axis=1) if len(counts) > 2 else counts
    )


def _compute_continuation_counts(counts: np.ndarray, level: int) -> np.ndarray:
    """Reduce `counts` to `level` by counting each n-gram's distinct left extensions.

    N-grams at the start of a text keep their raw counts.
    """
    while len(counts) - 2 > level:
        increments = np.where(counts[-3] == NULL_TOKEN, counts[-1], 1)
        counts = sum_by_key(np.vstack([counts[:-3], counts[-2], increments]))
    return counts


def _find_candidate_matches(hashes: np.ndarray, query_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of `hashes` that may be in `query_hashes`.

    False positives are possible, false negatives are not. Equal hashes get the same result.
    """
    mask = 2 ** (2 * len(query_hashes)).bit_length() - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[query_hashes & mask] = True
    return np.flatnonzero(bitmap.take(hashes & mask))


def _find_row_indices(
    rows: Sequence[np.ndarray], queries: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each query row's index in `rows`, or -1 if missing. `rows` must be distinct."""
    return HashIndex(row_hashes(*rows)).find(row_hashes(*queries))


def _word_uses(batches: _Batches) -> Iterator[list]:
    """Yield partial word counts per subset. Input rows have one flag per subset, then the text."""

    def count_words(batch: pa.RecordBatch) -> tuple:
        *subset_flags, texts = batch.columns
        tokenized = tokenize_texts(texts)
        index = HashIndex(tokenized.hashes)
        n_tokens = np.diff(tokenized.bounds)
        idx = index.distinct()
        totals = [
            index.sums(np.repeat(flags.to_numpy(), n_tokens))[idx]
            for flags in subset_flags
        ]
        return tokenized.words(idx), np.vstack([tokenized.hashes[idx], *totals])

    for partials in batched(map(count_words, rebatch(batches, BATCH_BYTES)), 8):
        words, counts = zip(*partials)
        hashes, *totals = np.hstack(counts)
        index = HashIndex(hashes)
        idx = index.distinct()
        yield [
            pa.concat_arrays(words).take(idx),
            *(index.sums(column)[idx] for column in totals),
        ]


def _get_most_frequent(
    table: DataFrame,
    limit: int,
    add_key: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> pa.Table:
    """Collect the top `limit` rows by `uses`, applying `add_key` to add their `key` column.

    A histogram is used to prefilter the rows, so fewer need to be keyed and sorted.
    """
    bucket = floor(4 * log2("uses"))
    hist = sorted(table.groupBy(bucket).count().collect(), reverse=True)
    for (min_bucket, _), total in zip(hist, accumulate(count for _, count in hist)):
        if total > limit:
            ranked_df = add_key(table.filter(bucket >= min_bucket)).orderBy(
                desc("uses"), "key"
            )
            return ranked_df.limit(limit).toArrow()
    return add_key(table).toArrow()


def _add_spelling_weights(spelling: SpellingModel, words: DataFrame) -> DataFrame:
    def hash_and_score(batch: pa.Array) -> list:
        return [_hash_tokens(batch), _to_fixed_point(spelling.log_chances(batch))]

    return map_texts(words, hash_and_score, "key long, spelled long", ["uses"])


def _partition_ngrams(lexicon: _SharedLexicon, batches: _Batches) -> Iterator:
    for batch in rebatch(batches, BATCH_BYTES):
        counts = lexicon().ngrams(tokenize_texts(batch[0]))
        yield partition_by_shard(lexicon().ngram_shards(counts), _COUNTS, counts)


def _partition_bigrams(lexicon: _SharedLexicon, batches: _Batches) -> Iterator:
    for block in iter_shuffle_blocks(batches):
        bigrams = _compute_continuation_counts(block.rows(), 2)
        yield partition_by_shard(lexicon().shards(bigrams[-2]), _COUNTS, bigrams)


def _partition_spellings(
    lexicon: _SharedLexicon,
    spelling: SpellingModel,
    shards: np.ndarray,
    words: _Batches,
) -> Iterator:
    for batch in rebatch(words, BATCH_BYTES):
        tokens = lexicon().tokens(_hash_tokens(batch[0]))
        idx = np.flatnonzero(np.isin(lexicon().shards(tokens), shards))
        rows = np.vstack(
            [tokens[idx], spelling.log_chances(batch[0].take(idx)).view(np.int64)]
        )
        yield partition_by_shard(lexicon().shards(rows[0]), _SPELLINGS, rows)


def _merge_counts(
    ordering: tuple[int, int, int], parcels: list[ShuffleBlock]
) -> Iterator[ShuffleBlock]:
    yield pack_block(
        parcels[0].shard,
        _COUNTS,
        sort_for_compression(
            sum_chunks_by_key(iter_row_chunks(parcels, _COUNTS)), ordering
        ),
    )


def _compute_count_histograms(levels: range, batches: _Batches) -> Iterator[np.ndarray]:
    """Count the n-grams seen 1, 2, 3, 4 and 5+ times per level, grouping level 1 by shape."""
    for block in iter_shuffle_blocks(batches):
        counts = block.rows()
        for level in reversed(levels):
            counts = _compute_continuation_counts(counts, level)
            complete = _filter_complete_ngrams(counts)
            bins = 8 * (complete[0] if level == 1 else NULL_TOKEN) + np.minimum(
                complete[-1], 5
            )
            n_grams = np.bincount(bins)
            totals = np.bincount(bins, complete[-1]).astype(np.int64)
            idx = np.flatnonzero(n_grams)
            yield [
                np.full(len(idx), level),
                *np.divmod(idx, 8),
                n_grams[idx],
                totals[idx],
            ]


def _estimate_smoothing(
    ngrams_df: DataFrame, bigrams_df: DataFrame, order: int
) -> _SmoothingParams:
    schema = "level long, shape long, times long, n_grams long, total long"
    levels = range(max(order, 2) + 1)
    low_order_df = map_batches(
        bigrams_df, partial(_compute_count_histograms, levels[:3]), schema
    )
    high_order_df = map_batches(
        ngrams_df, partial(_compute_count_histograms, levels[3:]), schema
    )
    sums = (F.sum(name).alias(name) for name in ("n_grams", "total"))
    hist = (
        low_order_df.union(high_order_df)
        .groupBy("level", "shape", "times")
        .agg(*sums)
        .collect()
    )
    by_level = [[row for row in hist if row.level == level] for level in levels]
    context_stats = (
        _ContextStats(_discounts(rows), *np.array(rows, np.int64).reshape(-1, 5).T[1:])
        for rows in by_level[:2]
    )
    return _SmoothingParams(list(map(_discounts, by_level)), *context_stats)


def _smooth_words(
    lexicon: _SharedLexicon,
    smoothing: _SmoothingParams,
    stored: list[ShuffleBlock],
    sent: list[ShuffleBlock],
) -> Iterator[ShuffleBlock]:
    """Smooth levels 0 and 1 for the tokens of one shard.

    Yields word rows as (shape or `NULL_TOKEN`, token, cumulative weight, count), and the bigrams
    with their level 1 log-probability as an extra column.
    """
    bigrams, (spelling_ids, spelling_log_probs) = read_all_rows(
        stored, _COUNTS, 4
    ), read_all_rows(sent, _SPELLINGS, 2)
    shape_counts = _compute_continuation_counts(bigrams, 1)
    tokens, counts = _compute_continuation_counts(shape_counts, 0)
    log_probs = spelling_log_probs.view(np.float64)[
        _find_row_indices([spelling_ids], [tokens])
    ]
    log_probs, weights = smoothing.empty.interpolate(NULL_TOKEN, counts, log_probs)
    unigram_rows = np.vstack(
        [np.full_like(tokens, NULL_TOKEN), tokens, weights, counts]
    )

    bigrams = _filter_complete_ngrams(bigrams)
    shape_counts = _filter_complete_ngrams(shape_counts)
    unigram_idx = _find_row_indices([tokens], [shape_counts[1]])
    log_probs, gains = smoothing.shapes.interpolate(
        shape_counts[0], shape_counts[-1], log_probs[unigram_idx]
    )
    suffix_idx = _find_row_indices(shape_counts[:2], [bigrams[0], bigrams[-2]])
    totals = np.bincount(suffix_idx, bigrams[-1]).astype(np.int64)
    shape_rows = np.vstack([shape_counts[:2], weights[unigram_idx] + gains, totals])
    yield pack_block(sent[0].shard, _WORDS, np.hstack([unigram_rows, shape_rows]))
    yield from lexicon().deal_pairs(
        np.vstack([bigrams, log_probs[suffix_idx].view(np.int64)])
    )


def _merge_bigram_blocks(parcels: list[ShuffleBlock]) -> Iterator[ShuffleBlock]:
    yield from (block for block in parcels if block.kind == _WORDS)
    yield pack_block(
        parcels[0].shard,
        _PAIRS,
        sort_for_compression(read_all_rows(parcels, _PAIRS, 5), _BY_SUFFIX),
    )


def _train(texts_df: DataFrame, words: DataFrame, order: int) -> NgramModel:
    """Train a model on a column of texts, given their word counts (`text`, `uses`) in `words`."""
    spark = texts_df.sparkSession
    spelling = train_spelling_model(words.select("text"))
    sizes = words.selectExpr("sum(uses)", "sum(uses * octet_length(text))").first()
    n_tokens, n_bytes = (size or 0 for size in sizes)
    min_shards = min(
        3 * spark.sparkContext.defaultParallelism, n_tokens // MIN_SHARD_TOKENS
    )
    n_shards = max(ceil(n_tokens / SHARD_TOKENS), min_shards, 1)
    top_words = _get_most_frequent(
        words, NUMBERED_WORDS, partial(_add_spelling_weights, spelling)
    )
    top_words = top_words.sort_by([("uses", "descending")])
    lexicon = broadcast_singleton(
        spark, _Vocabulary, top_words, order, n_tokens, n_shards
    )

    store = ShardStore(spark, n_shards)
    bigram_store = ShardStore(spark, n_shards)
    blocks_df = to_parcels(texts_df, partial(_partition_ngrams, lexicon))
    store.add(per_shard(blocks_df, partial(_merge_counts, _BY_CONTEXT)))
    ngrams_df = store.read(_COUNTS)
    blocks_df = to_parcels(ngrams_df, partial(_partition_bigrams, lexicon))
    bigram_store.add(per_shard(blocks_df, partial(_merge_counts, _BY_SUFFIX)))
    smoothing = _estimate_smoothing(ngrams_df, bigram_store.read(_COUNTS), order)
    n_rounds = min(n_bytes // MIN_WAVE_BYTES + 1, MAX_ROUNDS, n_shards)
    for shards in np.array_split(np.arange(n_shards), n_rounds):
        blocks_df = to_parcels(
            words.select("text"),
            partial(_partition_spellings, lexicon, spelling, shards),
        )
        smoothed_df = bigram_store.join(
            blocks_df, partial(_smooth_words, lexicon, smoothing)
        )
        store.add(per_shard(smoothed_df, _merge_bigram_blocks))
    bigram_store.discard()
    return NgramModel(spelling, order, lexicon, smoothing, store, n_bytes)


@contextmanager
def ngram_trainer(
    trusted: DataFrame, subsets: Sequence[Column], order: int = ORDER
) -> Iterator[Callable[[int], NgramModel]]:
    """Yield `train(n)`, equivalent to `train_ngram_model` on the rows matching `subsets[n]`.

    Word counts for all subsets are computed in a single pass over the texts.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    names = [f"uses_{n}" for n in range(len(subsets))]
    flags = (
        when(subset, 1).otherwise(0).alias(name) for subset, name in zip(subsets, names)
    )
    schema = ", ".join(["text string", *(f"{name} long" for name in names)])
    counts_df = map_batches(trusted.select(*flags, whole_text()), _word_uses, schema)
    totals_df = counts_df.groupBy("text").agg(
        *(F.sum(name).alias(name) for name in names)
    )
    # Every step materializes its result, so shuffle files can be deleted without waiting for GC.
    with (
        setting(trusted.sparkSession, EAGER_SHUFFLE_CLEANUP, "true"),
        scratch_table(totals_df) as words_df,
    ):

        def train(n: int) -> NgramModel:
            subset_df = words_df.select("text", col(names[n]).alias("uses")).filter(
                "uses > 0"
            )
            return _train(
                trusted.filter(subsets[n]).select(whole_text()), subset_df, order
            )

        yield train


def train_ngram_model(trusted: DataFrame, order: int = ORDER) -> NgramModel:
    """Train a model by counting and smoothing all words and n-grams in the `text` of `trusted`.

    Empty input gives a model in which all bytes are equally likely. Words and n-grams stay in
    tables; only the byte trigram counts, the counts of counts, and the hashes and spelling weights
    of the `NUMBERED_WORDS` most frequent words are collected to the driver. Giving those words
    small IDs saves space and time without affecting the results.
    """
    with ngram_trainer(trusted, [lit(True)], order) as train:
        return train(0)


def _extract_word_weights(order: int, batches: _Batches) -> Iterator[list]:
    """Yield n-gram keys, weights and counts for the highest level sharded by predicted token."""
    for words in iter_row_chunks(iter_shuffle_blocks(batches), _WORDS):
        words = words.compress((words[0] == NULL_TOKEN) == (order == 1), axis=1)
        yield [row_hashes(*words[:2]), *words[2:]]


class _HotWeights:
    """The part of the model that is broadcast to every task."""

    def __init__(
        self, spelling: SpellingModel, shape_stats: _ContextStats, table: pa.Table
    ):
        self._spelling = spelling
        self._shapes = shape_stats
        self._grams = HashIndex(table["key"].to_numpy())
        self._weights = np.append(table["weight"].to_numpy(), 0)

    def _spelled(
        self, lexicon: _Vocabulary, tokenized: TokenizedTexts, tokens: np.ndarray
    ) -> np.ndarray:
        """Return each token's spelling weight, scoring each OOV word only once per batch."""
        weights = lexicon.spelled(tokens)
        oov_idx = np.flatnonzero(weights == 0)
        oov_words = HashIndex(tokenized.hashes[oov_idx])
        unique_idx = oov_idx[oov_words.distinct()]
        weights[unique_idx] = _to_fixed_point(
            self._spelling.log_chances(tokenized.words(unique_idx))
        )
        weights[oov_idx] = weights[oov_idx[oov_words.places]]
        return weights

    def apply(
        self, lexicon: _Vocabulary, doc_keys: np.ndarray, texts: pa.Array
    ) -> Iterator[ShuffleBlock]:
        """Yield each text's token count and partial weight, then its queries for the shards."""
        tokenized = tokenize_texts(texts)
        ngrams = lexicon.ngrams(tokenized)
        n_tokens = np.diff(tokenized.bounds)
        hot_idx = self._grams.find(row_hashes(ngrams[0], ngrams[-2]))
        weights = self._spelled(lexicon, tokenized, ngrams[-2])
        weights += self._weights.take(hot_idx)
        weights += self._shapes.weights.take(ngrams[0])
        weights = np.add.reduceat(weights, tokenized.bounds[:-1])
        # Shards pass these totals through unchanged, so any shard will do.
        (any_shard,) = lexicon.shards(doc_keys[:1]).tolist()
        yield pack_block(any_shard, _TOTALS, np.vstack([doc_keys, n_tokens, weights]))

        doc_keys = np.repeat(doc_keys, n_tokens)
        miss_idx = np.flatnonzero(hot_idx < 0)
        word_queries = np.vstack(
            [doc_keys[miss_idx], ngrams[0][miss_idx], ngrams[-2][miss_idx]]
        )
        yield from partition_by_shard(
            lexicon.shards(word_queries[-1]), _ASKED_WORDS, word_queries
        )
        # A context's tokens determine its shape, so reuse the shape column for the document key.
        ngrams[0] = doc_keys
        yield from partition_by_shard(
            lexicon.ngram_shards(ngrams), _ASKED_NGRAMS, ngrams[:-1]
        )


def _ask(
    lexicon: _SharedLexicon, hot: Callable[[], _HotWeights], batches: _Batches
) -> Iterator:
    for batch in rebatch(batches, BATCH_BYTES):
        yield hot().apply(lexicon(), batch[0].to_numpy(), batch[1])


def _lookup_contexts(
    discounts: Sequence[float],
    context_hashes: np.ndarray,
    counts: np.ndarray,
    query_hashes: np.ndarray,
) -> tuple[_ContextStats, np.ndarray, np.ndarray]:
    """Look up the queried contexts on one level (2 or above), given each n-gram's context hash.

    Returns the context stats, the ID of each queried context (0 if unknown), and the indices of
    the stored n-grams that may have a queried context.
    """
    candidate_idx = _find_candidate_matches(context_hashes, query_hashes)
    index = HashIndex(context_hashes.take(candidate_idx))
    counts = counts.take(candidate_idx)
    unique_idx = index.distinct()
    context_ids = np.zeros(len(candidate_idx) + 1, np.int32)
    context_ids[unique_idx] = np.arange(1, len(unique_idx) + 1)
    stats = _ContextStats(
        discounts, context_ids.take(index.places).astype(int), counts, None, counts
    )
    return stats, context_ids.take(index.find(query_hashes)).astype(int), candidate_idx


def _score_ngrams(
    smoothing: _SmoothingParams, stored: list[ShuffleBlock], sent: list[ShuffleBlock]
) -> Iterator:
    """Yield the queried n-grams' document keys and weights, summed over levels 2 and above."""
    discounts = smoothing.discounts
    bigrams = read_all_rows(stored, _PAIRS, 5)
    raw_counts = read_all_rows(stored, _COUNTS, len(discounts) + 1)
    higher_levels = (
        _compute_continuation_counts(raw_counts, n) for n in range(3, len(discounts))
    )
    levels = [
        (row_hashes(*rows[1:-2]), *rows[-2:]) for rows in (bigrams[:-1], *higher_levels)
    ]
    for queries in iter_row_chunks(sent, _ASKED_NGRAMS):
        weights = np.zeros_like(queries[0])
        active_idx = np.arange(queries.shape[1])
        log_probs = None
        for level, (context_hashes, tokens, counts) in enumerate(levels, 2):
            query_hashes = row_hashes(*queries[1:level])
            # A context that extends before its text is too short for this level and must not match.
            query_hashes[queries[level - 1] == NULL_TOKEN] = 0
            stats, context_ids, candidate_idx = _lookup_contexts(
                discounts[level], context_hashes, counts, query_hashes
            )
            matched_idx = np.flatnonzero((context_ids > 0).take(active_idx))
            active_idx = active_idx.take(matched_idx)
            row_idx = _find_row_indices(
                [(context_hashes ^ tokens).take(candidate_idx)],
                [(query_hashes ^ queries[-1]).take(active_idx)],
            )
            hits = np.flatnonzero(row_idx >= 0)
            active_idx = active_idx.take(hits)
            matched_idx = matched_idx.take(hits)
            row_idx = candidate_idx.take(row_idx.take(hits))
            log_probs = (
                bigrams[-1].take(row_idx).view(np.float64)
                if log_probs is None
                else log_probs.take(matched_idx)
            )
            log_probs, gains = stats.interpolate(
                context_ids.take(active_idx), counts.take(row_idx), log_probs
            )
            weights += stats.weights.take(context_ids)
            weights[active_idx] += gains
        yield queries[0], weights


def _score_words(stored: list[ShuffleBlock], sent: list[ShuffleBlock]) -> Iterator:
    """Yield the queried words' document keys and weights, summed over levels 0 and 1."""
    words = read_all_rows(stored, _WORDS, 4)
    index = HashIndex(row_hashes(*words[:2]))
    weights = np.append(words[2], 0)
    for doc_keys, shapes, tokens in iter_row_chunks(sent, _ASKED_WORDS):
        shape_idx = index.find(row_hashes(shapes, tokens))
        unigram_idx = index.find(row_hashes(np.full_like(shapes, NULL_TOKEN), tokens))
        yield doc_keys, weights[np.where(shape_idx < 0, unigram_idx, shape_idx)]


def _score_shard(
    n_groups: int,
    smoothing: _SmoothingParams,
    stored: list[ShuffleBlock],
    sent: list[ShuffleBlock],
) -> Iterator[ShuffleBlock]:
    """Yield one shard's partial token counts and weights, hash-partitioned by document key."""
    for totals in iter_row_chunks(sent, _TOTALS):
        yield from partition_by_shard(
            _hash_to_buckets(totals[0], n_groups), _TOTALS, totals
        )
    for scores in (_score_words(stored, sent), _score_ngrams(smoothing, stored, sent)):
        for doc_keys, weights in scores:
            starts = find_run_offsets(doc_keys)[:-1]
            doc_keys = doc_keys[starts]
            weights = np.add.reduceat(weights, starts)
            totals = np.vstack([doc_keys, np.zeros_like(doc_keys), weights])
            yield from partition_by_shard(
                _hash_to_buckets(doc_keys, n_groups), _TOTALS, totals
            )


def _sum_owner_totals(parcels: pa.Table) -> pa.Table:
    totals = sum_chunks_by_key(
        iter_row_chunks(iter_shuffle_blocks([parcels]), _TOTALS), n_values=2
    )
    return pa.table(list(totals), ["_owner", "n_tokens", "weight"])


def _owner(docs_df: DataFrame) -> Column:
    """Return an integer document key: `doc_id` if it is a non-null integer, otherwise its hash."""
    id_hash = xxhash64("doc_id", isnull("doc_id"))
    is_integral = isinstance(docs_df.select("doc_id").schema[0].dataType, IntegralType)
    return (coalesce("doc_id", id_hash) if is_integral else id_hash).alias("_owner")


def compute_perplexities(
    docs_df: DataFrame,
    model: NgramModel,
    keep: Sequence[str] = (),
    hot_ngrams: int = HOT_NGRAMS,
    wave_bytes: int = 0,
) -> DataFrame:
    """Compute `n_tokens` (including the end-of-text token) and `perplexity` for each `doc_id`.

    Among the n-grams sharded by predicted token, the `hot_ngrams` most frequent are broadcast to
    avoid join skew. All other document n-grams are joined to the model's shards, which are not
    shuffled. The result is independent of the broadcast and of the number of shards and waves.
    Rows that share a `doc_id`, including null, are scored as one document, which takes the minimum
    of each `keep` column. If the disk has space for the resulting tokens, raise `wave_bytes` to
    score up to that much text per wave and read the model less often.
    """
    spark = docs_df.sparkSession
    doc_key = _owner(docs_df)
    lexicon = model.lexicon
    texts_df = docs_df.select(doc_key, whole_text())
    size = octet_length("text").alias("_bytes")
    with setting(spark, EAGER_SHUFFLE_CLEANUP, "true"):
        schema = "key long, weight long, uses long"
        words_df = map_batches(
            model.store.read(_WORDS),
            partial(_extract_word_weights, model.order),
            schema,
        )
        hot_table = _get_most_frequent(words_df, hot_ngrams).drop_columns("uses")
        hot_weights = broadcast_singleton(
            spark, _HotWeights, model.spelling, model.smoothing.shapes, hot_table
        )
        partial_dfs = [
            materialize_as_table(docs_df.select(doc_key, "doc_id", *keep, size))
        ]
        n_bytes = partial_dfs[0].agg(F.sum("_bytes")).first()[0] or 0
        n_waves = min(n_bytes // max(wave_bytes, MIN_WAVE_BYTES) + 1, MAX_WAVES)
        n_groups = n_bytes // n_waves // GROUP_BYTES + 1
        for wave in range(n_waves):
            wave_df = texts_df.filter(pmod(xxhash64("_owner"), lit(n_waves)) == wave)
            queries_df = to_parcels(wave_df, partial(_ask, lexicon, hot_weights))
            scores_df = model.store.join(
                queries_df, partial(_score_shard, n_groups, model.smoothing)
            )
            schema = "_owner long, n_tokens long, weight long"
            totals_df = scores_df.groupBy("shard").applyInArrow(
                _sum_owner_totals, schema
            )
            partial_dfs.append(materialize_as_table(totals_df))
        hot_weights.release()

    backoff = int(model.smoothing.empty.weights[NULL_TOKEN]) * WEIGHT_UNIT
    by_document = union_all(partial_dfs).groupBy("_owner")
    return by_document.agg(
        *(F.min(name).alias(name) for name in ["doc_id", *keep]),
        F.sum("n_tokens").alias("n_tokens"),
        exp(-backoff - F.sum("weight") * WEIGHT_UNIT / F.sum("n_tokens")).alias(
            "perplexity"
        ),
    ).drop("_owner")
