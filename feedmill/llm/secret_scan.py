"""Detect credentials in text using only Spark SQL expressions.

Regular expressions match well-known formats. Other long tokens are scored with two character-level
Markov chains, one trained on random strings and one on ordinary identifiers: a key of unknown format
is far more likely under the first, a long variable name or compound word under the second.
"""

from __future__ import annotations

import json
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    broadcast,
    btrim,
    col,
    concat,
    concat_ws,
    date_add,
    element_at,
    elt,
    explode,
    flatten,
    from_json,
    greatest,
    initcap,
    isnotnull,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from feedmill.llm.corpus import sample_by_hash, whole_text
from feedmill.operators.frames import evaluate_once

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = r"[\w+/-]{16,}"
SECRET_KINDS = ("assign", "access", "hex", "random")

# Markov state 0 is the start of a token; state n is the nth character of this alphabet.
ALPHABET = string.ascii_lowercase + string.digits + string.ascii_uppercase + "_+/-"
NUM_STATES = len(ALPHABET) + 1
MIN_LOG_RATIO = 10.0
# Prevents weak evidence from accumulating into a false positive on long identifiers.
MIN_LOG_RATIO_PER_CHARACTER = 0.5

SAMPLE_DOCUMENTS = 500
SAMPLE_KEYS = 4000
# Words that commonly appear in identifiers, regardless of the corpus language.
CODE_WORDS = """get set add remove create update delete read write load save parse build check find
    user account customer order payment request response message error exception handler manager
    service client server config settings default value index count number length buffer stream
    file path folder table column query result status context factory builder connection timeout
    maximum minimum string object array list map key type name format version public private
    international application development environment authentication javascript background"""

CUMSUM_BLOCK_SIZE = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` references it repeatedly in nested lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _encode_states(token: Column) -> Column:
    """Prepend a start marker and cast to binary, which unlike a string has O(1) indexing."""
    return concat(lit(" "), token).cast("binary")


def _transition_positions(states: Column) -> Column:
    return sequence(lit(1), length(states) - 1)


def _transition_index(states: Column, position: Column) -> Column:
    """Encode the transition starting at `position` as `from * NUM_STATES + to`."""

    def state_at(pos: Column) -> Column:
        return F.position(substring(states, pos, 1).cast("string"), lit(ALPHABET))

    return state_at(position) * NUM_STATES + state_at(position + 1)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random versus ordinary tokens."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a non-empty token; positive means likely random."""
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return _let(
            _encode_states(token),
            lambda states: aggregate(
                _transition_positions(states),
                lit(0.0),
                lambda acc, pos: acc + log_ratios[_transition_index(states, pos)],
            ),
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.1
) -> RandomnessModel:
    """Fit both Markov chains on the `sample` and `is_random` columns.

    `smoothing` is the weight of the uniform distribution mixed into each chain. Rows with nulls or
    characters outside `ALPHABET` are ignored; with no rows, every token scores 0. At most
    `2 * NUM_STATES**2` counts are collected to the driver, regardless of the number of samples.
    """
    valid_samples = samples.filter(
        col("sample").rlike(r"\A[\w+/-]+\z") & isnotnull("is_random")
    )
    chains = valid_samples.select(
        "is_random", _encode_states(col("sample")).alias("chain")
    )
    positions = chains.select(
        "*", explode(_transition_positions(col("chain"))).alias("place")
    )
    transitions = positions.select(
        "is_random", _transition_index(col("chain"), col("place")).alias("step")
    )
    counts, state_totals = Counter(), Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition] = count
        state_totals[is_random, transition // NUM_STATES] += count

    def smoothed_prob(is_random: bool, transition: int) -> float:
        total = state_totals[is_random, transition // NUM_STATES]
        uniform = 1 / len(ALPHABET)
        observed = counts[is_random, transition] / total if total else uniform
        return (1 - smoothing) * observed + smoothing * uniform

    log_ratios = (
        log(smoothed_prob(True, i) / smoothed_prob(False, i))
        for i in range(NUM_STATES**2)
    )
    return RandomnessModel(tuple(round(ratio, 3) for ratio in log_ratios))


def generate_training_samples(
    docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training samples for use when no labelled data is available.

    Negative samples are `CODE_WORDS` and words from at most `max_documents` documents, combined in
    common naming conventions. Positive (random) samples are hashes in common key encodings.
    """
    spark = docs.sparkSession
    sampled_ids = sample_by_hash(docs.select("doc_id"), max_documents, "doc_id")
    texts = docs.select("doc_id", whole_text().alias("text"))
    texts = texts.join(broadcast(sampled_ids), "doc_id", "left_semi")
    texts = sample_by_hash(texts, max_documents, "doc_id", "text").select("text")
    code_words = split(lit(CODE_WORDS), r"\s+")
    keyed_words = transform(
        code_words, lambda word: struct(F.hash("id", word), word.alias("word"))
    )
    code_texts = spark.range(40).select(
        array_join(sort_array(keyed_words)["word"], " ").alias("text")
    )
    bigrams = regexp_extract_all("text", lit(r"\b[A-Za-z]{2,40} [A-Za-z]{2,40}\b"), 0)
    pairs = texts.union(code_texts).repartition(spark.sparkContext.defaultParallelism)
    pairs = pairs.select(explode(bigrams).alias("pair"))

    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    pair = col("pair")
    pair_hash = pmod(xxhash64("pair"), lit(10**9))
    date_suffix = date_add(lit("1990-01-01"), (pair_hash % 15_001).cast("int")).cast(
        "string"
    )
    styles = [
        join_words(pair, ""),
        join_words(pair, "_"),
        join_words(pair, "/"),
        join_words(initcap(pair), ""),
        concat(lit("get"), join_words(initcap(pair), "")),
        join_words(upper(pair), ""),
        join_words(upper(pair), "_"),
        concat_ws(
            "-",
            join_words(pair, "-"),
            when(pair_hash % 5 == 0, date_suffix),
            when(pair_hash % 7 == 0, pair_hash),
        ),
    ]
    negatives = pairs.select(
        elt((pair_hash % len(styles) + 1).cast("int"), *styles).alias("sample")
    )

    digest = sha2(col("id").cast("string"), 256)
    base64 = btrim(F.base64(unhex(digest)), lit("="))
    alphanumeric = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    keys = array(
        left(digest, lit(32)),
        base64,
        url_safe,
        upper(alphanumeric),
        lower(alphanumeric),
    )
    positives = spark.range(SAMPLE_KEYS).select(explode(keys).alias("sample"))
    return negatives.withColumn("is_random", lit(False)).union(
        positives.select("*", lit(True))
    )


def _cumulative_sum(values: Column) -> Column:
    """Compute an array's cumulative sums in blocks, because each append copies the array."""

    def prefix_sums(initial: Column, block: Column) -> Column:
        return aggregate(
            block,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        return _let(
            prefix_sums(lit(0), totals),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(
                    prefix_sums(offsets[i], block), 2, CUMSUM_BLOCK_SIZE
                ),
            ),
        )

    def split_into_blocks(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers), lit(CUMSUM_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(numbers, start, CUMSUM_BLOCK_SIZE)
        )

    return flatten(_let(_let(values, split_into_blocks), accumulate_blocks))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return the spans of the `pattern` matches that satisfy `predicate`.

    Offsets are cumulative lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        return struct(
            start, lit(SECRET_KINDS.index(kind)).alias("kind"), end.alias("end")
        )

    def locate_matches(matches: Column, is_accepted: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = _let(
            _cumulative_sum(lengths), lambda ends: zip_with(matches, ends, build_span)
        )
        accepted_spans = F.filter(spans, lambda _, i: is_accepted[i])
        return when(array_contains(is_accepted, True), accepted_spans).otherwise(
            array()
        )

    return _let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: _let(
            transform(matches, lambda match: predicate(match)),
            lambda is_accepted: locate_matches(matches, is_accepted),
        ),
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of the secrets found in its full text.

    A span has a `kind` and code point offsets `start` and `end` (exclusive). Kinds are `assign` (a
    password, token or key assignment), `access` (a cloud access key), `hex` (a long hexadecimal
    key) and `random` (a long token whose `model` score is at least `min_log_ratio` and at least 0.5
    nats per character). Spans are sorted by start, then by kind in that order; spans of different
    kinds may overlap.

    Returns one row per input row, including duplicates and null ids. Null or empty text has no
    spans. Empty input returns no rows, and other columns are ignored. Requires no shuffle.
    """

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
        )

    def looks_random(token: Column) -> Column:
        threshold = greatest(
            lit(min_log_ratio), length(token) * MIN_LOG_RATIO_PER_CHARACTER
        )
        return model.score(token) >= threshold

    text = col("text")
    raw_spans = concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_KEY_PATTERN),
        _find_match_spans(text, "random", LONG_TOKEN_PATTERN, looks_random),
    )
    labelled_spans = transform(
        sort_array(raw_spans),
        lambda span: struct(
            lit(list(SECRET_KINDS))[span["kind"]].alias("kind"),
            span["start"].cast("long").alias("start"),
            span["end"].cast("long").alias("end"),
        ),
    )
    texts = evaluate_once(
        docs.select("doc_id", col("text").alias("raw")), text=whole_text("raw")
    )
    return evaluate_once(texts, spans=labelled_spans).select("doc_id", "spans")
