"""Detect benchmark passages in training documents with an Aho-Corasick automaton.

Both inputs are normalised the same way: A-Z is lower-cased, and words are runs of digits, letters
and non-ASCII characters. Every word n-gram (window) of a benchmark item is a pattern, so a passage
matches regardless of case, punctuation, line breaks, or how much of the item was copied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from feedmill.llm.aho_corasick import OTHER, AhoCorasickAutomaton
from feedmill.llm.arrays import to_code_point_offsets, translate
from feedmill.llm.corpus import row_key, whole_text
from feedmill.llm.tasks import map_texts, broadcast_singleton
from feedmill.llm.words import IN_WORD, split_words
from feedmill.operators.frames import materialize_as_table, union_all

WINDOW_WORDS = 10
# An automaton uses about 30 times the memory of the text it is built from.
AUTOMATON_TEXT_BYTES = 8 * 1024**2

SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
MATCHES_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}"

type Span = tuple[int, int, int, int]


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Merge spans that overlap by at least one word."""
    merged: list[Span] = []
    for first_word, end_word, start, end in sorted(spans):
        if not merged or first_word >= merged[-1][1]:
            merged.append((first_word, end_word, start, end))
        elif end_word > merged[-1][1]:
            merged[-1] = (merged[-1][0], end_word, merged[-1][2], end)
    return merged


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return words.values, words.offsets.to_numpy()


def _locate_word_spans(
    text: pa.StringScalar, first_words: np.ndarray, end_words: np.ndarray
) -> list[Span]:
    """Convert ranges of normalised words to spans with code point offsets in the original text."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    boundaries = to_code_point_offsets(
        data, np.flatnonzero(np.diff(np.pad(translate(data, IN_WORD), 1)))
    )
    columns = (
        first_words,
        end_words,
        boundaries[2 * first_words],
        boundaries[2 * end_words - 1],
    )
    return list(zip(*(column.tolist() for column in columns)))


class WindowMatcher:
    """Matches texts against all word windows of benchmark items, given as `item_id` and `text`."""

    def __init__(self, items: pa.Table, window: int):
        words, offsets = _words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        word_counts = np.diff(offsets)
        item_indices = np.repeat(np.arange(len(items)), word_counts)
        lengths = np.minimum(word_counts, window)[item_indices]
        starts = np.flatnonzero(
            np.arange(len(words)) + lengths <= offsets[item_indices + 1]
        )
        self._automaton = AhoCorasickAutomaton(
            encoded.indices.to_numpy() + 1, starts, lengths[starts]
        )
        self._holders = np.sort(
            pd.unique(self._automaton.finals << 32 | item_indices[starts])
        )
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].to_pylist()

    def _items_with(self, states: np.ndarray) -> set[str]:
        states = np.unique(states)
        ranges = zip(*self._holders.searchsorted([states << 32, states + 1 << 32]))
        item_indices = (
            np.concatenate([self._holders[low:high] for low, high in ranges])
            & 0xFFFFFFFF
        )
        return {self._item_ids[i] for i in np.unique(item_indices)} - {None}

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, set[str], list[Span]]]:
        """Yield the word count, matched item ids and spans of all window matches for each text."""
        words, offsets = _words(texts)
        symbols = (
            pc.add(pc.index_in(words, self._vocabulary), 1).fill_null(OTHER).to_numpy()
        )
        match_ends, states = self._automaton.matches(
            np.insert(symbols, offsets[1:], OTHER)
        )
        text_starts = offsets + np.arange(len(offsets))
        ranges = pairwise(match_ends.searchsorted(text_starts).tolist())
        for i, (n_words, (low, high)) in enumerate(
            zip(np.diff(offsets).tolist(), ranges)
        ):
            if low == high:
                yield n_words, set(), []
                continue
            end_words = match_ends[low:high] - text_starts[i] + 1
            match_states = states[low:high]
            spans = _locate_word_spans(
                texts[i], end_words - self._automaton.depths(match_states), end_words
            )
            yield n_words, self._items_with(match_states), spans


def _scan_documents(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    keep: Sequence[str],
    inputs: Sequence[str] = (),
) -> DataFrame:
    get_matcher = broadcast_singleton(
        docs.sparkSession, WindowMatcher, items.toArrow(), window
    )

    def iter_matches(
        texts: pa.Array, prior_matches: pa.Array | None
    ) -> Iterator[tuple]:
        prior_rows = (
            [None] * len(texts) if prior_matches is None else prior_matches.to_pylist()
        )
        for (n_words, item_ids, spans), prior_row in zip(
            get_matcher().scan(texts), prior_rows
        ):
            if prior_row:
                item_ids.update(prior_row["item_ids"])
                spans += [tuple(span.values()) for span in prior_row["spans"]]
            spans = _merge_overlapping_spans(spans)
            yield n_words, sum(span[1] - span[0] for span in spans), sorted(
                item_ids
            ), spans

    def annotate(texts: pa.Array, prior_matches: pa.Array | None = None) -> list:
        return list(zip(*iter_matches(texts, prior_matches)))

    return map_texts(docs, annotate, MATCHES_SCHEMA, keep, inputs=inputs)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    keep: Sequence[str] = ("doc_id",),
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Search each document's full text for runs of `window` words that occur in a benchmark item.

    `benchmark` has `item_id` and the `text_columns`, such as a question and its answer. A benchmark
    text shorter than `window` is a single window, and one that is null or has no words matches
    nothing. An item with a null id still matches but is omitted from `item_ids`.

    Returns the `keep` columns, `n_words`, `n_hit` (words inside a matched window), `item_ids`
    (sorted as strings) and `spans`: the matched passages as word indices and as code point offsets
    into the original text, ends exclusive. Each input row produces one output row, including
    duplicates and rows with a null id; a null text has no words. Empty input produces no rows, and
    a result column replaces a `keep` column of the same name.

    A benchmark of up to `automaton_text_bytes` is broadcast as one automaton, and the documents are
    scanned once without a shuffle. A larger one is hash-partitioned into buckets of about that
    size; each bucket costs one scan, and the result is the same.
    """
    items = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(whole_text, text_columns))).alias("text"),
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_buckets = ceil(total_bytes / automaton_text_bytes)
    bucket_id = pmod(xxhash64("item_id", "text"), lit(n_buckets))
    *prior_buckets, last_bucket = (
        items.where(bucket_id == i) for i in range(n_buckets)
    )
    if not prior_buckets:
        return _scan_documents(docs, last_bucket, window, keep)

    keyed_docs = docs.select(row_key().alias("_row"), "text")
    matches = union_all(
        materialize_as_table(
            _scan_documents(keyed_docs, bucket, window, ["_row"])
            .where("n_hit > 0")
            .distinct()
        )
        for bucket in prior_buckets
    )
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    prior_matches = matches.groupBy("_row").agg(struct(*agg_exprs).alias("_earlier"))
    temp_column = "_" + max(docs.columns, key=len)
    joined = docs.join(prior_matches, row_key() == prior_matches["_row"], "left")
    docs_with_matches = joined.select(
        docs["*"], prior_matches["_earlier"].alias(temp_column)
    )
    return _scan_documents(docs_with_matches, last_bucket, window, keep, [temp_column])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_benchmark_passages` finds no match."""
    wrapped = docs.select(struct("*").alias("row"), "doc_id", "text")
    matches = find_benchmark_passages(wrapped, benchmark, keep=["row"], **options)
    return matches.where("n_hit = 0").select("row.*")
