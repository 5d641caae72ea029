"""Byte trigram language model that assigns a probability to any word, including unseen ones.

Uses Witten-Bell smoothing (Witten and Bell, "The Zero-Frequency Problem", 1991).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm.arrays import flatten_bytes
from feedmill.llm.tasks import BATCH_BYTES, map_batches, rebatch

# This byte never occurs in UTF-8, so it can mark the start and end of a word.
WORD_BOUNDARY = 0xFF


def _extract_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed trigram ending at each byte or end marker, and each word's start offset."""
    data, offsets = flatten_bytes(words)
    padded = np.insert(data, np.append([0, 0], offsets[1:]), WORD_BOUNDARY).astype(
        np.int64
    )
    first_bytes = np.where(padded[1:-1] == WORD_BOUNDARY, WORD_BOUNDARY, padded[:-2])
    return first_bytes << 16 | padded[1:-1] << 8 | padded[2:], offsets[:-1] + np.arange(
        len(words)
    )


class SpellingModel:
    """Byte trigram model whose size is bounded by the alphabet, regardless of vocabulary size."""

    def __init__(self, trigrams: np.ndarray, counts: np.ndarray):
        self._levels = []
        for mask in (0xFF, 0xFFFF, 0xFFFFFF):
            ngram_counts = pd.Series(counts).groupby(trigrams & mask).sum()
            contexts = ngram_counts.groupby(ngram_counts.index.to_numpy() >> 8)
            self._levels.append((mask, ngram_counts, contexts.sum(), contexts.size()))

    def log_chances(self, words: pa.Array) -> np.ndarray:
        """Return the log-probability of each word, including its end-of-word marker."""
        trigrams, starts = _extract_trigrams(words)
        codes, unique_trigrams = pd.factorize(trigrams)
        probs = np.full(len(unique_trigrams), 1 / 256)
        for mask, ngram_counts, context_totals, type_counts in self._levels:
            ngrams = unique_trigrams & mask
            count = ngram_counts.reindex(ngrams, fill_value=0).to_numpy()
            total = context_totals.reindex(ngrams >> 8, fill_value=0).to_numpy()
            num_types = type_counts.reindex(ngrams >> 8, fill_value=1).to_numpy()
            probs = (count + num_types * probs) / (total + num_types)
        return np.add.reduceat(np.log(probs)[codes], starts)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in rebatch(batches, BATCH_BYTES):
        yield np.unique(_extract_trigrams(batch[0])[0], return_counts=True)


def train_spelling_model(words: DataFrame) -> SpellingModel:
    """Train on a single column of distinct words. Empty input gives a uniform byte distribution."""
    counts = (
        map_batches(words, _count_trigrams, "trigram long, n long")
        .groupBy("trigram")
        .sum("n")
    )
    return SpellingModel(*(column.to_numpy() for column in counts.toArrow().columns))
