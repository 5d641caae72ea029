"""Exact top-k BM25 search within one shard of an inverted index, pruned by block-max WAND.

Broder et al., "Efficient Query Evaluation using a Two-Level Retrieval Process" (2003), and Ding and
Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). A document is fully scored
only if its list-level upper bound, and then its block-level upper bound, reach the current k-th
best score.

As in WAND when it always advances the rarest term, the posting lists of frequent terms are skipped:
pivot selection uses their maximum impacts, and they are read only at pivots that pass the block-max
check. Unlike in WAND, lists advance over the whole shard at once instead of posting by posting, and
long lists are processed for a batch of queries together. A list that has advanced to a document
contributes its actual impact, and pivots with the highest upper bounds are scored first.

Impacts are integers in units of 1e-6, so sums are exact in any order and ties compare equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedmill.llm.arrays import lengths_to_offsets, to_binary_array, find_run_offsets

SCORE_UNIT = 1e-6
BLOCK_DOCS = 32
# A posting list is long if it covers at least 1 in N documents. Only long lists are worth skipping.
LONG_LIST_THRESHOLD = 20
# Cap on the skipped lists' share of the long lists' summed max impacts; more would weaken pruning.
SKIP_FRACTION = 0.02
# Number of (query, document) or (query, long list) pairs held in memory per batch.
PAIRS_PER_BATCH = 2**22

POSTING_DTYPE = np.dtype([("doc", "<u4"), ("impact", "<u4")])


class Postings(NamedTuple):
    """A shard's posting lists, longest first. `terms[i]` has `sizes[i]` documents and counts."""

    terms: pa.Array
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray


def build_postings(words: list[pa.Array], doc_lengths: np.ndarray) -> Postings:
    """Build posting lists from the words of at most 65,536 documents, numbered from 0."""
    encoded = pa.chunked_array(words, pa.string()).dictionary_encode().combine_chunks()
    pairs = encoded.indices.to_numpy().astype(np.int64) << 16
    pairs |= np.repeat(np.arange(len(doc_lengths), dtype=np.uint16), doc_lengths)
    pairs.sort()
    run_offsets = find_run_offsets(pairs)
    pairs = pairs[run_offsets[:-1]]
    term_freqs = np.diff(run_offsets).astype("<u4")
    sizes = np.bincount(pairs >> 16)
    order = np.argsort(-sizes, kind="stable")
    offsets = lengths_to_offsets(sizes)
    columns = pairs.astype("<u2"), term_freqs
    lists = (
        _gather_lists(to_binary_array(col, offsets), order, col.dtype)
        for col in columns
    )
    return Postings(encoded.dictionary.take(order), sizes[order], *lists)


def _gather_lists(lists: pa.Array, indices: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(lists.take(indices).buffers()[2] or b"", dtype)


class _QueryPostingLists(NamedTuple):
    """A query's terms. The first `n_skipped` long lists are skipped and add at most `ceiling`."""

    long: np.ndarray
    short: np.ndarray
    n_skipped: int
    ceiling: int


class ShardSearcher:
    """Searches posting lists that are sorted longest first and have precomputed impacts.

    Ties go to the lower document id. Long lists are stored as dense arrays for O(1) lookup by
    document, which takes at most `LONG_LIST_THRESHOLD` times the memory of their sparse form.
    """

    def __init__(
        self, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int
    ):
        postings = np.empty(len(docs), POSTING_DTYPE)
        postings["doc"], postings["impact"] = docs, impacts
        offsets = lengths_to_offsets(sizes)
        self._lists = to_binary_array(postings.view(np.uint64), offsets)
        n_long = np.count_nonzero(sizes * LONG_LIST_THRESHOLD >= n_docs)
        n_blocks = -(-n_docs // BLOCK_DOCS)
        term_ids = np.repeat(np.arange(n_long), sizes[:n_long])
        long_end = offsets[n_long]
        exact_dtype = (
            np.float32 if impacts[:long_end].max(initial=0) <= 2**24 else np.float64
        )
        self._long = np.zeros((n_blocks * BLOCK_DOCS, n_long), exact_dtype)
        self._long[docs[:long_end], term_ids] = impacts[:long_end]
        block_max = self._long.reshape(n_blocks, BLOCK_DOCS, n_long).max(axis=1)
        self._block_max = block_max.T.astype(np.int64, order="C")
        self._list_max = self._block_max.max(axis=1)
        self._block_starts = np.arange(n_blocks) * BLOCK_DOCS
        self.n_scored = 0

    def _ranked(
        self, docs: np.ndarray, short_scores: np.ndarray, long_terms: np.ndarray
    ) -> np.ndarray:
        """Fully score documents and return sort keys that rank by score, then lower document id."""
        self.n_scored += len(docs)
        long_scores = (
            self._long.take(docs, axis=0)
            .take(long_terms, axis=1)
            .sum(axis=1, dtype=np.float64)
        )
        return (short_scores[docs] + long_scores).astype(np.int64) << 16 | 0xFFFF - docs

    def _lists_of(self, terms: np.ndarray) -> _QueryPostingLists:
        n_long = terms.searchsorted(len(self._list_max))
        upper_bounds = self._list_max[terms[:n_long]].cumsum()
        n_skipped = (
            upper_bounds.searchsorted(int(SKIP_FRACTION * upper_bounds[-1]))
            if n_long
            else 0
        )
        skipped_bound = int(upper_bounds[n_skipped - 1]) if n_skipped else 0
        return _QueryPostingLists(
            terms[:n_long], terms[n_long:], n_skipped, skipped_bound
        )

    def _advance(self, queries: Sequence[_QueryPostingLists]) -> np.ndarray:
        """Return a tight upper bound on the non-skipped long lists' score per query and document.

        Queries share these lists, so a single matrix product reads them once for the whole batch.
        """
        query_weights = np.zeros((len(queries), len(self._list_max)), self._long.dtype)
        for row, lists in zip(query_weights, queries):
            # Inflate the weights to cover the worst-case rounding error of summing these impacts.
            row[lists.long[lists.n_skipped :]] = (1 + 2**-23) ** (len(lists.long) + 1)
        return query_weights @ self._long.T

    def _best(
        self, lists: _QueryPostingLists, long_bounds: np.ndarray, k: int, min_score: int
    ) -> np.ndarray:
        """Return the sort keys of the top `k` documents scoring at least `min_score`, descending."""
        short_postings = _gather_lists(self._lists, lists.short, POSTING_DTYPE)
        short_scores = np.bincount(
            short_postings["doc"], short_postings["impact"], len(long_bounds)
        )
        partial_bounds = np.add(short_scores, long_bounds, dtype=np.float64)

        # With no minimum score, seed the threshold from the top document of each top-k block.
        threshold = max(min_score, 1)
        if not min_score and len(self._block_starts) >= k:
            seed_docs = (
                partial_bounds.reshape(-1, BLOCK_DOCS).argmax(axis=1)
                + self._block_starts
            )
            seed_docs = seed_docs[partial_bounds[seed_docs].argsort()[-k:]]
            threshold = max(
                int(self._ranked(seed_docs, short_scores, lists.long).min()) >> 16, 1
            )

        pivots = (partial_bounds >= threshold - lists.ceiling).nonzero()[0]
        top_keys = np.empty(0, np.int64)
        batch_size = 4 * k
        skipped = lists.long[: lists.n_skipped]
        if not len(pivots):
            return top_keys
        bounds = (
            partial_bounds[pivots]
            + self._block_max[skipped].sum(axis=0)[pivots // BLOCK_DOCS]
        )
        while len(candidates := (bounds >= threshold).nonzero()[0]):
            candidates = candidates[bounds[candidates].argsort()]
            top_keys = np.concatenate(
                [
                    top_keys,
                    self._ranked(
                        pivots[candidates[-batch_size:]], short_scores, lists.long
                    ),
                ]
            )
            top_keys = np.sort(top_keys)[-k:]
            if len(top_keys) == k:
                threshold = max(threshold, int(top_keys[0]) >> 16)
            pivots = pivots[candidates[:-batch_size]]
            bounds = bounds[candidates[:-batch_size]]
            batch_size = 4 * batch_size
        return top_keys[top_keys >= threshold << 16][::-1]

    def tops(
        self, queries: Iterable[np.ndarray], k: int, min_scores: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the `top` result for each query, excluding documents below its minimum score."""
        requests = zip(map(self._lists_of, queries), min_scores, strict=True)
        for batch in batched(requests, PAIRS_PER_BATCH // max(self._long.shape) + 1):
            for (lists, min_score), long_bounds in zip(
                batch, self._advance([lists for lists, _ in batch])
            ):
                top_keys = self._best(lists, long_bounds, k, min_score)
                yield 0xFFFF - (top_keys & 0xFFFF), top_keys >> 16

    def top(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` documents matching any of `terms` (sorted ascending), with scores."""
        return next(self.tops([terms], k, [0]))
