"""Shared subword tokenizer utilities: BPE merging and a per-word encoding cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from feedmill.llm.arrays import to_binary_array, flatten_bytes, to_list_array

WORD_CACHE_SIZE = 1_000_000
MAX_CACHED_WORD_BYTES = 48


def apply_bpe_merges(symbols: str, ranks: Mapping[tuple[str, str], float]) -> list[str]:
    """Apply BPE by repeatedly merging the lowest-rank adjacent pair, leftmost first on ties."""
    parts, get_rank = list(symbols), ranks.get
    pair_ranks = [get_rank(pair, inf) for pair in pairwise(parts)]
    while pair_ranks and (min_rank := min(pair_ranks)) < inf:
        i = pair_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del pair_ranks[i]
        if i:
            pair_ranks[i - 1] = get_rank((parts[i - 1], parts[i]), inf)
        if i < len(pair_ranks):
            pair_ranks[i] = get_rank((parts[i], parts[i + 1]), inf)
    return parts


class WordCache:
    """Cache of token ids, packed as 32-bit integers, for up to `capacity` short words."""

    def __init__(self, capacity: int = WORD_CACHE_SIZE):
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        split_mask: np.ndarray,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
    ) -> pa.ListArray:
        """Return each text's ids. `split_mask[i]` means no token spans bytes `i` and `i + 1`."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(
            self._look_up(unique_words, encode_words), pa.large_binary()
        )
        ids, id_offsets = flatten_bytes(packed_ids.take(words.indices))
        return to_list_array(
            ids.view(np.int32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _look_up(self, words: list[bytes], encode_words: Callable) -> list[bytes]:
        packed_ids = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        uncached = [words[i] for i in miss_indices]
        for i, word, ids in zip(
            miss_indices, uncached, encode_words(uncached), strict=True
        ):
            packed_ids[i] = ids
            if len(word) <= MAX_CACHED_WORD_BYTES:
                self._known[word] = ids
        if len(self._known) > self._capacity:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        return packed_ids
