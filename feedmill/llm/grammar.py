"""Re-Pair compression of a sequence of ids, with random access.

Larsson and Moffat, "Off-line Dictionary-Based Compression" (2000). Instead of one pair at a time,
each pass replaces thousands of the most frequent pairs, so it can be vectorised with NumPy. When
two pairs overlap, the more frequent one takes precedence, as in the sequential algorithm.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from feedmill.llm.arrays import lengths_to_offsets, find_run_offsets

MAX_RULES = 32_768
PAIRS_PER_PASS = 8192
# A rule takes as much space as four symbols, so replacing rarer pairs saves nothing.
MIN_OCCURRENCES = 4
MIN_SAVING_PER_PASS = 0.002
MARK_INTERVAL = 1024

SLOT_BITS = 18
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A compressed sequence. Symbols below `len(terminals)` index `terminals`; the rest are rules.

    `rules` holds the flattened symbol pairs of the rules, `lengths` the expanded length of each
    symbol, and `marks` the uncompressed offset of every `MARK_INTERVAL`th symbol of `sequence`.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in `[start, stop)`, expanding only the symbols that cover them."""
        mark = np.searchsorted(self.marks, start, "right") - 1
        symbols = self.sequence[
            mark * MARK_INTERVAL : np.searchsorted(self.marks, stop) * MARK_INTERVAL
        ]
        offsets = lengths_to_offsets(self.lengths.take(symbols)) + int(self.marks[mark])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = symbols[first:last]
        positions = offsets[first:last] - offsets[first]
        leaves = np.empty(offsets[last] - offsets[first], self.sequence.dtype)
        pairs = self.rules.reshape(-1, 2)
        while len(symbols):
            leaves[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.terminals))
            left, right = pairs.take(
                symbols[nonterminals] - np.intp(len(self.terminals)), axis=0
            ).T
            positions = positions[nonterminals]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self.lengths.take(left)])
        return self.terminals.take(
            leaves[start - offsets[first] : stop - offsets[first]]
        )


def _slots(keys: np.ndarray) -> np.ndarray:
    bits = 8 * keys.itemsize
    return keys * keys.dtype.type(GOLDEN_RATIO_64 >> 64 - bits) >> bits - SLOT_BITS


def _find_frequent_pairs(keys: np.ndarray, limit: int) -> np.ndarray:
    """Return the top keys by descending frequency. Break ties by hash so long repeats shrink evenly."""
    sorted_keys = np.sort(keys)
    lag = MIN_OCCURRENCES - 1
    frequent_keys = sorted_keys[lag:].compress(sorted_keys[lag:] == sorted_keys[:-lag])
    run_offsets = find_run_offsets(frequent_keys)
    distinct_keys = frequent_keys[run_offsets[:-1]]
    priority = np.diff(run_offsets) << SLOT_BITS | _slots(distinct_keys).astype(
        np.int64
    )
    return distinct_keys[np.argsort(-priority, kind="stable")[:limit]]


def _find_pair_occurrences(
    keys: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping pair occurrences and their indices in `pairs`."""
    unranked = np.uint16(len(pairs))
    rank_table = np.zeros(2**SLOT_BITS, np.uint16)
    # On a hash collision, the less frequent pair is deferred to a later pass.
    slots, best_ranks = np.unique(_slots(pairs), return_index=True)
    rank_table[slots] = best_ranks
    ranks = rank_table.take(_slots(keys))
    ranks = np.maximum(ranks, (pairs.take(ranks) != keys) * unranked)
    # In a run of identical symbols, skip every second pair to avoid overlaps.
    repeats = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    run_offsets = find_run_offsets(repeats - np.arange(len(repeats)))
    index_in_run = np.arange(len(repeats)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    ranks[repeats[index_in_run % 2 == 0]] = unranked
    is_selected = ranks < unranked
    is_selected[1:] &= ranks[1:] < ranks[:-1]
    is_selected[:-1] &= ranks[:-1] < ranks[1:]
    positions = np.flatnonzero(is_selected)
    return positions, ranks[positions]


def compress(ids: np.ndarray, max_rules: int = MAX_RULES) -> Grammar:
    """Replace frequent pairs with rules until `max_rules` are tried or a pass saves too little."""
    is_used = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_used).astype(np.uint32)
    fits_uint16 = len(terminals) + max_rules <= 2**16
    symbol_dtype, key_dtype, bits = (
        (np.uint16, np.uint32, 16) if fits_uint16 else (np.uint32, np.uint64, 32)
    )
    sequence = (np.cumsum(is_used) - 1).astype(symbol_dtype).take(ids)
    rules = np.empty(0, symbol_dtype)
    lengths = np.ones(len(terminals), np.uint32)
    while max_rules:
        keys = sequence[:-1].astype(key_dtype) << bits | sequence[1:]
        pairs = _find_frequent_pairs(keys, min(PAIRS_PER_PASS, max_rules))
        if not len(pairs):
            break
        max_rules -= len(pairs)
        positions, ranks = _find_pair_occurrences(keys, pairs)
        is_rule = np.bincount(ranks, minlength=len(pairs)) > 0
        sequence[positions] = (
            (len(lengths) + np.cumsum(is_rule) - 1).astype(symbol_dtype).take(ranks)
        )
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        new_rules = np.column_stack([pairs[is_rule] >> bits, pairs[is_rule]]).astype(
            symbol_dtype
        )
        rules = np.append(rules, new_rules)
        lengths = np.append(lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32))
        if len(positions) < MIN_SAVING_PER_PASS * len(sequence):
            break
    marks = lengths_to_offsets(lengths.take(sequence))[::MARK_INTERVAL].astype(
        np.uint32
    )
    return Grammar(terminals, rules, lengths, sequence, marks)
