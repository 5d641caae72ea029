"""64-bit hashing of rows and words, and a hash index for vectorised lookups."""

from __future__ import annotations

import numpy as np

from feedmill.llm.arrays import BLOCK_ROWS, map_blocks, lengths_to_offsets

# XXH64 prime constants.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def _hash_columns(*columns: np.ndarray) -> np.ndarray:
    hashes = _PRIME_5
    for column in columns:
        hashes ^= column.view(np.uint64)
        hashes *= _PRIME_1
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """Hash each row of the given 64-bit columns."""
    return map_blocks(_hash_columns, *columns)


def _compute_additive_hashes(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply one XXH64 round and the final avalanche, so hashes are mixed well enough to sum."""
    mixed = values * _PRIME_2
    mixed = (mixed << 31 | mixed >> 33) * _PRIME_1
    mixed ^= positions.view(np.uint64) + _PRIME_5
    mixed = (mixed << 27 | mixed >> 37) * _PRIME_1 + _PRIME_4
    mixed = (mixed ^ mixed >> 33) * _PRIME_2
    mixed = (mixed ^ mixed >> 29) * _PRIME_3
    return (mixed ^ mixed >> 32).view(np.int64)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range `data[start:end]` in full, reading it in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1, "V8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return chunks[starts].view("<u8") & _BYTE_PREFIX_MASKS.take(
            np.minimum(lengths, 8)
        )

    def hash_block(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        long_words = np.flatnonzero(lengths > 8)
        tail_hashes = lengths.copy()
        n_tail_chunks = lengths[long_words] - 1 >> 3
        word_indices = np.repeat(long_words, n_tail_chunks)
        tail_starts = lengths_to_offsets(n_tail_chunks)[:-1]
        offsets = (
            np.arange(1, len(word_indices) + 1) - np.repeat(tail_starts, n_tail_chunks)
            << 3
        )
        tail_chunks = read_chunks(
            starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        tail_hashes[long_words] += np.add.reduceat(
            _compute_additive_hashes(offsets, tail_chunks), tail_starts
        )
        return _hash_columns(read_chunks(starts, lengths), tail_hashes)

    return map_blocks(hash_block, starts, ends)


class HashIndex:
    """Maps hashes to positions. Duplicates share a canonical position, stored per row in `places`.

    Most lookups take one probe, into the slot addressed by the hash's high bits. Each entry packs
    the remaining bits, the 1-based position and a collision flag. Hashes displaced by a collision
    go into an overflow index.
    """

    def __init__(self, hashes: np.ndarray):
        self._bits = (2 * len(hashes) + 1).bit_length()
        self._entries = np.zeros(2**self._bits, np.int64)
        # Insert in reverse order so that the earliest hash keeps the slot on a collision.
        for end in range(len(hashes), 0, -BLOCK_ROWS):
            start = max(end - BLOCK_ROWS, 0)
            block = hashes[start:end][::-1].copy()
            entries = block << self._bits | np.arange(2 * end, 2 * start, -2)
            self._entries[self._slots(block)] = entries
        self.places = map_blocks(self._in_slots, hashes)
        self._others = np.flatnonzero(self.places < 0)
        if len(overflow_hashes := hashes[self._others]):
            self._entries[self._slots(overflow_hashes)] |= 1
            self._rest = HashIndex(row_hashes(overflow_hashes))
            self.places[self._others] = self._others[self._rest.places]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) >> 64 - self._bits).view(np.int64)

    def _in_slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's position, -1 if absent, or -2 if it may be in the overflow index."""
        entries = self._entries.take(self._slots(hashes), mode="wrap")
        entries ^= hashes << self._bits
        is_match = entries.view(np.uint64) < len(self._entries)
        return np.where(is_match, (entries >> 1) - 1, ~(entries & 1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the canonical position of each hash, or -1 if it is absent."""
        positions = map_blocks(self._in_slots, hashes)
        if len(unresolved := np.flatnonzero(positions < -1)):
            overflow_indices = self._rest.find(row_hashes(hashes[unresolved]))
            positions[unresolved] = np.where(
                overflow_indices < 0, -1, self._others[overflow_indices]
            )
        return positions

    def distinct(self) -> np.ndarray:
        """Return the canonical positions of the distinct hashes, in ascending order."""
        return np.flatnonzero(self.places == np.arange(len(self.places)))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by hash, storing each total at the hash's canonical position."""
        totals = np.zeros(len(self.places), np.int64)
        np.add.at(totals, self.places, values.astype(np.int64, copy=False))
        return totals
