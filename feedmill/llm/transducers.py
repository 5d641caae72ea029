"""Vectorized execution of a deterministic transducer over all chunks of a text.

A chunk's state map gives the exit state and emitted count for each possible entry state. Map
composition is associative, so a parallel prefix scan finds each chunk's actual entry state and
cumulative count (Ladner and Fischer, "Parallel Prefix Computation", 1980). Chunks are stored as
matrix columns, so a single NumPy step advances all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Prime, so that chunks of a periodic text start at every offset within the period.
CHUNK_LENGTH = 127
WARM_UP_LENGTH = 16

type Step = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Scan(NamedTuple):
    entries: np.ndarray
    totals: np.ndarray
    final_state: int


def _advance(
    step: Step, chunks: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(states), np.int64)
    for symbols in chunks:
        states, outputs = step(states, symbols)
        counts += outputs
    return states, counts


def _build_state_maps(step: Step, chunks: np.ndarray, start: int) -> np.ndarray:
    """Return entry states, exit states and counts, each indexed [chunk, slot]; unused slots are -1.

    Each map covers only candidate entry states: one predicted from the symbols just before the
    chunk, plus every exit state in the previous chunk's map.
    """
    n_chunks = chunks.shape[1]
    predicted_states, _ = _advance(
        step, chunks[-WARM_UP_LENGTH:, :-1], np.zeros(n_chunks - 1, np.intp)
    )
    chunk_ids, states, slots = (
        np.arange(n_chunks),
        np.append(start, predicted_states),
        [],
    )
    while len(chunk_ids):
        exit_states, counts = _advance(
            step, chunks.take(chunk_ids, axis=1) if slots else chunks, states
        )
        slots.append(np.full((3, n_chunks), -1))
        slots[-1][:, chunk_ids] = states, exit_states, counts
        chunk_ids, states = (
            chunk_ids[chunk_ids < n_chunks - 1] + 1,
            exit_states[chunk_ids < n_chunks - 1],
        )
        is_new = np.all(
            [entry_states[chunk_ids] != states for entry_states, _, _ in slots], axis=0
        )
        chunk_ids, states = chunk_ids[is_new], states[is_new]
    return np.stack(slots, axis=2)


def compose_prefixes(next_slots: np.ndarray, counts: np.ndarray) -> None:
    """Replace map `i` in place with the composition of maps 0 to `i`, in O(log n) steps."""
    stride = 1
    while stride < len(next_slots):
        intermediate_slots = next_slots[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate_slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(
            next_slots[stride:], intermediate_slots, axis=1
        )
        stride *= 2


def scan(step: Step, chunks: np.ndarray, start: int = 0) -> Scan:
    """Compute each chunk's entry state and inclusive cumulative count, plus the final state."""
    entry_states, exit_states, counts = _build_state_maps(step, chunks, start)
    next_slots = np.zeros_like(exit_states)
    for slot in range(1, entry_states.shape[1]):
        next_slots[:-1][exit_states[:-1] == entry_states[1:, slot, None]] = slot
    compose_prefixes(next_slots, counts)
    selected_slots = np.append(0, next_slots[:-1, 0])
    return Scan(
        entry_states[np.arange(len(selected_slots)), selected_slots],
        counts[:, 0],
        int(exit_states[-1, selected_slots[-1]]),
    )


def compute_outputs(step: Step, chunks: np.ndarray) -> np.ndarray:
    """Return the transducer's output for each symbol, in input order."""
    states = scan(step, chunks).entries
    outputs = np.empty(chunks.shape, np.uint8)
    for position, symbols in enumerate(chunks):
        states, outputs[position] = step(states, symbols)
    return outputs.T.ravel()


def as_chunks(symbols: np.ndarray) -> np.ndarray:
    """Reshape to [position in chunk, chunk]. The length must be a multiple of `CHUNK_LENGTH`."""
    return np.ascontiguousarray(symbols.reshape(-1, CHUNK_LENGTH).T)
