"""An Aho-Corasick automaton over word ids, stored in three flat arrays.

See Aho and Corasick, "Efficient String Matching" (1975). With words as symbols and 16 bytes per
state, every n-gram of a benchmark suite fits in worker memory; a character trie is far larger.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from feedmill.llm.arrays import lengths_to_offsets

# OTHER is the out-of-vocabulary symbol; ROOT is the initial state, where nothing has matched.
OTHER = ROOT = 0
LANE_LENGTH = 128


class AhoCorasickAutomaton:
    """Matcher for the patterns `symbols[start : start + length]`; `finals` holds their end states.

    States are numbered breadth-first, so their incoming edges, encoded as `parent << 32 | symbol`,
    are sorted and the goto function is a binary search.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.finals = np.zeros(len(starts), np.int64)
        levels = [np.array([OTHER])]
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            edges = self.finals[is_active] << 32 | symbols[starts[is_active] + depth]
            unique_edges, edge_indices = np.unique(edges, return_inverse=True)
            self.finals[is_active] = sum(map(len, levels)) + edge_indices
            levels.append(unique_edges)
        self._level_bounds = lengths_to_offsets(list(map(len, levels)))
        self._edges = np.concatenate(levels)
        del levels

        # A state's output is the longest pattern ending there, found by following failure links.
        self._failure, self._output = np.zeros((2, len(self._edges)), np.int32)
        self._output[self.finals] = self.finals
        for start, end in pairwise(self._level_bounds[2:]):
            edges = self._edges[start:end]
            outputs = self._output[start:end]
            self._failure[start:end] = self._step(
                self._failure[edges >> 32], edges & 0xFFFFFFFF
            )
            self._output[start:end] = np.where(
                outputs, outputs, self._output[self._failure[start:end]]
            )

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.full(len(states), ROOT)
        lanes = np.flatnonzero(symbols != OTHER)
        states = states[lanes]
        while len(lanes):
            edge_keys = states.astype(np.int64) << 32 | symbols[lanes]
            candidates = self._edges.searchsorted(edge_keys, "right") - 1
            has_edge = self._edges[candidates] == edge_keys
            next_states[lanes[has_edge]] = candidates[has_edge]
            needs_fallback = ~has_edge & (states != ROOT)
            lanes = lanes[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states

    def depths(self, states: np.ndarray) -> np.ndarray:
        """Return the trie depth of each state, in symbols."""
        return self._level_bounds.searchsorted(states, "right") - 1

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and final state of every match, sorted by position.

        The scan is vectorized across lanes (fixed-length chunks of the text). A state depends on
        no more symbols than the longest pattern has, so overlapping lanes by that length puts each
        lane in the correct state at the start of its chunk.
        """
        overlap = len(self._level_bounds) - 2
        n_lanes = len(text) // LANE_LENGTH + 1
        padded = np.pad(
            text, (overlap, n_lanes * LANE_LENGTH - len(text)), constant_values=OTHER
        )
        visited = np.full((overlap + LANE_LENGTH + 1, n_lanes), ROOT)
        for step in range(overlap + LANE_LENGTH):
            visited[step + 1] = self._step(
                visited[step], padded[step::LANE_LENGTH][:n_lanes]
            )
        outputs = self._output[visited[overlap + 1 :]].T.ravel()
        matches = [np.stack([np.flatnonzero(outputs), outputs[outputs != ROOT]])]
        while matches[-1].size:
            ends = matches[-1][0]
            suffix_states = self._output[self._failure[matches[-1][1]]]
            matches.append(np.stack([ends, suffix_states])[:, suffix_states != ROOT])
        ends, states = np.hstack(matches)
        order = np.argsort(ends, kind="stable")
        return ends[order], states[order]
