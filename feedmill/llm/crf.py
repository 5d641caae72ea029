"""A linear-chain conditional random field, vectorised over batches of sequences.

Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Sequences are concatenated and
delimited by `offsets`. Tokens are rearranged in time-major order, so that one NumPy step of the
forward pass advances every sequence that is long enough, without padding.

For decoding, a long sequence is split into chunks (lanes) that run in parallel. A lane's scores
quickly become independent of its initial scores, so it starts speculatively and is recomputed only
while the boundary scores from its neighbour keep changing (Maleki, Musuvathi and Mytkowicz,
"Parallelizing Dynamic Programming Through Rank Convergence", 2014). The result is identical to a
sequential pass over the whole sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from feedmill.llm.arrays import lengths_to_offsets, find_run_offsets

EPOCHS = 6
SEQUENCES_PER_UPDATE = 64
LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.003

# Fixed-point unit for decoding, so scores do not lose precision late in a sequence.
SCORE_UNIT = 2**-12
LANE_LENGTH = 256
LANES_PER_SWEEP = 4096
SPECULATIVE_PASSES = 3

type Sweep = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _order_by_position(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return time-major token indices, longest sequence first, and the offset of each time step."""
    step_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(step_sizes)
    steps = np.repeat(np.arange(len(step_sizes)), step_sizes)
    sorted_starts = starts[np.argsort(-lengths, kind="stable")]
    return (
        sorted_starts[np.arange(len(steps)) - step_offsets[steps]] + steps,
        step_offsets.tolist(),
    )


def _iter_time_steps(
    step_offsets: list[int], direction: int = 1
) -> Iterator[tuple[slice, slice]]:
    """Yield aligned (previous, current) token slices for each time step except the first."""
    for step in range(1, len(step_offsets) - 1)[::direction]:
        prev_start, start, end = step_offsets[step - 1 : step + 2]
        yield slice(prev_start, prev_start + end - start), slice(start, end)


def _compute_emissions(
    weights: np.ndarray, features: np.ndarray, order: np.ndarray
) -> np.ndarray:
    scores = weights.take(features[0].take(order), axis=0)
    for template in features[1:]:
        scores += weights.take(template.take(order), axis=0)
    return scores


def _sweep_lanes(
    sweep: Sweep, offsets: np.ndarray, direction: int, n_labels: int
) -> None:
    """Run `sweep` over the lanes until the boundary scores between neighbouring lanes converge.

    `sweep` takes the start offsets, lengths and incoming scores of a batch of lanes, longest first.
    If speculation keeps failing, a sequence falls back to one lane per pass to keep work linear.
    """
    lane_counts = -(-np.diff(offsets) // LANE_LENGTH)
    seq_ids = np.repeat(np.arange(len(lane_counts)), lane_counts)
    starts = offsets[seq_ids] + LANE_LENGTH * (
        np.arange(len(seq_ids)) - lengths_to_offsets(lane_counts)[seq_ids]
    )
    lengths = np.diff(starts, append=offsets[-1])
    has_next = np.append(seq_ids, -1)[np.arange(len(seq_ids)) + direction] == seq_ids
    incoming = np.zeros((len(seq_ids), n_labels), np.int32)
    is_stale = np.ones(len(seq_ids), bool)
    n_passes = 0
    while len(stale := np.flatnonzero(is_stale)[::direction]):
        if (n_passes := n_passes + 1) > SPECULATIVE_PASSES:
            stale = stale[find_run_offsets(seq_ids[stale])[:-1]]
        stale = stale[np.argsort(-lengths[stale], kind="stable")]
        for lanes in np.split(
            stale, range(LANES_PER_SWEEP, len(stale), LANES_PER_SWEEP)
        ):
            outgoing = sweep(starts[lanes], lengths[lanes], incoming[lanes])[
                has_next[lanes]
            ]
            next_lanes = lanes[has_next[lanes]] + direction
            is_stale[lanes] = False
            is_stale[next_lanes] |= (incoming[next_lanes] != outgoing).any(axis=1)
            incoming[next_lanes] = outgoing


@dataclass
class LinearChainCRF:
    """A CRF with emission scores `weights[feature, label]` and `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels of all sequences. `features` has shape [template, token]."""
        weights = np.rint(self.weights / SCORE_UNIT).astype(np.int32)
        transitions = np.rint(self.transitions / SCORE_UNIT).astype(np.int32)
        trellis = np.empty((features.shape[1], len(transitions)), np.int32)
        labels = np.empty(len(trellis), np.intp)

        def apply_transitions(scores: np.ndarray) -> np.ndarray:
            return (scores[:, None] + transitions[:, :, None]).max(axis=0)

        def run_forward(
            starts: np.ndarray, lengths: np.ndarray, incoming: np.ndarray
        ) -> np.ndarray:
            order, step_offsets = _order_by_position(starts, lengths)
            scores = np.ascontiguousarray(
                _compute_emissions(weights, features, order).T
            )
            scores[:, : len(starts)] += incoming.T
            for prev, curr in _iter_time_steps(step_offsets):
                scores[:, curr] += apply_transitions(scores[:, prev])
            trellis[order] = scores.T
            outgoing = apply_transitions(
                np.ascontiguousarray(trellis[starts + lengths - 1].T)
            )
            return (outgoing - outgoing.max(axis=0)).T

        def backtrack(
            starts: np.ndarray, lengths: np.ndarray, incoming: np.ndarray
        ) -> np.ndarray:
            order, step_offsets = _order_by_position(starts, lengths)
            scores = trellis.take(order, axis=0)
            scores[
                np.take(step_offsets, lengths - 1) + np.arange(len(starts))
            ] += incoming
            for prev, curr in _iter_time_steps(step_offsets, -1):
                scores[prev] += transitions.T.take(scores[curr].argmax(axis=1), axis=0)
            labels[order] = scores.argmax(axis=1)
            return transitions.T[labels[starts]]

        _sweep_lanes(run_forward, offsets, 1, len(transitions))
        _sweep_lanes(backtrack, offsets, -1, len(transitions))
        return labels

    def marginals(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts by forward-backward."""
        order, step_offsets = _order_by_position(offsets[:-1], np.diff(offsets))
        scores = _compute_emissions(self.weights, features, order).astype(np.float64)
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        alpha = exp_emissions.copy()
        beta = np.ones_like(exp_emissions)
        pair_sums = np.zeros(exp_transitions.shape)
        scale = np.ones((len(exp_emissions), 1))
        for prev, curr in _iter_time_steps(step_offsets):
            alpha[curr] *= alpha[prev] @ exp_transitions
            scale[curr] = alpha[curr].sum(axis=1, keepdims=True)
            alpha[curr] /= scale[curr]
        for prev, curr in _iter_time_steps(step_offsets, -1):
            weighted_beta = exp_emissions[curr] * beta[curr] / scale[curr]
            beta[prev] = weighted_beta @ exp_transitions.T
            pair_sums += alpha[prev].T @ weighted_beta
        probs = np.empty_like(exp_emissions)
        probs[order] = alpha * beta
        return probs / probs.sum(axis=1, keepdims=True), pair_sums * exp_transitions


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    n_labels: int,
) -> LinearChainCRF:
    """Maximise the regularised likelihood of `labels` with AdaGrad, shuffling with a fixed seed."""
    model = LinearChainCRF(
        *(np.zeros((n_rows, n_labels), np.float32) for n_rows in (n_features, n_labels))
    )
    parameters = model.weights, model.transitions
    accumulators = [np.full_like(param, 1e-2) for param in parameters]
    sequences = [
        np.arange(start, end) for start, end in pairwise(offsets) if end > start
    ]
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        rng.shuffle(sequences)
        for batch_start in range(0, len(sequences), SEQUENCES_PER_UPDATE):
            batch = sequences[batch_start : batch_start + SEQUENCES_PER_UPDATE]
            tokens = np.concatenate(batch)
            batch_offsets = lengths_to_offsets(list(map(len, batch)))
            gradients = _compute_gradients(
                model, features[:, tokens], labels[tokens], batch_offsets
            )
            for param, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                gradient += WEIGHT_DECAY * param
                accumulator += gradient**2
                param -= LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _compute_gradients(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight and transition gradients, as expected minus observed counts."""
    errors, transition_grad = model.marginals(features, offsets)
    errors[np.arange(len(labels)), labels] -= 1
    successors = np.delete(np.arange(len(labels)), offsets[:-1])
    np.subtract.at(transition_grad, (labels[successors - 1], labels[successors]), 1)
    weight_indices = features[:, :, None] * errors.shape[1] + np.arange(errors.shape[1])
    broadcast_errors = np.broadcast_to(errors, weight_indices.shape)
    weight_grad = np.bincount(
        weight_indices.ravel(), broadcast_errors.ravel(), model.weights.size
    )
    return weight_grad.reshape(model.weights.shape), transition_grad
