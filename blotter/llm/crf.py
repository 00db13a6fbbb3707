"""Batched inference for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

`emissions[i, s]` is the score of state s at token i, and `transitions[r, s]` is the score of moving
from state r to state s. Every sequence starts with an implicit transition from state 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from blotter.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is vectorized across the batch."""

    def __init__(self, lengths: np.ndarray):
        sorted_indices = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[sorted_indices], -np.arange(lengths.max(initial=0))
        )
        self._tokens = lengths_to_offsets(lengths)[
            sorted_indices[concat_ranges(0, batch_sizes)]
        ] + segment_ids(batch_sizes)
        self._bounds = lengths_to_offsets(batch_sizes).tolist()
        self._first = slice(0, batch_sizes[0] if len(batch_sizes) else 0)

    def viterbi(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each token's state on the highest-scoring path through its sequence."""
        scores = np.ascontiguousarray(emissions[self._tokens].T)
        scores[:, self._first] += transitions[0][:, None]
        for prev_step, step in self._steps(1):
            scores[:, step] += (
                scores[:, None, prev_step] + transitions[:, :, None]
            ).max(axis=0)
        path = scores.argmax(axis=0)
        for prev_step, step in self._steps(-1):
            path[prev_step] = (
                scores[:, prev_step] + transitions[:, path[step]]
            ).argmax(axis=0)
        return self._in_token_order(path)

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token state marginals and expected transition counts using the forward-backward algorithm."""
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
            self._tokens
        ]
        exp_transitions = np.exp(transitions)
        forward = np.empty_like(exp_emissions)
        backward = np.ones_like(exp_emissions)
        forward[self._first] = _normalize_rows(
            exp_transitions[0] * exp_emissions[self._first]
        )
        for prev_step, step in self._steps(1):
            forward[step] = _normalize_rows(
                forward[prev_step] @ exp_transitions * exp_emissions[step]
            )
        transition_counts = np.zeros_like(exp_transitions)
        for prev_step, step in self._steps(-1):
            weighted_backward = exp_emissions[step] * backward[step]
            unscaled_backward = weighted_backward @ exp_transitions.T
            normalizer = (forward[prev_step] * unscaled_backward).sum(
                axis=1, keepdims=True
            )
            transition_counts += exp_transitions * (
                (forward[prev_step] / normalizer).T @ weighted_backward
            )
            backward[prev_step] = unscaled_backward / normalizer
        marginals = forward * backward
        transition_counts[0] += marginals[self._first].sum(axis=0)
        return self._in_token_order(marginals), transition_counts

    def _steps(self, direction: int) -> Iterator[tuple[slice, slice]]:
        """Yield (previous, current) row slices of the still-active sequences for each time step after the first."""
        for i in range(len(self._bounds) - 2)[::direction]:
            prev_start, start, end = self._bounds[i : i + 3]
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    def _in_token_order(self, packed: np.ndarray) -> np.ndarray:
        unpacked = np.empty_like(packed)
        unpacked[self._tokens] = packed
        return unpacked


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
