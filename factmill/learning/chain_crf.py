"""Batched linear-chain conditional random field (Lafferty et al. 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of concatenated, non-empty token sequences.

    ``kinds`` holds each token's transition type, which applies between the previous tag and its
    own. Tag 0 is the implicit start state of every sequence.
    """

    lengths: np.ndarray
    kinds: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Token indices for each time step, across all sequences long enough to reach it."""
        starts = self.starts[np.argsort(-self.lengths, kind="stable")]
        batch_sizes = len(starts) - np.cumsum(np.bincount(self.lengths))[:-1]
        return [starts[:count] + step for step, count in enumerate(batch_sizes)]

    def before(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each sequence."""
        shifted = np.roll(values, 1, axis=0)
        shifted[self.starts] = fill_value
        return shifted


@dataclass(frozen=True)
class ChainCrf:
    """Linear-chain CRF with constrained transitions.

    ``weights`` has one column per tag, with feature rows followed by transition rows.
    ``allowed[kind, a, b]`` is true if tag b may follow tag a for that transition type.
    """

    weights: np.ndarray
    allowed: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and tag by summing feature weights."""
        return sum(self.weights.take(column, axis=0) for column in features.T).astype(
            float
        )

    def best_tags(self, batch: SequenceBatch, emissions: np.ndarray) -> np.ndarray:
        """Decode the most likely tags for each sequence with the Viterbi algorithm."""
        transitions = self._transitions()
        scores = emissions.copy()
        backpointers = np.zeros(scores.shape, np.int8)
        scores[batch.starts] += transitions[batch.kinds[batch.starts], 0]
        for idx in batch.steps[1:]:
            candidate_scores = scores[idx - 1, :, None] + transitions[batch.kinds[idx]]
            backpointers[idx] = candidate_scores.argmax(axis=1)
            scores[idx] += candidate_scores.max(axis=1)
        tags = scores.argmax(axis=1)
        for idx in reversed(batch.steps[1:]):
            tags[idx - 1] = backpointers[idx, tags[idx]]
        return tags

    def chances(
        self, batch: SequenceBatch, emissions: np.ndarray, tags: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each sequence has exactly the given tags."""
        scores = emissions[np.arange(len(tags)), tags] - emissions.max(axis=1)
        scores += self._transitions()[batch.kinds, batch.before(tags, 0), tags]
        _, _, scales = self._forward(batch, emissions)
        return np.exp(np.add.reduceat(scores - np.log(scales), batch.starts))

    def gradient(
        self, batch: SequenceBatch, features: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse log-likelihood gradient for ``tags`` as (weight row indices, values)."""
        potentials, forward, scales = self._forward(batch, self.emissions(features))
        exp_transitions = np.exp(self._transitions())
        one_hot = np.eye(forward.shape[1])
        backward = np.ones_like(forward)
        scaled_potentials = potentials / scales[:, None]
        for idx in reversed(batch.steps[1:]):
            backward[idx - 1] = _apply_transitions(
                scaled_potentials[idx] * backward[idx],
                exp_transitions.mT,
                batch.kinds[idx],
            )

        feature_rows, inverse = np.unique(features.ravel(), return_inverse=True)
        residuals = (one_hot[tags] - forward * backward).T
        grads = [
            np.stack(
                [np.bincount(inverse, r.repeat(features.shape[1])) for r in residuals],
                1,
            )
        ]
        prev_forward = batch.before(forward, one_hot[0])
        weighted_backward = scaled_potentials * backward
        for kind, transition_matrix in enumerate(exp_transitions):
            idx = batch.kinds == kind
            observed_counts = one_hot[batch.before(tags, 0)[idx]].T @ one_hot[tags[idx]]
            grads.append(
                observed_counts
                - (prev_forward[idx].T @ weighted_backward[idx]) * transition_matrix
            )
        transition_rows = np.arange(
            len(self.weights) - exp_transitions[..., 0].size, len(self.weights)
        )
        return np.append(feature_rows, transition_rows), np.concatenate(grads)

    def _transitions(self) -> np.ndarray:
        transition_weights = self.weights[-self.allowed[..., 0].size :].reshape(
            self.allowed.shape
        )
        return np.where(self.allowed, transition_weights.astype(float), -np.inf)

    def _forward(
        self, batch: SequenceBatch, emissions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return per-token emission potentials, normalized forward probabilities and scale factors."""
        exp_transitions = np.exp(self._transitions())
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        forward = np.zeros_like(potentials)
        scales = np.zeros(len(potentials))
        for step, idx in enumerate(batch.steps):
            kinds = batch.kinds[idx]
            unnormalized = (
                _apply_transitions(forward[idx - 1], exp_transitions, kinds)
                if step
                else exp_transitions[kinds, 0]
            )
            unnormalized *= potentials[idx]
            scales[idx] = unnormalized.sum(axis=1)
            forward[idx] = unnormalized / scales[idx, None]
        return potentials, forward, scales


def _apply_transitions(
    vectors: np.ndarray, matrices: np.ndarray, kinds: np.ndarray
) -> np.ndarray:
    """Multiply each vector by the matrix for its transition type."""
    return (vectors @ matrices)[kinds, np.arange(len(kinds))]
