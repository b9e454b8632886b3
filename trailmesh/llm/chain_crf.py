"""A linear-chain conditional random field (Lafferty et al., 2001) with two labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trailmesh.llm.fitting import adam
from trailmesh.llm.sequences import PackedSequences

L2_PENALTY = 1e-4


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. Emissions are ``features @ weights`` for label 1 and zero for label 0; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        steps: int = 150,
    ) -> ChainCrf:
        """Maximise the L2-regularised conditional likelihood of `labels` over the sequences delimited by `offsets`."""
        layout = PackedSequences(offsets)
        features, labels = (
            features[layout.order],
            np.eye(2)[labels[layout.order].astype(int)],
        )
        observed = sum(
            (labels[prev].T @ labels[curr] for prev, curr in layout.steps()),
            np.zeros((2, 2)),
        )

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            marginals, expected = build_model(params).expectations(features, layout)
            nll_gradient = np.append(
                (marginals - labels)[:, 1] @ features, expected - observed
            )
            return nll_gradient / len(features) + L2_PENALTY * params

        return build_model(
            adam(compute_gradient, np.zeros(features.shape[1] + 4), steps, rate=0.2)
        )

    def expectations(
        self, features: np.ndarray, layout: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-item label marginals and expected transition counts, using the forward-backward algorithm."""
        transition_potential = np.exp(self.transitions)
        scores = self._scores(features)
        potential = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = potential / potential.sum(axis=1, keepdims=True)
        for prev, curr in layout.steps():
            predicted = forward[prev] @ transition_potential
            potential[curr] /= (predicted * potential[curr]).sum(axis=1, keepdims=True)
            forward[curr] = predicted * potential[curr]
        backward = np.ones_like(forward)
        expected = np.zeros((2, 2))
        for prev, curr in layout.steps(backward=True):
            weighted_backward = potential[curr] * backward[curr]
            backward[prev] = weighted_backward @ transition_potential.T
            expected += forward[prev].T @ weighted_backward
        return forward * backward, expected * transition_potential

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the items labelled 1 on their sequence's Viterbi path. Ties go to label 1."""
        layout = PackedSequences(offsets)
        best_scores = self._scores(features[layout.order])
        backpointers = np.zeros(best_scores.shape, bool)
        for prev, curr in layout.steps():
            via_zero = best_scores[prev, :1] + self.transitions[0]
            via_one = best_scores[prev, 1:] + self.transitions[1]
            backpointers[curr] = via_one >= via_zero
            best_scores[curr] += np.maximum(via_zero, via_one)
        path = best_scores[:, 1] >= best_scores[:, 0]
        for prev, curr in layout.steps(backward=True):
            path[prev] = np.where(
                path[curr], backpointers[curr, 1], backpointers[curr, 0]
            )
        labels = np.empty(len(path), bool)
        labels[layout.order] = path
        return labels

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.zeros(len(features)), features @ self.weights])
