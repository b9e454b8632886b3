"""A hidden Markov model over integer symbols, using the scaled forward-backward algorithm of Rabiner (1989)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from trailmesh.llm.sequences import PackedSequences

# Weight of the overall symbol frequencies in every state's emissions, so that no symbol has zero probability.
BACKGROUND_SHARE = 0.01
PSEUDO_COUNT = 0.1

Numbers = TypeVar("Numbers", np.ndarray, Column)


def emission_probability(
    count: Numbers, state_total: np.ndarray | float, frequency: Numbers
) -> Numbers:
    """Return a symbol's smoothed emission probability from its expected `count` in a state and overall `frequency`."""
    smoothed = (count + PSEUDO_COUNT * frequency) / (state_total + PSEUDO_COUNT)
    return (1 - BACKGROUND_SHARE) * smoothed + BACKGROUND_SHARE * frequency


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by the probabilities ``start[i]``, ``transitions[i, j]`` and ``emissions[symbol, i]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def untrained(cls, emissions: np.ndarray) -> HiddenMarkovModel:
        """Create a model with a uniform start distribution and high self-transition probabilities."""
        n_states = emissions.shape[1]
        return cls(
            np.full(n_states, 1 / n_states),
            0.98 * np.eye(n_states) + 0.02 / n_states,
            emissions,
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, emissions: np.ndarray
    ) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step on the start and transition counts aggregated from `expected_counts`."""
        counts = counts + PSEUDO_COUNT
        counts /= counts.sum(axis=1, keepdims=True)
        return cls(counts[0], counts[1:], emissions)

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        layout = PackedSequences(offsets)
        _, scales = self._forward(self.emissions[symbols[layout.order]], layout)
        return np.bincount(layout.owners, np.log10(scales[:, 0]), len(offsets) - 1)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the E-step counts: one start row, one transition row per state, and one emission row per symbol."""
        layout = PackedSequences(offsets)
        symbols = symbols[layout.order].astype(np.intp)
        weighted_emissions = self.emissions.astype(np.float32, copy=False).take(
            symbols, axis=0
        )
        posterior, scales = self._forward(weighted_emissions.copy(), layout)
        weighted_emissions /= scales
        transitions_t = np.ascontiguousarray(self.transitions.T, np.float32)
        transition_weights = np.zeros_like(self.transitions)
        for previous, current in layout.steps(backward=True):
            transition_weights += posterior[previous].T @ weighted_emissions[current]
            beta = weighted_emissions[current] @ transitions_t
            posterior[previous] *= beta
            weighted_emissions[previous] *= beta
        emission_counts = [
            np.bincount(symbols, state_probs, len(self.emissions))
            for state_probs in posterior.T
        ]
        return np.vstack(
            [
                posterior[layout.first_step].sum(axis=0),
                transition_weights * self.transitions,
                np.transpose(emission_counts),
            ]
        )

    def _forward(
        self, alpha: np.ndarray, layout: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, converting emission probabilities to filtered state probabilities in place.

        Also return the scaling factors, each the probability of an observation given the preceding ones.
        """
        transitions = self.transitions.astype(alpha.dtype)
        ones = np.ones((len(self.start), 1), alpha.dtype)
        scales = np.empty((len(alpha), 1), alpha.dtype)

        def update_alpha(current: slice, prior: np.ndarray) -> None:
            state_probs = alpha[current]
            state_probs *= prior
            state_probs /= np.dot(state_probs, ones, out=scales[current])

        update_alpha(layout.first_step, self.start)
        for previous, current in layout.steps():
            update_alpha(current, alpha[previous].dot(transitions))
        return alpha, scales
