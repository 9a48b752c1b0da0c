"""Scaled forward-backward algorithm for a hidden Markov model (Rabiner, 1989).

Sequences are processed in batches. They are sorted by descending length and packed in
time-major order, so each time step is one matrix multiplication and needs no padding.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tilth.llm.batches import lengths_to_offsets, offsets_to_row_indices

# A high initial self-transition probability encourages each state to specialise in a type of text.
_INITIAL_SELF_TRANSITION_PROB = 0.9
# A small perturbation keeps all states in use; a large one lets a few states dominate.
_INITIAL_PERTURBATION = 0.3
# Pseudo-counts that keep every probability positive: per transition, and on average per symbol.
_TRANSITION_PRIOR = 1.0
_EMISSION_PRIOR = 0.1


def _to_time_major(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return the symbols in time-major order, the step offsets, and each symbol's new position."""
    lengths = np.diff(offsets)
    sequence_indices = offsets_to_row_indices(offsets)
    length_ranks = np.argsort(np.argsort(-lengths))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    positions = (
        step_offsets[np.arange(len(symbols)) - offsets[sequence_indices]]
        + length_ranks[sequence_indices]
    )
    reordered = np.empty_like(symbols)
    reordered[positions] = symbols
    return reordered, step_offsets.tolist(), positions


@dataclass(frozen=True)
class Parameters:
    """HMM probabilities: `start[state]`, `transitions[state, next]`, `emissions[symbol, state]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> "Parameters":
        """Initialise parameters, randomly perturbing the symbol `frequencies` for each state."""
        rng = np.random.default_rng(seed)
        noise = rng.lognormal(0, _INITIAL_PERTURBATION, (len(frequencies), num_states))
        emissions = frequencies[:, None] * noise
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def estimate(cls, counts: np.ndarray, frequencies: np.ndarray) -> "Parameters":
        """Estimate parameters from `expected_counts` summed over a corpus (M-step)."""
        num_states = counts.shape[1]
        state_probs = counts[: num_states + 1] + _TRANSITION_PRIOR
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        prior = _EMISSION_PRIOR * frequencies / frequencies.mean()
        emissions = counts[num_states + 1 :] + prior[:, None]
        return cls(state_probs[0], state_probs[1:], emissions / emissions.sum(axis=0))

    def astype(self, dtype: type) -> "Parameters":
        return Parameters(*(probs.astype(dtype) for probs in vars(self).values()))

    def _forward(
        self, symbols: np.ndarray, step_offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's filtered state probabilities and scale factor, P(symbol | past)."""
        alphas = self.emissions.take(symbols, axis=0)
        scales = []
        prior = self.start[None, :]
        ones = np.ones_like(self.start)[:, None]
        for start, end in pairwise(step_offsets):
            alpha = alphas[start:end]
            alpha *= prior[: end - start]
            scales.append(alpha.dot(ones))
            alpha /= scales[-1]
            prior = alpha.dot(self.transitions)
        return alphas, np.concatenate(scales)

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each non-empty sequence's log10 likelihood, marginalised over all state paths."""
        symbols, step_offsets, positions = _to_time_major(symbols, offsets)
        _, scales = self._forward(symbols, step_offsets)
        return np.add.reduceat(np.log10(scales[positions, 0]), offsets[:-1])

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts, stacked by row (E-step)."""
        symbols, step_offsets = _to_time_major(symbols, offsets)[:2]
        posteriors, scales = self._forward(symbols, step_offsets)
        betas = np.ones_like(posteriors[: step_offsets[1]])
        transition_weights = np.zeros(self.transitions.shape)
        transitions_t = self.transitions.T.copy()
        for step in range(len(step_offsets) - 2, 0, -1):
            prev_start, start, end = step_offsets[step - 1 : step + 2]
            beta = betas[: end - start]
            posteriors[start:end] *= beta
            evidence = self.emissions.take(symbols[start:end], axis=0)
            evidence *= beta
            evidence /= scales[start:end]
            transition_weights += posteriors[
                prev_start : prev_start + end - start
            ].T.dot(evidence)
            evidence.dot(transitions_t, out=beta)
        posteriors[: step_offsets[1]] *= betas
        symbols = symbols.astype(np.intp)
        emission_counts = [
            np.bincount(symbols, weights, len(self.emissions))
            for weights in posteriors.T
        ]
        start_counts = posteriors[: step_offsets[1]].sum(axis=0, dtype=np.float64)
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transitions,
                np.column_stack(emission_counts),
            ]
        )
