"""A linear-chain conditional random field that tags words 0 or 1 (Lafferty et al., 2001).

With two tags, the model reduces to an *emission* score for each word tagged 1 and one *transition*
weight (``bond``) for each adjacent pair tagged 1. Emissions are sums of hashed feature weights.
Forward-backward operates on odds and is vectorised across the words of many texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 20
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
SUFFIX_LENGTHS = (4,)
HASHED_AT_ONCE = 8192

# Odd 64-bit constants: the base of the polynomial rolling hash, and its mixing multiplier.
HASH_BASE = 0x100000001B3
HASH_MIXER = 0x9E3779B97F4A7C15

# Beyond this, probabilities saturate in double precision and products of odds could overflow.
LARGEST_EMISSION = 40

# Longer chains are solved in windows of this many words, with messages passed between windows.
SOLVED_AT_ONCE = 1 << 18

OPTIMISER_STEPS = 60
OPTIMISER_MEMORY = 8


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def features(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word, its prefixes and its suffixes, returning one column per word."""
    feature_ids = np.empty(
        (1 + len(PREFIX_LENGTHS) + len(SUFFIX_LENGTHS), len(starts)), np.int32
    )
    for batch_start in range(0, len(starts), HASHED_AT_ONCE):
        batch = slice(batch_start, batch_start + HASHED_AT_ONCE)
        offset = starts[batch_start]
        batch_chars = code_points[offset : ends[batch][-1]]
        feature_ids[:, batch] = list(
            _rolling_hashes(batch_chars, starts[batch] - offset, ends[batch] - offset)
        )
    return feature_ids


def _rolling_hashes(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield polynomial hashes per feature type, computing each from two prefix sums."""
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * _powers(HASH_BASE, len(code_points)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(HASH_BASE, -1, 1 << 64), len(prefix_sums))
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(starts + length, ends)) for length in PREFIX_LENGTHS]
    spans += [(np.maximum(ends - length, starts), ends) for length in SUFFIX_LENGTHS]
    for feature_type, (start, end) in enumerate(spans):
        hashes = (
            (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start] << 4
        ) + np.uint64(feature_type)
        yield (hashes ^ hashes >> 32) * np.uint64(HASH_MIXER) >> 64 - FEATURE_BITS


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` with initial value 0.

    Two steps compose into one of the same form, so the sequence is solved by recursive halving.
    """
    if len(a) < 2:
        return b
    (a1, b1, c1), (a2, b2, c2) = (v[:-1:2] for v in (a, b, c)), (
        v[1::2] for v in (a, b, c)
    )
    scale, x = c2 * b1 + 1, b.copy()
    x[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) / scale, (a2 * b1 + b2) / scale, (c2 * a1 + c1) / scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


class Posterior(NamedTuple):
    """Per-word odds of tag 1, as computed by forward-backward.

    ``own`` uses only the word's emission; ``forward`` and ``backward`` also condition on all
    preceding and all following words, respectively. ``bonds`` holds the transition factor between
    each word and the previous one, which is 1 at text boundaries.
    """

    own: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    bonds: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the probability that each word is tagged 1."""
        odds = self.forward * self.backward / self.own
        return odds / (1 + odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that both words of each adjacent pair are tagged 1."""
        left_odds = self.forward[:-1]
        right_odds = self.backward[1:]
        joint_odds = left_odds * self.bonds[1:] * right_odds
        return joint_odds / (1 + left_odds + right_odds + joint_odds)

    def log_partition(self) -> float:
        """Return the log of the total weight of all tag sequences."""
        return float(np.log1p(self.forward).sum())


def _has_previous_word(bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words that have a predecessor in the same text."""
    has_previous = np.ones(bounds[-1] + 1, bool)
    has_previous[bounds] = False
    return has_previous[:-1]


def forward_backward(
    emissions: np.ndarray, transition: float, bounds: np.ndarray
) -> Posterior:
    """Compute the exact posterior of each text's chain."""
    local_odds = np.exp(
        emissions.clip(-LARGEST_EMISSION, LARGEST_EMISSION), dtype=np.float64
    )
    transition_factors = np.where(_has_previous_word(bounds), np.exp(transition), 1.0)
    ones = np.ones(len(local_odds))
    backward = _solve_recurrence(
        (local_odds * np.roll(transition_factors, -1))[::-1], local_odds[::-1], ones
    )[::-1]
    return Posterior(
        local_odds,
        _solve_recurrence(local_odds * transition_factors, local_odds, ones),
        backward,
        transition_factors,
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int
) -> np.ndarray:
    """Run L-BFGS from zero on a strictly convex ``objective`` returning its value and gradient."""
    params, history = np.zeros(size), []
    value, gradient = objective(params)
    for _ in range(OPTIMISER_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        params += direction
        if value - trial[0] <= 1e-6 * abs(value):
            break
        history = [*history[1 - OPTIMISER_MEMORY :], (direction, trial[1] - gradient)]
        value, gradient = trial
    return params


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with hashed feature weights, an emission bias and a transition weight (``bond``)."""

    weights: np.ndarray
    bias: float
    bond: float

    @classmethod
    def fit(
        cls, feature_ids: np.ndarray, tags: np.ndarray, bounds: np.ndarray, ridge: float
    ) -> LinearChainCRF:
        """Maximise the log-likelihood of ``tags`` with L2 regularisation of strength ``ridge``."""
        unique_ids, weight_indices = np.unique(feature_ids, return_inverse=True)
        weight_indices, has_previous = (
            weight_indices.reshape(feature_ids.shape),
            _has_previous_word(bounds)[1:],
        )
        num_positive_pairs = np.count_nonzero(tags[1:] & tags[:-1] & has_previous)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, (bias, transition) = params[:-2], params[-2:]
            emissions = np.clip(
                weights[weight_indices].sum(0) + bias,
                -LARGEST_EMISSION,
                LARGEST_EMISSION,
            )
            posterior = forward_backward(emissions, transition, bounds)
            loss = (
                posterior.log_partition()
                - emissions[tags].sum()
                - transition * num_positive_pairs
            )
            residuals = posterior.marginals() - tags
            weight_grad = sum(
                np.bincount(row, residuals, len(unique_ids)) for row in weight_indices
            )
            transition_grad = (
                posterior.pair_marginals()[has_previous].sum() - num_positive_pairs
            )
            gradient = np.append(weight_grad, [residuals.sum(), transition_grad])
            return loss + ridge * (params @ params) / 2, gradient + ridge * params

        best_params = minimise(objective, len(unique_ids) + 2)
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[unique_ids] = best_params[:-2]
        return cls(weights, *best_params[-2:].tolist())

    def emissions(self, feature_ids: np.ndarray) -> np.ndarray:
        """Compute each word's emission score from its :func:`features`."""
        return self.weights.take(feature_ids).sum(axis=0) + self.bias

    def marginals(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the probability that each word is tagged 1, given its whole text.

        Context beyond a window boundary reduces to one message added to the emission at that edge.
        """

        def solve_window(
            start: int, left_message: float, right_message: float
        ) -> Posterior:
            window_emissions = emissions[start : start + SOLVED_AT_ONCE].astype(
                np.float64
            )
            window_emissions[0] += left_message
            window_emissions[-1] += right_message
            return forward_backward(
                window_emissions,
                self.bond,
                (bounds - start).clip(0, len(window_emissions)),
            )

        def compute_message(odds: float, boundary: int) -> float:
            return (
                0.0
                if boundary in bounds
                else np.log1p(np.exp(self.bond) * odds) - np.log1p(odds)
            )

        window_starts = range(0, len(emissions), SOLVED_AT_ONCE)
        right_messages = [0.0]
        for start in reversed(window_starts[1:]):
            right_messages.append(
                compute_message(
                    solve_window(start, 0.0, right_messages[-1]).backward[0], start
                )
            )
        marginals, left_message = np.empty(len(emissions)), 0.0
        for start, right_message in zip(window_starts, reversed(right_messages)):
            posterior = solve_window(start, left_message, right_message)
            end = start + SOLVED_AT_ONCE
            marginals[start:end] = posterior.marginals()
            left_message = compute_message(
                posterior.forward[-1] / np.exp(right_message), end
            )
        return marginals
