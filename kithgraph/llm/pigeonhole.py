"""Query planning for Hamming search using the general pigeonhole principle (Qin et al., 2018).

Split 64 bits into ``m`` partitions and assign each a threshold of at least -1, so that they sum to
``distance - m + 1``. Two fingerprints within ``distance`` are then within the threshold of at least
one partition. Every such allocation finds all neighbours, so each fingerprint uses its cheapest
one: it skips partitions where its value is frequent and raises the threshold in others.
"""

from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np

BITS = 64

# Maximum width of a histogram slice, in bits. Slices are assumed to be independent.
SLICE_BITS = 11

# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 4


def build_bitmask(bits: tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def enumerate_flip_masks(bits: tuple[int, ...], threshold: int) -> list[int]:
    """Return every mask with at most ``threshold`` of the given bits set."""
    return [
        build_bitmask(subset)
        for count in range(threshold + 1)
        for subset in combinations(bits, count)
    ]


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _hamming_ball_size(num_bits: int, threshold: int) -> int:
    return sum(comb(num_bits, count) for count in range(threshold + 1))


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's optimal thresholds and their total cost, using dynamic programming.

    ``costs[query, partition, threshold + 1]`` covers thresholds from -1 to the search distance.
    """
    num_queries, num_partitions, num_levels = costs.shape
    min_costs = np.tile([0] + [np.inf] * (num_levels - 1), (num_queries, 1))
    choices = np.zeros(costs.shape, np.int32)
    for partition in range(num_partitions):
        for budget in reversed(range(num_levels)):
            option_costs = min_costs[:, budget::-1] + costs[:, partition, : budget + 1]
            min_costs[:, budget], choices[:, partition, budget] = option_costs.min(
                1
            ), option_costs.argmin(1)
    thresholds = np.zeros((num_queries, num_partitions), np.int32)
    remaining = np.full(num_queries, num_levels - 1)
    for partition in reversed(range(num_partitions)):
        allocated = choices[np.arange(num_queries), partition, remaining]
        thresholds[:, partition], remaining = allocated - 1, remaining - allocated
    return thresholds, min_costs[:, -1]


def partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the cheapest partition count for random fingerprints. Larger inputs use fewer."""

    def estimate_cost(num_partitions: int) -> float:
        num_bits = BITS // num_partitions
        probes = np.array(
            [
                _hamming_ball_size(num_bits, threshold)
                for threshold in range(-1, distance + 1)
            ]
        )
        return allocate_thresholds(
            np.tile(
                probes * (PROBE_COST + num_fingerprints / 2**num_bits),
                (1, num_partitions, 1),
            )
        )[1][0]

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, num_partitions: int
) -> list[tuple[int, ...]]:
    """Greedily group correlated bits into partitions of nearly equal width.

    ``cooccurrence[i, j]`` counts the fingerprints that have both bits set. Correlated bits have low
    selectivity, so grouping them keeps the other partitions selective.
    """
    bit_freq = np.diag(cooccurrence) / max(num_fingerprints, 1)
    std_products = np.sqrt(
        np.outer(bit_freq * (1 - bit_freq), bit_freq * (1 - bit_freq))
    )
    covariance = cooccurrence / max(num_fingerprints, 1) - np.outer(bit_freq, bit_freq)
    both_constant = np.outer(np.diag(std_products) == 0, np.diag(std_products) == 0)
    affinity = np.abs(
        np.divide(
            covariance,
            std_products,
            out=both_constant.astype(float),
            where=std_products > 0,
        )
    )
    unassigned, groups = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        group = []
        width = ceil(len(unassigned) / remaining)
        while len(group) < width:
            group.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(tuple(group))
    return groups


@dataclass(frozen=True)
class Partitioning:
    """The bit positions of each partition, subdivided into slices for building histograms."""

    partitions: list[tuple[int, ...]]

    def slices(self) -> list[tuple[int, np.ndarray]]:
        """Return the partition index and bit positions of each slice."""
        return [
            (partition, slice_bits)
            for partition, bits in enumerate(self.partitions)
            for slice_bits in np.array_split(bits, ceil(len(bits) / SLICE_BITS))
        ]

    def slice_values(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Return one array per slice, holding each fingerprint's value in that slice."""
        bits = to_bit_matrix(fingerprints)
        return [
            bits[:, slice_bits] @ (1 << np.arange(len(slice_bits)))
            for _, slice_bits in self.slices()
        ]

    def histograms(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a histogram of fingerprint values for each slice."""
        slice_values = self.slice_values(fingerprints)
        return np.stack(
            [np.bincount(values, minlength=1 << SLICE_BITS) for values in slice_values]
        )


class CandidateEstimator:
    """Chooses thresholds from the :meth:`Partitioning.histograms` of all fingerprints."""

    def __init__(
        self, partitioning: Partitioning, histograms: np.ndarray, distance: int
    ):
        self._partitioning = partitioning
        self._levels = distance + 1
        self._size = max(histograms[0].sum(), 1)
        # For each slice and value, the fraction of fingerprints at each exact Hamming distance.
        self._shares = np.zeros((*histograms.shape, self._levels))
        values = np.arange(1 << SLICE_BITS)
        for mask in enumerate_flip_masks(tuple(range(SLICE_BITS)), distance):
            self._shares[:, :, mask.bit_count()] += (
                histograms[:, values ^ mask] / self._size
            )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return thresholds, with one row per fingerprint and one column per partition."""
        partitions = self._partitioning.partitions
        num_levels = self._levels
        counts = np.zeros((len(fingerprints), len(partitions), num_levels))
        counts[:, :, 0] = self._size
        slice_values = self._partitioning.slice_values(fingerprints)
        for (partition, _), fractions, values in zip(
            self._partitioning.slices(), self._shares, slice_values
        ):
            slice_probs = fractions[values]
            partition_counts = counts[:, partition]
            for distance in reversed(range(num_levels)):
                partition_counts[:, distance] = (
                    partition_counts[:, distance::-1] * slice_probs[:, : distance + 1]
                ).sum(1)
        probes = [
            [_hamming_ball_size(len(bits), t) for t in range(num_levels)]
            for bits in partitions
        ]
        costs = counts.cumsum(axis=2) + PROBE_COST * np.array(probes)
        return allocate_thresholds(np.pad(costs, [(0, 0), (0, 0), (1, 0)]))[0]
