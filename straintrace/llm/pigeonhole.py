"""Plan an exact Hamming search using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, summing to d - m + 1.
Two fingerprints within d bits are then within the threshold in at least one partition. This holds
for any partitioning and any such thresholds, so both are chosen purely by cost and an inaccurate
estimate cannot cause a missed pair.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
# Partitions are split into fields of at most this many bits to bound the histogram size.
FIELD_BITS = 16
# Cost of shuffling one probe or index entry, relative to verifying one candidate.
ENTRY_COST = 64
PROBES_AT_ONCE = 1 << 18

BitPositions = tuple[int, ...]


def bits_to_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    as_bytes = fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def split_into_fields(partition: BitPositions) -> list[BitPositions]:
    """Split a partition into histogram fields of at most `FIELD_BITS` bits."""
    return [partition[i : i + FIELD_BITS] for i in range(0, len(partition), FIELD_BITS)]


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the optimal thresholds `[partition, query]` and their cost by dynamic programming.

    `costs[partition, t, query]` is the cost of threshold `t`, for `t` from 0 to d. A budget of
    d + 1 units must be fully allocated: threshold `t` uses `t + 1` units, and -1 costs nothing.
    """
    n_partitions, budget, n_queries = costs.shape
    min_cost = np.full((budget + 1, n_queries), np.inf)
    min_cost[0] = 0
    allocations = np.zeros((n_partitions, budget + 1, n_queries), np.int64)
    for partition in range(n_partitions):
        for total in range(budget, 0, -1):
            options = np.vstack(
                [min_cost[total], min_cost[:total][::-1] + costs[partition, :total]]
            )
            allocations[partition, total], min_cost[total] = options.argmin(
                axis=0
            ), options.min(axis=0)
    thresholds = np.empty((n_partitions, n_queries), np.int64)
    remaining = np.full(n_queries, budget)
    for partition in reversed(range(n_partitions)):
        allocated = allocations[partition, remaining, np.arange(n_queries)]
        thresholds[partition], remaining = allocated - 1, remaining - allocated
    return thresholds, min_cost[budget]


def partition_widths(n_fingerprints: int, distance: int) -> list[int]:
    """Return the lowest-cost near-equal widths. Larger corpora need fewer, wider partitions."""

    def estimate_cost(widths: list[int]) -> float:
        probe_costs = [ENTRY_COST + n_fingerprints / 2**width for width in widths]
        costs = (
            np.array([_hamming_ball_sizes(width, distance) for width in widths]).T
            * probe_costs
        )
        return allocate_thresholds(costs.T[:, :, None])[1][0] + ENTRY_COST * len(widths)

    partition_counts = range(1, distance + 2)
    return min(
        ([(BITS + i) // n for i in range(n)] for n in partition_counts),
        key=estimate_cost,
    )


def group_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, widths: Sequence[int]
) -> list[BitPositions]:
    """Greedily group the most correlated bits into partitions of the given widths.

    `cooccurrence[i, j]` counts the fingerprints with both bits set. Grouping the bits shared by a
    near-duplicate cluster keeps the other partitions selective, so the threshold budget can be
    allocated to them.
    """
    mean = np.diag(cooccurrence) / n_fingerprints
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(
        cooccurrence / n_fingerprints - np.outer(mean, mean)
    ) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for width in widths:
        group: list[int] = []
        while len(group) < width:
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(scores.argmax()))
        partitions.append(tuple(group))
    return partitions


@dataclass(frozen=True)
class FieldHistogram:
    """Hamming distance histogram for one field.

    `shares[r, value]` is the fraction of fingerprints whose field is exactly `r` bits from `value`.
    """

    bits: BitPositions
    shares: np.ndarray

    @classmethod
    def of(
        cls,
        bits: BitPositions,
        fingerprints: np.ndarray,
        counts: np.ndarray,
        distance: int,
    ):
        """Build a histogram from `fingerprints` and their `counts`, using only the field's bits."""
        values = np.arange(1 << len(bits))
        shares = np.zeros((distance + 1, len(values)), np.float32)
        np.add.at(
            shares[0],
            _field_values(to_bit_matrix(fingerprints), bits),
            counts / counts.sum(),
        )
        for bit in range(len(bits)):
            shares[1:] += shares[:-1, values ^ (1 << bit)]
        return cls(bits, shares)


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the statistics used to choose per-fingerprint thresholds."""

    distance: int
    n_fingerprints: int
    partitions: list[BitPositions]
    histograms: dict[BitPositions, FieldHistogram]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return thresholds `[partition, fingerprint]` with the lowest probe and candidate cost."""
        bits = to_bit_matrix(fingerprints)
        costs = [
            ENTRY_COST * _hamming_ball_sizes(len(partition), self.distance)[:, None]
            + self._candidates(partition, bits)
            for partition in self.partitions
        ]
        return allocate_thresholds(np.array(costs))[0]

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of `(partition id, probe keys, query fingerprints)`."""
        for partition_id, thresholds in enumerate(self.thresholds(fingerprints)):
            partition = self.partitions[partition_id]
            for radius in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [bits_to_mask(bits) for bits in combinations(partition, radius)],
                    "i8",
                )
                queries = fingerprints[thresholds >= radius]
                for batch in np.array_split(
                    queries, 1 + len(queries) * len(flip_masks) // PROBES_AT_ONCE
                ):
                    keys = (batch & bits_to_mask(partition))[:, None] ^ flip_masks
                    yield partition_id, keys.ravel(), np.repeat(batch, len(flip_masks))

    def _candidates(self, partition: BitPositions, bits: np.ndarray) -> np.ndarray:
        """Estimate the candidate count for each threshold, assuming the fields are independent."""
        distance_counts = np.zeros((self.distance + 1, len(bits)))
        distance_counts[0] = self.n_fingerprints
        for field in split_into_fields(partition):
            shares = self.histograms[field].shares[:, _field_values(bits, field)]
            distance_counts = np.array(
                [
                    (distance_counts[: r + 1] * shares[r::-1]).sum(axis=0)
                    for r in range(len(distance_counts))
                ]
            )
        return distance_counts.cumsum(axis=0)


def _field_values(bits: np.ndarray, field: BitPositions) -> np.ndarray:
    return bits[:, field] @ (1 << np.arange(len(field)))


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum([float(comb(width, radius)) for radius in range(distance + 1)])
