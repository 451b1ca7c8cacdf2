"""Executor-side helpers for building sparse node histograms and finding the best splits.

A split separates samples with a high k-mer value (the outer side) from the rest (the inner side,
which includes zero). Inner counts are derived from the node totals, so absent k-mers, empty bins
and absent classes cost nothing.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import exp, factorial

import numpy as np

from straintrace.models.binning import Levels

POISSON_CDF = list(accumulate(exp(-1) / factorial(count) for count in range(8)))

_MIN_GAIN = 1e-12


@dataclass(frozen=True, eq=False)
class Bins:
    """The bins of all features, grouped by `arm`: the positive or negative values of one feature.

    Each arm is ordered from its outermost bin to `last`, the bin closest to zero. `rank` is a
    bin's signed position relative to zero, and `threshold` is its edge closest to zero.
    """

    of_level: np.ndarray
    feature: np.ndarray
    arm: np.ndarray
    last: np.ndarray
    rank: np.ndarray
    threshold: np.ndarray

    @classmethod
    def of(cls, levels: Levels) -> "Bins":
        """Create one bin for each of the `levels`."""
        arm = 2 * levels.limits.real.astype(np.int64) + (levels.values > 0)
        order = np.lexsort((-np.abs(levels.values), arm))
        arm = arm[order]
        values = levels.values[order]
        bin_idx = np.arange(len(order))
        last = np.searchsorted(arm, arm, "right") - 1
        rank = (last - bin_idx + 1) * np.where(values > 0, 1, -1)
        threshold = (values + np.roll(values, -1) * (bin_idx < last)) / 2
        return cls(np.argsort(order), arm // 2, arm, last, rank, threshold)

    def __len__(self) -> int:
        return len(self.arm)

    def keys(
        self,
        node: np.ndarray,
        bin_idx: np.ndarray | int,
        label: np.ndarray,
        n_labels: int,
    ):
        """Encode (node, bin, label) as one histogram key. Bin `len(self)` holds the node totals."""
        return (node * (len(self) + 1) + bin_idx) * n_labels + label


def compute_bootstrap_counts(
    sample_hashes: np.ndarray, seed: int, tree_id: int
) -> np.ndarray:
    """Return each sample's Poisson(1) bootstrap count for a tree, independent of partitioning."""
    [salt] = np.random.SeedSequence([seed % 2**64, tree_id]).generate_state(
        1, np.uint64
    )
    bits = sample_hashes.view(np.uint64) + salt
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> shift) * np.uint64(factor)
    return sum(
        (bits >= np.uint64(cum_prob * 2**64)).view(np.int8) for cum_prob in POISSON_CDF
    )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct `keys` and the sum of `counts` for each."""
    order = np.argsort(keys, kind="stable")
    starts, _ = _find_runs(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def find_best_splits(
    keys: np.ndarray,
    counts: np.ndarray,
    bins: Bins,
    weights: np.ndarray,
    min_samples_leaf: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the split with the highest class-weighted Gini gain for each node in a sorted histogram.

    Returns the innermost bin on the outer side (-1 if no split reduces impurity), the gain, the
    node's class counts, and the outer side's class counts.
    """
    node_bin, label = np.divmod(keys, len(weights))
    node, bin_idx = np.divmod(node_bin, len(bins) + 1)
    n_nodes = node[-1] + 1
    is_total = bin_idx == len(bins)
    totals, outer_counts = np.zeros((2, n_nodes, len(weights)), np.int64)
    totals[node[is_total], label[is_total]] = counts[is_total]
    split_bins = np.full(n_nodes, -1)
    gains = np.zeros(n_nodes)
    if is_total.all():
        return split_bins, gains, totals, outer_counts
    node_bin, label, node, bin_idx, counts = (
        a[~is_total] for a in (node_bin, label, node, bin_idx, counts)
    )
    _, arm = _find_runs(node * (bins.arm[-1] + 1) + bins.arm[bin_idx])
    starts, split_idx = _find_runs(node_bin)

    by_label = np.argsort(arm * len(weights) + label, kind="stable")
    run_starts, run_idx = _find_runs((arm * len(weights) + label)[by_label])
    prefix_sums = np.cumsum(counts[by_label]) - counts[by_label]
    preceding = np.empty_like(counts)
    preceding[by_label] = prefix_sums - prefix_sums[run_starts][run_idx]
    weighted_totals = totals * weights
    weighted = counts * weights[label]
    deltas = (
        counts,
        weighted,
        weighted * (weighted + 2 * preceding * weights[label]),
        weighted * weighted_totals[node, label],
    )
    deltas = np.array([np.bincount(split_idx, delta) for delta in deltas])
    n_outer, outer_weight, outer_sum_sq, products = _grouped_cumsum(deltas, arm[starts])

    parent = node[starts]
    node_weight = weighted_totals.sum(axis=1)
    node_sum_sq = np.square(weighted_totals).sum(axis=1)
    is_valid = (
        np.minimum(n_outer, totals.sum(axis=1)[parent] - n_outer) >= min_samples_leaf
    )
    inner_score = node_sum_sq[parent] - 2 * products + outer_sum_sq
    inner_score /= np.where(is_valid, node_weight[parent] - outer_weight, 1)
    gain = (
        is_valid
        * (
            outer_sum_sq / outer_weight
            + inner_score
            - (node_sum_sq / node_weight)[parent]
        )
        / node_weight[parent]
    )
    np.maximum.at(gains, parent, gain)
    best = np.flatnonzero((gain == gains[parent]) & (gain > _MIN_GAIN))
    best = best[_find_runs(parent[best])[0]]

    # Bins that are empty at this node are assigned to the outer side.
    has_next_bin = np.diff(arm[starts], append=-1) == 0
    innermost = np.where(
        has_next_bin, np.roll(bin_idx[starts], -1) - 1, bins.last[bin_idx[starts]]
    )
    split_bins[parent[best]] = innermost[best]
    is_outer = (bin_idx <= split_bins[node]) & (
        bins.arm[bin_idx] == bins.arm[split_bins][node]
    )
    np.add.at(outer_counts, (node[is_outer], label[is_outer]), counts[is_outer])
    return split_bins, gains, totals, outer_counts


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values and the run index of each value."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start), np.cumsum(is_start) - 1


def _grouped_cumsum(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Compute row-wise cumulative sums per group, avoiding precision loss from a global sum."""
    stride = 1
    while (same_group := group_ids[stride:] == group_ids[:-stride]).any():
        values[:, stride:] += values[:, :-stride] * same_group
        stride *= 2
    return values
