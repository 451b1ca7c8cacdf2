"""Quantile binning for sparse features.

MLlib bins a feature by quantile, but wastes the quantiles that fall among the zeros on single-row
bins just above zero, which add cost at every node of every tree. Pre-binning keeps the resolution
of `max_bins` quantiles without those redundant bins.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from straintrace.functions.arrays import with_vectors
from straintrace.functions.sparse import SparseRows, explode_features, map_vectors

# Minimum number of abundance levels per k-mer, however few samples contain it.
MIN_LEVELS = 3
# A task sorts the entries of this many features at a time, at most one per feature and training row.
FEATURES_PER_BLOCK = 64
_GRID_PER_BIN = 4


@dataclass(frozen=True, eq=False)
class Levels:
    """Quantization levels: the `values` that features are rounded to, sorted by feature and value.

    Each has an upper bound in `limits`, stored as `feature + limit * 1j`. Complex numbers sort by
    their real part first, so a single binary search finds the level for an entry of any feature.
    """

    values: np.ndarray
    limits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, total_units: int, max_bins: int) -> "Levels":
        """Compute quantiles of the non-zero entries, weighting rows by their integer `units`.

        A feature gets one level per `total_units / max_bins` of weight in its non-zero rows.
        """

        def compute_levels(entries: pa.Table) -> pa.Table:
            return _weighted_quantiles(entries, total_units, max_bins)

        table = (
            explode_features(df, "units")
            .withColumn("block", expr(f"feature div {FEATURES_PER_BLOCK}"))
            .groupBy("block")
            .applyInArrow(compute_levels, "feature int, level double")
            .toArrow()
        )
        levels = np.unique(table["feature"].to_numpy() + 1j * table["level"].to_numpy())
        limits = levels.copy()
        next_levels = np.append(levels[1:], -1)[: len(levels)]
        limits.imag = np.where(
            next_levels.real == levels.real,
            (levels.imag + next_levels.imag) / 2,
            np.inf,
        )
        return cls(levels.imag.copy(), limits)

    def round(self, df: DataFrame) -> DataFrame:
        """Round each non-zero feature to its nearest level, or to 0 if it has no levels.

        MLlib's split thresholds fall halfway between levels, matching the rounding boundaries, so
        the trained trees can be applied directly to unrounded values.
        """
        return map_vectors(with_vectors(df), ["features"], self.rounded)

    def rounded(self, batch: pa.RecordBatch) -> SparseRows:
        """Round the features of one record batch. This is the executor-side part of `round`."""
        entries = SparseRows.of_vectors(batch["features"])
        level_idx = np.searchsorted(self.limits, entries.columns + 1j * entries.values)
        is_same_feature = np.append(self.limits.real, -1)[level_idx] == entries.columns
        return replace(
            entries, values=np.append(self.values, 0.0)[level_idx] * is_same_feature
        )


def _weighted_quantiles(entries: pa.Table, total_units: int, max_bins: int) -> pa.Table:
    """Return `feature, level` rows matching SQL's `percentile` with `units` as the frequency.

    `percentile` takes the same percentages for all features, so it would compute the whole grid.
    """
    entries = entries.sort_by([("feature", "ascending"), ("value", "ascending")])
    feature, value, weights = (
        entries[name].to_numpy() for name in ("feature", "value", "units")
    )
    features, starts = np.unique(feature, return_index=True)
    feature_weights = np.add.reduceat(weights, starts)
    cum_weights = np.cumsum(weights)
    n_levels = np.ceil(max_bins * feature_weights / total_units).clip(
        MIN_LEVELS, max_bins - 1
    )
    feature_idx, level_idx = np.nonzero(np.arange(max_bins) < n_levels[:, None])
    n_points = _GRID_PER_BIN * max_bins
    probabilities = (
        np.floor(level_idx / (n_levels[feature_idx] - 0.5) * n_points) / n_points
    )
    rank = (feature_weights[feature_idx] - 1) * probabilities
    offset = (cum_weights - weights)[starts[feature_idx]]
    low_rank = np.floor(rank)
    high_rank = np.ceil(rank)
    low, high = (
        value[np.searchsorted(cum_weights, offset + r, "right")]
        for r in (low_rank, high_rank)
    )
    levels = np.where(
        low == high, low, (high_rank - rank) * low + (rank - low_rank) * high
    )
    return pa.table({"feature": features[feature_idx], "level": levels})
