"""Tests for sparse feature binning, using Spark's weighted percentiles as the reference."""

from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile

from straintrace.functions.sparse import explode_features
from straintrace.models.binning import FEATURES_PER_BLOCK, MIN_LEVELS, Levels

ROW_SCHEMA = "features array<double>, units bigint"


@pytest.mark.parametrize(("max_bins", "heaviest"), [(32, 70_000), (32, 2), (2, 5)])
def test_levels_match_weighted_percentiles_of_nonzero_values(table, max_bins, heaviest):
    rng = np.random.default_rng(8)
    n_features = 2 * FEATURES_PER_BLOCK + 5
    n_points = 4 * max_bins
    is_present = rng.random((90, n_features)) < np.linspace(0, 1, n_features)
    dense = rng.normal(1, 1, is_present.shape).round(1) * is_present
    weights = rng.integers(1, heaviest + 1, len(dense)).tolist()
    df = table(zip(dense.tolist(), weights, strict=True), ROW_SCHEMA)
    percentiles = percentile(
        "value", [i / n_points for i in range(n_points)], col("units")
    )
    stats = (
        explode_features(df, "units")
        .groupBy("feature")
        .agg(F.sum("units"), percentiles)
        .collect()
    )
    expected = set()
    for feature, nonzero_weight, quantiles in stats:
        n_levels = min(
            max(ceil(max_bins * nonzero_weight / sum(weights)), MIN_LEVELS),
            max_bins - 1,
        )
        indices = (int(i / (n_levels - 0.5) * n_points) for i in range(n_levels))
        expected |= {(feature, quantiles[index]) for index in indices}
    levels = Levels.of(df, sum(weights), max_bins)
    assert list(zip(levels.limits.real, levels.values, strict=True)) == sorted(expected)


def test_all_zero_features_have_no_levels(table):
    assert not len(Levels.of(table([([0.0, 0.0], 3)], ROW_SCHEMA), 3, 32).values)
