"""Test that fitting and scoring balanced rows from recipes matches using materialized vectors."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from straintrace.functions.arrays import with_vectors
from straintrace.models.forest import ForestSettings
from straintrace.models.sparse_forest import _sample_features
from straintrace.operators import balancing, joins
from straintrace.operators.balancing import BalancedDataset, Balancer
from tests.support import rows
from tests.test_forest import EXAMPLE_SCHEMA, make_examples

SETTINGS = ForestSettings(3, max_depth=3, max_rows=30)


@pytest.fixture(scope="module")
def balanced(table):
    examples = table(make_examples(150), EXAMPLE_SCHEMA).withColumn("parts", lit(1))
    return Balancer().balance_parts(examples, 1)[0]


@pytest.fixture
def n_built(monkeypatch):
    row_counts = []
    original_built = BalancedDataset.built
    monkeypatch.setattr(
        BalancedDataset,
        "built",
        lambda self, df: row_counts.append(df.count()) or original_built(self, df),
    )
    return row_counts


def test_recipes_of_heavily_oversampled_row_are_spread_across_bundles(
    table, monkeypatch
):
    monkeypatch.setattr(balancing, "RECIPES_PER_BUNDLE", 10)
    samples = [(f"s{i}", "uk" if i else "asia", [1.0 * i]) for i in range(200)]
    [oversampled] = Balancer().balance_parts(
        table(samples, EXAMPLE_SCHEMA).withColumn("parts", lit(1)), 1
    )
    bundle_sizes = [
        len(row.recipes) for row in oversampled.bundled(oversampled.recipes).collect()
    ]
    assert sum(bundle_sizes) == 2 * 199 and max(bundle_sizes) < 30


def test_batched_feature_sampling_selects_lowest_random_keys():
    expected = np.random.default_rng([1, 2]).random((50, 900)).argsort()[:, :30]
    assert np.array_equal(
        np.sort(_sample_features([1, 2], 50, 30, 900)), np.sort(expected)
    )


def test_parent_vectors_too_large_to_broadcast_are_joined_once_per_pair(
    balanced, monkeypatch
):
    dataset = replace(balanced, vectors=with_vectors(balanced.vectors))
    expected = {row.sample_id: row for row in dataset.rows().collect()}
    join_row_counts = []

    def spy_join(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return joins.lookup_join(df, *args, **kwargs)

    monkeypatch.setattr(balancing, "lookup_join", spy_join)
    actual = replace(dataset, vector_bytes=1 << 40).rows().collect()
    assert (
        len(actual) == len(expected)
        and {row.sample_id: row for row in actual} == expected
    )
    assert (
        max(join_row_counts)
        == len({(row.source_id, row.partner_id) for row in actual})
        < len(actual)
    )
