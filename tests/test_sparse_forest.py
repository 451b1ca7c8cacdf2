"""Test trees trained on sparse features against a brute-force search for the best split."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import desc

from straintrace.models import fitting
from straintrace.models.fitting import TrainingSet, fit_forest
from straintrace.models.forest import ForestSettings
from straintrace.models.mllib import ForestLearner, ForestModel
from straintrace.models.sparse_forest import SparseForest, features_per_split
from tests.support import rows
from tests.test_forest import EXAMPLE_SCHEMA, accuracy, make_examples

SETTINGS = ForestSettings(
    3, max_depth=4, max_features="1.0", min_samples_leaf=3, max_bins=16
)


@pytest.fixture(autouse=True)
def any_cohort_is_large(monkeypatch):
    monkeypatch.setattr(fitting, "MLLIB_EXAMPLES", 0)
    monkeypatch.setattr(ForestLearner, "fit", None)


def purity(weights):
    return np.square(weights.sum(axis=0)).sum() / weights.sum()


def test_forest_is_accurate_and_independent_of_partitioning_and_block_size(
    table, monkeypatch
):
    examples_df = table(make_examples(300), EXAMPLE_SCHEMA)
    settings = replace(SETTINGS, n_estimators=12, max_features="0.5")
    forest = fit_forest(TrainingSet.of(examples_df, settings), settings)
    assert (
        accuracy(forest.predict(table(make_examples(300, seed=1), EXAMPLE_SCHEMA)))
        > 0.9
    )
    importances = dict(rows(forest.importances()))
    assert importances[1] + importances[2] > 0.8 and 5 not in importances

    monkeypatch.setattr(fitting, "ROWS_PER_PARTITION", 150)
    monkeypatch.setattr(fitting, "MIN_TREES_PER_FIT", 6)
    refitted = fit_forest(
        TrainingSet.of(examples_df.orderBy(desc("sample_id")), settings), settings
    )
    assert len(refitted.models) == 2 and rows(refitted.nodes) == rows(forest.nodes)


def test_in_memory_forest_votes_without_saving_and_matches_loaded_forest(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(fitting, "MIN_TREES_PER_FIT", 3)
    examples_df = table(make_examples(300), EXAMPLE_SCHEMA)
    settings = replace(SETTINGS, n_estimators=6)
    forest = fit_forest(TrainingSet.of(examples_df, settings), settings)
    forest.save(str(tmp_path))
    loaded = replace(
        forest, models=[ForestModel.load(f"{tmp_path}/{i}") for i in range(2)]
    )
    monkeypatch.setattr(SparseForest, "save", None)
    assert rows(forest.votes(examples_df)) == rows(loaded.votes(examples_df))


def test_fits_forest_on_single_sample_with_no_kmers(table):
    sample_df = table([("s", "uk", [0.0])], EXAMPLE_SCHEMA)
    settings = replace(SETTINGS, n_estimators=8)
    forest = fit_forest(TrainingSet.of(sample_df, settings), settings)
    assert (
        rows(forest.predict(sample_df)) == [("s", "uk", "uk")]
        and forest.importances().isEmpty()
    )


def test_features_per_split_strategies():
    expected = {"sqrt": 15, "log2": 8, "0.3": 62, "1.0": 204, "1": 1, "999": 204}
    assert {
        strategy: features_per_split(strategy, 204) for strategy in expected
    } == expected
