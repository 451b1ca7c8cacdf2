"""Random forest tests on synthetic data where the first two features determine the label."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import desc
from straintrace.models.fitting import TrainingSet, fit_forest
from straintrace.models.forest import ForestSettings
from straintrace.operators.balancing import rebalance
from straintrace.operators.sampling import stratified_split
from tests.support import assert_same_rows, rows

EXAMPLE_SCHEMA = "sample_id string, label string, features array<double>"
SETTINGS = ForestSettings(n_estimators=12, max_depth=5, max_features="0.5", max_bins=16)


def make_examples(n_samples, seed=0):
    points = np.random.default_rng(seed).normal(size=(n_samples, 5))
    points[:, 4] = -3.0
    labels = np.where(points[:, 0] < 0.3, "uk", np.where(points[:, 1] < 0, "", "Öland"))
    return [(f"s{i}", str(labels[i]), points[i].tolist()) for i in range(n_samples)]


def build_training_set(examples):
    return TrainingSet.of(examples, SETTINGS)


def accuracy(predictions_df):
    return np.mean(
        [row.label == row.predicted_label for row in predictions_df.collect()]
    )


@pytest.fixture(scope="module")
def examples(table):
    return table(make_examples(300), EXAMPLE_SCHEMA)


@pytest.fixture(scope="module")
def forest(examples):
    return fit_forest(build_training_set(examples), SETTINGS)


@pytest.fixture(scope="module")
def noise(table):
    """Return examples with labels independent of the features, so a model can only overfit."""
    return table(
        [(key, "ab"[int(key[1:]) % 2], x) for key, _, x in make_examples(200)],
        EXAMPLE_SCHEMA,
    )


def test_node_table_predictions_and_importances_match_mllib(
    examples, forest, monkeypatch
):
    predictions = rows(forest.predict(examples))
    importances = rows(forest.importances())
    monkeypatch.setattr(ForestSettings, "stops_early", True)
    assert rows(forest.predict(examples)) == predictions
    assert_same_rows(forest.importances(), importances)


def test_forest_learns_synthetic_decision_rule(table, forest):
    assert (
        accuracy(forest.predict(table(make_examples(300, seed=1), EXAMPLE_SCHEMA)))
        > 0.9
    )
    importances = dict(rows(forest.importances()))
    assert importances[1] + importances[2] > 0.8 and 5 not in importances
    assert sum(importances.values()) == pytest.approx(1)


@pytest.mark.parametrize("n_others", [800, 9000])
def test_rare_kmer_abundance_separates_minority_classes(table, n_others):
    def make_dataset(seed):
        rng = np.random.default_rng(seed)
        samples = [(f"f{i}", "faint", [rng.uniform(1, 2)]) for i in range(100)]
        samples += [(f"s{i}", "strong", [rng.uniform(10, 11)]) for i in range(100)]
        return table(
            samples + [(f"u{i}", "uk", [0.0]) for i in range(n_others)], EXAMPLE_SCHEMA
        )

    forest = fit_forest(
        TrainingSet.of(make_dataset(0), ForestSettings()), ForestSettings()
    )
    assert accuracy(forest.predict(make_dataset(1))) == 1


def test_trees_are_independent_of_row_order_and_partitioning(examples, monkeypatch):
    monkeypatch.setattr("straintrace.models.fitting.ROWS_PER_PARTITION", 80)
    monkeypatch.setattr("straintrace.models.fitting.MIN_TREES_PER_FIT", 5)
    shuffled_df = examples.orderBy(desc("sample_id")).repartition(7)
    baseline, refit = (
        fit_forest(build_training_set(df), SETTINGS) for df in (examples, shuffled_df)
    )
    assert rows(baseline.nodes) == rows(refit.nodes)
    assert rows(baseline.nodes.select("tree_no").distinct()) == [
        (i,) for i in range(12)
    ]


def test_pruned_forest_predictions_match_reference_traversal(forest, examples):
    settings = replace(SETTINGS, min_samples_split=130)
    nodes = {(node.tree_no, node.node_no): node for node in forest.nodes.collect()}

    def predict_tree_proba(tree_no, features):
        node = nodes[tree_no, 0]
        for _ in range(settings.max_depth):
            if node.left >= 0 and node.n_rows >= settings.min_samples_split:
                child = (
                    node.left
                    if features[node.feature] <= node.threshold
                    else node.right
                )
                node = nodes[tree_no, child]
        return np.array(node.shares)

    expected = [
        (
            key,
            label,
            forest.labels[sum(predict_tree_proba(i, x) for i in range(12)).argmax()],
        )
        for key, label, x in make_examples(300)
    ]
    predictions_df = replace(forest, settings=settings).predict(examples)
    assert rows(predictions_df) == rows(expected) != rows(forest.predict(examples))


def test_synthetic_rows_record_source_and_partner_ids(examples):
    labels = {key: label for key, label, _ in make_examples(300)}
    for row in rebalance(examples, "smote").collect():
        if row.sample_id in labels:
            assert (row.source_id, row.partner_id) == (row.sample_id, None)
        else:
            assert row.source_id != row.partner_id
            assert labels[row.source_id] == labels[row.partner_id] == row.label
