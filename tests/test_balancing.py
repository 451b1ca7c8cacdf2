"""Tests for SMOTE and class rebalancing, using brute-force nearest neighbours as the reference."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from straintrace.functions.arrays import with_vectors
from straintrace.operators import balancing
from straintrace.queries import balancing as queries
from straintrace.queries.balancing_sql import CLASS_NEIGHBOURS
from straintrace.queries.matrix_sql import ASSEMBLE_FEATURES
from tests.support import assert_same_rows, rows, run_sql

EXAMPLE_SCHEMA = "sample_id string, label string, features array<double>"


def make_gaussian_samples(class_sizes, n_features=4):
    rng = np.random.default_rng(3)
    return [
        (f"{label}{i}", label, rng.normal(size=n_features).tolist())
        for label, size in class_sizes.items()
        for i in range(size)
    ]


def brute_force_neighbours(samples):
    neighbours = []
    for class_label in {label for _, label, _ in samples}:
        ids, _, vectors = zip(
            *sorted(row for row in samples if row[1] == class_label), strict=True
        )
        for i, vector in enumerate(vectors := np.array(vectors)):
            distances = np.linalg.norm(vectors - vector, axis=1)
            nearest = [j for j in distances.argsort(kind="stable")[:6] if j != i][:5]
            neighbours += [
                (ids[i], rank, class_label, ids[j], float(distances[j]))
                for rank, j in enumerate(nearest, start=1)
            ]
    return neighbours


def assert_between_neighbours(synthetic_rows, samples):
    vectors = {sample_id: np.array(vector) for sample_id, _, vector in samples}
    neighbour_pairs = {
        (row[2], row[0], row[3]) for row in brute_force_neighbours(samples)
    }
    sizes = Counter(label for _, label, _ in samples)
    deficits = {
        label: max(sizes.values()) - size for label, size in sizes.items() if size >= 6
    }
    assert [row[:2] for row in synthetic_rows] == rows(
        (label, draw_no + 1) for label, n in deficits.items() for draw_no in range(n)
    )
    for label, _, base, neighbour, gap, features in synthetic_rows:
        assert (label, base, neighbour) in neighbour_pairs and 0 <= gap < 1
        assert features == pytest.approx(
            vectors[base] + gap * (vectors[neighbour] - vectors[base])
        )


@pytest.mark.usefixtures("any_size")
def test_smote_interpolates_between_neighbours(table, caplog):
    samples = make_gaussian_samples({"big": 150, "middle": 20, "six": 6, "five": 5})
    synthetic_rows = rows(balancing.smote(table(samples, EXAMPLE_SCHEMA), "label"))
    assert_between_neighbours(synthetic_rows, samples)
    assert 0.4 < np.mean([row[4] for row in synthetic_rows]) < 0.6
    assert len({row[2:4] for row in synthetic_rows if row[0] == "six"}) >= 27
    assert "{'five': 5}" in caplog.text


def test_smote_is_independent_of_row_order_and_partitioning(table):
    samples = make_gaussian_samples({"big": 30, "small": 9})
    baseline_df = balancing.smote(table(samples, EXAMPLE_SCHEMA), "label")
    shuffled_df = balancing.smote(
        table(samples[::-1], EXAMPLE_SCHEMA).repartition(3), "label"
    )
    assert rows(baseline_df) == rows(shuffled_df)


def test_smote_and_neighbour_queries_on_sample_data(spark, medium_dir):
    training = run_sql(f"FROM ({ASSEMBLE_FEATURES}) WHERE cohort = 'train'", medium_dir)
    samples = rows(training.select(["sample_id", "region", "features"]))
    assert_between_neighbours(rows(queries.smote(spark, medium_dir)), samples)
    approximate = rows(queries.approx_class_neighbours(spark, medium_dir))
    exact = rows(run_sql(CLASS_NEIGHBOURS, medium_dir))
    max_distances = {row[0]: row[4] for row in exact}
    assert [row[:3] for row in approximate] == [row[:3] for row in exact]
    assert (
        np.mean([row[4] <= max_distances[row[0]] + 1e-9 for row in approximate]) >= 0.95
    )


def test_smote_output_matches_for_vector_and_array_features(table):
    samples_df = table(make_gaussian_samples({"big": 30, "small": 9}), EXAMPLE_SCHEMA)
    synthetic_df = balancing.smote(with_vectors(samples_df), "label")
    arrays_df = synthetic_df.withColumn("features", vector_to_array("features"))
    assert_same_rows(arrays_df, balancing.smote(samples_df, "label"))


def test_selects_strategy_from_class_sizes(table):
    cases = {"too small": [6, 3, 1], "enough": [9, 6], "even": [2, 2], "alone": [9]}
    counts_df = table(
        [(name, n) for name in cases for n in cases[name]], "name string, n bigint"
    )
    chosen_df = balancing.compare_strategies(counts_df, ["name"]).filter("chosen")
    assert rows(chosen_df.select("name", "strategy", "n_rows")) == [
        ("enough", "smote", 18),
        ("even", "smote", 4),
        ("too small", "oversample", 18),
    ]


@pytest.mark.parametrize(
    ("sizes", "strategy", "level"),
    [
        ({"a": 9, "b": 6}, None, 9),
        ({"a": 6, "b": 3, "c": 1}, None, 6),
        ({"a": 6, "b": 3}, "undersample", 3),
        ({"a": 4}, None, 4),
    ],
)
def test_rebalanced_rows_have_unique_ids_and_valid_source_ids(
    table, sizes, strategy, level
):
    samples = make_gaussian_samples(sizes)
    balanced = balancing.rebalance(table(samples, EXAMPLE_SCHEMA), strategy).collect()
    assert Counter(row.label for row in balanced) == dict.fromkeys(sizes, level)
    assert len({row.sample_id for row in balanced}) == len(balanced)
    assert {(row.source_id, row.label) for row in balanced} <= {
        row[:2] for row in samples
    }
