"""Test sparse rows against dense NumPy results and check memory usage on a large vocabulary."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from straintrace.functions.arrays import to_matrix
from straintrace.functions.sparse import SparseRows, explode_features, map_vectors
from straintrace.models.binning import Levels
from straintrace.models.fitting import TrainingSet, fit_forest
from straintrace.models.forest import ForestSettings
from straintrace.operators.matrix import FeatureSpace
from tests.support import rows

N_WIDE_FEATURES = 30_000


def make_random_matrix(seed, shape=(40, 9)):
    rng = np.random.default_rng(seed)
    return rng.normal(size=shape) * (rng.random(shape) < np.linspace(0, 1, shape[1]))


def to_sparse_rows(matrix):
    indices = np.indices(matrix.shape).reshape(2, -1)[:, ::-1]
    return SparseRows.of_cells(*indices, matrix[*indices], matrix.shape)


def test_sparse_conversion_slicing_and_interpolation_match_dense():
    start = make_random_matrix(0)
    end = make_random_matrix(1)
    weights = np.linspace(0, 1, 40)
    vectors = to_sparse_rows(start).to_vectors()
    assert np.array_equal(to_matrix(vectors), start)
    assert np.array_equal(
        SparseRows.of_vectors(vectors[5:]).dense([7, 2]), start[5:, [7, 2]]
    )
    interpolated = to_sparse_rows(start).towards(to_sparse_rows(end), weights)
    assert np.array_equal(
        interpolated.dense(range(9)), start + weights[:, None] * (end - start)
    )
    assert interpolated.values.all()


def test_supports_mixed_sparse_and_dense_vectors(spark):
    vectors = [Vectors.dense(0, 2, 3), Vectors.sparse(3, {2: 5}), Vectors.sparse(3, {})]
    df = spark.createDataFrame(enumerate(vectors), ["no", "features"]).coalesce(1)
    mapped_df = map_vectors(
        df, ["features"], lambda batch: SparseRows.of_vectors(batch["features"])
    )
    assert [row.features for row in mapped_df.collect()] == vectors
    assert rows(explode_features(df, "no")) == [(0, 1, 2.0), (0, 2, 3.0), (1, 2, 5.0)]


def test_values_are_quantized_to_nearest_level_per_feature(table):
    train = make_random_matrix(2)
    test = make_random_matrix(3)[:, ::-1]
    dfs = [
        table(
            [(1, vector) for vector in matrix.tolist()],
            "units long, features array<double>",
        )
        for matrix in (train, test)
    ]
    levels = Levels.of(dfs[0], total_units=40, max_bins=8)
    quantized = levels.round(dfs[1]).select(vector_to_array("features")).collect()
    for feature, column in enumerate(np.array(quantized)[:, 0].T):
        bin_values = levels.values[levels.limits.real == feature]
        n_nonzero = np.count_nonzero(train[:, feature])
        assert len(bin_values) == (
            n_nonzero and np.clip(np.ceil(8 * n_nonzero / 40), 3, 7)
        )
        nearest = [
            x and len(bin_values) and bin_values[abs(bin_values - x).argmin()]
            for x in test[:, feature]
        ]
        assert column.tolist() == nearest


def test_memory_scales_with_nonzero_count_for_large_vocabulary(spark):
    rng, n_samples = np.random.default_rng(4), 1000
    labels = ["ab"[i % 2] for i in range(n_samples)]
    kmer_ids = [
        [i % 2, *rng.choice(N_WIDE_FEATURES - 2, 39, replace=False) + 2]
        for i in range(n_samples)
    ]
    profiles = pa.record_batch(
        {
            "sample_id": list(map(str, range(n_samples))),
            "label": labels,
            "total_n": [400] * n_samples,
            "kmer_ids": kmer_ids,
            "counts": rng.integers(1, 20, (n_samples, 40)).tolist(),
        }
    )
    space = FeatureSpace(
        np.arange(N_WIDE_FEATURES), np.zeros(N_WIDE_FEATURES), np.ones(N_WIDE_FEATURES)
    )
    examples_df = space.sparse_vectors(spark.createDataFrame(pa.table(profiles)))
    levels = Levels.of(
        examples_df.withColumnRenamed("total_n", "units"), 400 * n_samples, 32
    )
    settings = ForestSettings(n_estimators=2, max_depth=2, max_features="1.0")
    forest = fit_forest(TrainingSet.of(examples_df, settings), settings)
    assert {row.feature_no for row in forest.importances().collect()} <= {1, 2}
    trees = forest.trees

    tracemalloc.start()
    scaled = space.scaled_rows(profiles).to_vectors()
    levels.rounded(pa.record_batch({"features": scaled})).to_vectors()
    votes = trees.ballots(scaled, slice(None), 2, 2).sum(axis=1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ["ab"[class_idx] for class_idx in votes.argmax(axis=1)] == labels
    assert peak_bytes < 200 * 40 * n_samples < 8 * N_WIDE_FEATURES * n_samples / 25
