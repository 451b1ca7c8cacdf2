"""Tests for the sparse matrix operators, using dense NumPy results as the reference."""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from straintrace.errors import InputError
from straintrace.execution import get_task_count
from straintrace.operators import correlation, counts
from straintrace.operators.components import find_connected_components
from straintrace.operators.correlation_sketch import approx_correlated_pairs
from straintrace.operators.identical_kmers import find_identical
from straintrace.operators.identity import align_samples, sample_labels
from straintrace.operators.matrix import (
    FeatureSpace,
    cohort_profiles,
    build_training_matrix,
)
from straintrace.sources.tables import SCHEMAS
from tests.support import assert_same_rows, rows


@pytest.fixture
def count_rows(table):
    def build(dense, cohort="train"):
        cells = [
            (f"SRR{sample:03d}", cohort, 1, kmer, int(n))
            for (sample, kmer), n in np.ndenumerate(np.array(dense))
            if n or sample == 0 or kmer == 0
        ]
        return table(cells, SCHEMAS["kmer_counts"])

    return build


@pytest.fixture(scope="module")
def dense():
    """Return counts with near-duplicate (at varying noise), anticorrelated, rare and absent k-mers."""
    rng = np.random.default_rng(0)
    base = rng.integers(1, 50, (90, 12)) * (rng.random((90, 12)) < 0.4)
    noisy = [
        base * rng.integers(20, 21 + spread, base.shape) // 20 for spread in (10, 35)
    ]
    group_mask = rng.random((90, 1)) < 0.5
    rare = np.eye(90, 2, dtype=int).repeat(2, axis=1)
    return np.hstack(
        [base, *noisy, 9000 * group_mask, 9000 * ~group_mask, rare, 0 * group_mask]
    )


def compute_relative_abundances(dense):
    return 100 * dense / dense.sum(axis=1, keepdims=True)


def find_correlated_pairs(dense):
    corr = np.corrcoef(compute_relative_abundances(dense)[:, :-1], rowvar=False)
    return [
        (a, b, corr[a, b])
        for a, b in np.argwhere(np.triu(abs(corr), 1) > 0.95).tolist()
    ]


def test_scaler_statistics_include_zeros(count_rows, dense):
    abundances = compute_relative_abundances(dense)
    scale = np.where(abundances.std(axis=0) > 0, abundances.std(axis=0), 1)
    columns = (
        (dense > 0).sum(axis=0),
        abundances.mean(axis=0),
        abundances.var(axis=0),
        scale,
    )
    expected = zip(
        range(len(scale)), *(column.tolist() for column in columns), strict=True
    )
    assert_same_rows(build_training_matrix(count_rows(dense)).scaler, expected)


def test_equal_abundances_have_zero_variance_despite_rounding(count_rows):
    scaler = build_training_matrix(
        count_rows([[depth, 2 * depth] for depth in range(1, 200)])
    ).scaler
    assert rows(scaler.select("variance", "scale").distinct()) == [(0.0, 1.0)]


def test_training_scaler_is_applied_to_test_cohort(count_rows):
    space = FeatureSpace.of(
        build_training_matrix(count_rows([[1, 1, 0], [1, 0, 1]])).scaler, "kmer_id"
    )
    test_df = cohort_profiles(count_rows([[2, 1, 0, 1], [0, 0, 0, 0]], "test"), "test")
    assert_same_rows(
        space.vectors(test_df).select("sample_id", "n_unknown", "features"),
        [("srr000", 1, [0.0, 0.0, -1.0]), ("srr001", 0, [-50.0, -1.0, -1.0])],
    )


def test_sparsity_cutoff_must_be_exceeded(count_rows):
    flagged_df = counts.flag_sparse_samples(
        count_rows([[1] * n + [0] * (40 - n) for n in (2, 3)])
    )
    assert rows(flagged_df.select("n_kmers", "cutoff", "kept")) == [
        (2, 2, False),
        (3, 2, True),
    ]


def test_invalid_input_raises_descriptive_error(table, count_rows):
    zeros_df = count_rows([[0, 0]])
    unmatched_df = table(
        [(1, "train", "SRR9", "N", "UK", 2015, "", "")], SCHEMAS["sample_metadata"]
    )
    with pytest.raises(InputError, match="more than 0 k-mers"):
        counts.flag_sparse_samples(zeros_df)
    with pytest.raises(InputError, match="sparsity rule"):
        build_training_matrix(zeros_df).require_samples()
    with pytest.raises(InputError, match="share no sample"):
        build_training_matrix(zeros_df, sample_labels(unmatched_df)).require_samples()
    with pytest.raises(InputError, match="share no sample"):
        align_samples(unmatched_df, zeros_df)


def test_empty_matrix_has_no_scaler_rows_or_correlated_pairs(count_rows):
    matrix = build_training_matrix(count_rows([[0, 0]]))
    assert matrix.scaler.isEmpty()
    assert approx_correlated_pairs(matrix).isEmpty()
    pruned_df = correlation.prune_correlated(
        matrix, correlation.correlated_pairs(matrix)
    )
    assert rows(pruned_df) == [(0, "constant", None), (1, "constant", None)]


@pytest.mark.usefixtures("any_size")
def test_correlated_pairs_match_dense_correlation_matrix(count_rows, dense):
    expected = find_correlated_pairs(dense)
    assert any(value < 0 for _, _, value in expected)
    assert_same_rows(
        correlation.correlated_pairs(build_training_matrix(count_rows(dense))), expected
    )


def test_large_partition_is_searched_in_chunks_without_collecting_pairs(
    count_rows, dense, monkeypatch
):
    matrix = build_training_matrix(count_rows(dense))
    monkeypatch.setattr(correlation, "CELLS_PER_TASK", matrix.n_cells // 12)
    monkeypatch.setattr(correlation, "PAIRS_PER_TASK", 40)
    df_class = type(matrix.samples)
    collected_columns = set()
    with monkeypatch.context() as patch:
        for action in (df_class.collect, df_class.toArrow):

            def spy(df, action=action):
                collected_columns.update(df.columns)
                return action(df)

            patch.setattr(df_class, action.__name__, spy)
        pairs_df = correlation.correlated_pairs(
            replace(matrix, samples=matrix.samples.coalesce(1))
        )
    assert "kmer_id" in collected_columns and "kmer_a" not in collected_columns
    assert_same_rows(pairs_df, find_correlated_pairs(dense))


def test_chunks_fill_to_size_limit_and_read_batches_lazily():
    sizes = [[3, 3], [3, 1, 25, 4], [], [6], [1]]
    dtype = pa.list_(pa.int64())
    batches = (
        pa.record_batch({"kmer_ids": pa.array([[7] * n for n in b], dtype)})
        for b in sizes
    )
    chunks = (
        list(map(len, chunk["kmer_ids"]))
        for chunk in correlation.iter_sample_chunks(batches, 10)
    )
    assert [next(chunks), next(chunks)] == [[3, 3, 3, 1], [25]]
    assert len(next(batches)) == 0 and list(chunks) == [[4, 6], [1]]


def test_identical_kmers_are_pruned_without_enumerating_all_pairs(count_rows, dense):
    order = np.random.default_rng(2).permutation(
        [*range(dense.shape[1] - 1), *[13] * 2000, 5, 38]
    )
    wide_counts = np.hstack([dense[:, order], dense[:, -1:]])
    matrix = build_training_matrix(count_rows(wide_counts), min_share=0)
    pairs_df = correlation.find_redundant_pairs(matrix)
    assert 2000 < pairs_df.count() < 2000 + dense.shape[1] ** 2 / 2
    is_correlated = (
        np.triu(
            abs(
                np.corrcoef(
                    compute_relative_abundances(wide_counts)[:, :-1], rowvar=False
                )
            ),
            1,
        )
        > 0.95
    )
    expected = [
        (kmer, "correlated", int(mask.argmax())) if mask.any() else (kmer, "kept", None)
        for kmer, mask in enumerate(is_correlated.T)
    ]
    statuses = rows(correlation.prune_correlated(matrix, pairs_df))
    assert statuses == [*expected, (len(order), "constant", None)]


def test_find_identical_handles_hash_collisions(count_rows):
    counts_df = count_rows([[1, 1, 1, 0, 1, 9], [2, 2, 3, 2, 2, 1], [0, 0, 0, 1, 0, 5]])
    matrix = build_training_matrix(counts_df)
    vars(matrix)["kmer_statistics"] = matrix.kmer_statistics.withColumn(
        "digest", lit(0)
    )
    assert rows(find_identical(matrix)) == [(1, 0), (4, 0)]


def assert_high_pair_recall(actual, expected):
    actual = rows(actual)
    pairs = {row[:2] for row in actual}
    assert_same_rows(actual, [row for row in expected if row[:2] in pairs])
    assert len(actual) >= 0.95 * len(expected)
    assert np.mean([row[:2] in pairs for row in expected if abs(row[2]) > 0.99]) >= 0.99


@pytest.mark.parametrize("any_size", ["large"], indirect=True)
@pytest.mark.usefixtures("any_size")
def test_approximate_pairs_have_high_recall_and_no_false_positives(count_rows, dense):
    pairs_df = approx_correlated_pairs(build_training_matrix(count_rows(dense)))
    assert_high_pair_recall(pairs_df, find_correlated_pairs(dense))


def test_kmer_is_pruned_even_if_its_correlated_kmer_is_pruned(table, count_rows):
    matrix = build_training_matrix(count_rows([[1, 2, 3, 0], [3, 1, 1, 0]]))
    pairs_df = table([(0, 1), (1, 2)], "kmer_a bigint, kmer_b bigint")
    assert rows(correlation.prune_correlated(matrix, pairs_df)) == [
        (0, "kept", None),
        (1, "correlated", 0),
        (2, "correlated", 1),
        (3, "constant", None),
    ]


def test_connected_components_span_long_shuffled_paths(table):
    ids = np.random.default_rng(1).permutation(100).tolist()
    groups = [ids[:60], sorted(ids[60:95]), ids[95:99], ids[99:]]
    edges = [sorted(edge) for group in groups for edge in pairwise(group)]
    components_df = find_connected_components(
        table([(kmer,) for kmer in ids], "kmer_id bigint"),
        table(edges, "kmer_a bigint, kmer_b bigint").repartition(8),
    )
    assert rows(components_df) == rows(
        (kmer, min(group), len(group)) for group in groups for kmer in group
    )


def test_single_chunk_search_is_parallelised_across_tasks(
    spark, count_rows, dense, monkeypatch
):
    def emit_task_id(*args):
        list(args[-1])
        task_id = TaskContext.get().taskAttemptId()
        yield pa.record_batch(
            {"kmer_a": [task_id], "kmer_b": [task_id], "correlation": [1.0]}
        )

    monkeypatch.setattr(correlation, "BLOCK_KMERS", 4)
    monkeypatch.setattr(correlation, "CELLS_PER_TASK", dense.size)
    monkeypatch.setattr(correlation, "_search_partition", emit_task_id)
    task_ids_df = correlation.correlated_pairs(build_training_matrix(count_rows(dense)))
    assert task_ids_df.distinct().count() == get_task_count(spark)
