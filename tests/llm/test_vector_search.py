"""Test vantage-point tree search against brute force."""

import numpy as np
import pytest

from straintrace.llm import corpus, queries
from straintrace.llm.vector_search import (
    build_index,
    find_nearest_neighbours,
    compute_recall,
)
from straintrace.llm.vp_tree import TreeSearch, VantageTree
from tests.llm.texts import with_clashing_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_neighbours(vectors, query_ids, k=5):
    norms = np.sqrt((vectors**2).sum(axis=1))
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def test_unrelaxed_search_is_exact_across_shards_blocks_and_ties(table):
    vectors = np.random.default_rng(11).normal(size=(1800, 4))
    vectors[::3], vectors[1:60:3] = vectors[0], 2 * vectors[0]
    vectors_df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, shard_components=2400)
    neighbours = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), relaxation=1, block_components=150
    )
    assert index.n_shards == 3
    assert_same_rows(neighbours, brute_force_neighbours(vectors, range(0, 1800, 20)))


def test_relaxation_reduces_comparisons_and_respects_distance_bound():
    vectors = np.random.default_rng(12).normal(size=(20_000, 6))
    ids = np.arange(20_000)
    tree = VantageTree.from_bytes(VantageTree.build(ids, vectors, seed=0).to_bytes())
    exact, relaxed = (
        TreeSearch(tree, ids[:200], vectors[:200], 5, relaxation)
        for relaxation in (1, 3)
    )
    (_, neighbours, exact_scores), (_, _, relaxed_scores) = exact.run(), relaxed.run()
    assert neighbours.tolist() == [
        row[2] for row in brute_force_neighbours(vectors, range(200))
    ]
    assert relaxed.compared < exact.compared / 2 < 200 * 20_000 / 10
    assert (np.sqrt(1 - relaxed_scores) <= 3 * np.sqrt(1 - exact_scores) + 1e-9).all()


@pytest.mark.parametrize("n_shards", [1, 4])
@pytest.mark.parametrize("rank", [8, 16, 24])
def test_default_recall_on_low_rank_vectors(table, rank, n_shards):
    rng = np.random.default_rng(rank)
    vectors = rng.normal(size=(16_000, rank)) @ rng.normal(size=(rank, 64))
    vectors_df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, shard_components=vectors.size // n_shards)
    neighbours = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 100 = 0"), block_components=3000
    )
    assert (
        compute_recall(
            neighbours,
            table(
                brute_force_neighbours(vectors, range(0, 16_000, 100)), NEIGHBOUR_SCHEMA
            ),
        )
        >= 0.95
    )


def test_handles_edge_case_vectors_duplicates_and_empty_tables(table):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (1, [2, 9]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 1, 1],
    ]
    vectors_df = with_clashing_columns(
        table(
            [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 4)], VECTOR_SCHEMA
        )
    )
    index = build_index(vectors_df)
    expected = [(1, 1, 2, 0.6), (1, 2, 3, -1.0), (2, 1, 1, 0.6), (2, 2, 3, -0.6)]
    assert_same_rows(
        find_nearest_neighbours(index, vectors_df),
        [*expected, (3, 1, 2, -0.6), (3, 2, 1, -1.0)],
    )
    assert not find_nearest_neighbours(index, vectors_df.limit(0)).collect()
    assert not find_nearest_neighbours(
        build_index(vectors_df.limit(0)), vectors_df
    ).collect()


def test_query_recall_on_sample_embeddings(spark, table, large_dir):
    rows = corpus.read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    ground_truth = table(
        brute_force_neighbours(vectors, range(0, len(vectors), queries.QUERY_STRIDE)),
        NEIGHBOUR_SCHEMA,
    )
    assert (
        compute_recall(queries.similar_embeddings(spark, large_dir), ground_truth)
        >= 0.95
    )
    assert compute_recall(
        ground_truth.filter("rank > 1"), ground_truth
    ) == pytest.approx(0.8)
