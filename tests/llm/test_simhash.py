"""Test SimHash fingerprints, pigeonhole search and connected components against brute force."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from straintrace.llm import corpus, hamming_join, pigeonhole, queries, simhash
from straintrace.operators.components import collapse_to_stars
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import assert_same_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels


def make_clustered_fingerprints():
    """Generate random values, a cluster varying only in the low 20 bits, and a chain of 3-bit flips."""
    rng = random.Random(13)
    values = [rng.getrandbits(64) for _ in range(900)]
    values += [values[0] ^ rng.getrandbits(20) for _ in range(1500)]
    for _ in range(40):
        values.append(values[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    ("distance", "widths"), [(0, [64]), (3, [16] * 4), (3, [32, 32]), (4, [21, 21, 22])]
)
def test_hamming_edge_components_match_brute_force(
    table, monkeypatch, distance, widths
):
    monkeypatch.setattr(hamming_join, "TILE_SIDE", 100)
    monkeypatch.setattr(pigeonhole, "partition_widths", lambda *_: widths)
    values = make_clustered_fingerprints()
    fingerprints = table(zip(values.tolist()), "fingerprint long").coalesce(2)
    roots = values[reference_connected_components(values.view(np.uint64), distance)]
    assert_same_rows(
        collapse_to_stars(hamming_join.find_hamming_edges(fingerprints, distance)),
        np.transpose([values, roots])[values != roots].tolist(),
    )


def test_plan_groups_correlated_bits_and_skips_unselective_partitions(table):
    values = make_clustered_fingerprints()
    plan = hamming_join.plan_search(table(zip(values.tolist()), "fingerprint long"), 3)
    assert min(plan.partitions[0] + plan.partitions[1]) >= 20
    thresholds = plan.thresholds(values)
    assert set(thresholds.sum(axis=0)) == {3 - len(plan.partitions) + 1}
    high_bits, counts = np.unique(values >> 20, return_counts=True)
    in_cluster = values >> 20 == high_bits[counts.argmax()]
    assert (thresholds[:, in_cluster].min(axis=0) == -1).mean() > 0.9
    assert (thresholds[:, ~in_cluster] == 0).mean() > 0.9


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(14).random((3, 5, 50)).cumsum(axis=1)
    thresholds, min_costs = pigeonhole.allocate_thresholds(costs)

    def total_cost(allocation, query):
        return sum(
            costs[i, threshold, query]
            for i, threshold in enumerate(allocation)
            if threshold >= 0
        )

    candidates = [
        allocation
        for allocation in itertools.product(range(-1, 5), repeat=3)
        if sum(allocation) == 2
    ]
    for query, chosen in enumerate(map(tuple, thresholds.T)):
        assert chosen == min(
            candidates, key=lambda allocation: total_cost(allocation, query)
        )
        assert min_costs[query] == pytest.approx(total_cost(chosen, query))


def test_partitions_widen_as_the_corpus_grows():
    counts = [len(pigeonhole.partition_widths(10**power, 3)) for power in (4, 8, 11)]
    assert counts[0] == 4 and counts[-1] == 2 and counts == sorted(counts, reverse=True)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "go " * 70_000 + generate_text(random.Random(15), 69_000),
    ]
    actual = documents(texts).select(simhash.fingerprint(col("text"))).collect()
    assert [value % 2**64 for (value,) in actual] == list(map(plain_fingerprint, texts))


def test_deduplication_keeps_one_row_per_group(odd_documents, any_size):
    docs = with_clashing_columns(odd_documents)
    first_by_fingerprint = {}
    for row in docs.collect():
        first_by_fingerprint.setdefault(plain_fingerprint(row.text), row)
    assert_same_rows(simhash.drop_near_duplicates(docs), first_by_fingerprint.values())


def test_handles_null_keys_and_empty_tables(odd_documents):
    groups = simhash.find_near_duplicate_groups(with_clashing_columns(odd_documents))
    null_key_groups = groups.filter("doc_id is null").select(
        "component_id", "component_size"
    )
    assert_same_rows(null_key_groups, [(None, 1), (0, 6)])
    assert not simhash.drop_near_duplicates(
        odd_documents.filter("doc_id < 0")
    ).collect()


def test_query_matches_brute_force_on_sample_corpus(spark, medium_dir):
    docs = corpus.read_table(spark, medium_dir, "documents").orderBy("doc_id").collect()
    values = [plain_fingerprint(row.text) for row in docs]
    expected = [
        (row.doc_id, f"{value:016x}", docs[root_index].doc_id)
        for row, value, root_index in zip(
            docs, values, reference_connected_components(values, 3), strict=True
        )
    ]
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)
