"""Tests for balanced label propagation: balanced shards, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from straintrace.llm import corpus, queries, sharding
from straintrace.llm.sharding import (
    assign_shards,
    compute_move_quotas,
    build_group_links,
    write_shards,
)
from tests.llm.texts import with_clashing_columns
from tests.support import assert_same_rows

EDGE_SCHEMA = "src long, dst long"


def validate_shard_assignments(rows, n_shards):
    """Assert that shards are balanced and slots contiguous, then return each document's shard."""
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    sizes = [len(slots[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return {row.doc_id: row.shard for row in rows}


def test_colocates_communities_when_every_document_is_linked(table):
    rng = random.Random(9)
    edges = [
        (i, i // 10 * 10 + rng.randrange(10)) for i in range(400) for _ in range(4)
    ]
    docs = table([(i,) for i in range(400)], "doc_id long")
    shard_by_doc = validate_shard_assignments(
        assign_shards(docs, table(edges, EDGE_SCHEMA), 4, max_passes=5).collect(), 4
    )
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.25 * len(edges)


def test_edge_cut_is_near_optimal_among_balanced_splits(table):
    edges = [
        *combinations((0, 3, 4, 9), 2),
        *combinations((1, 2, 7), 2),
        (5, 8),
        (6, 10),
    ]

    def cut_size(partition):
        return sum((src in partition) != (dst in partition) for src, dst in edges)

    docs = table([(i,) for i in range(12)], "doc_id long")
    shard_by_doc = validate_shard_assignments(
        assign_shards(docs, table(edges, EDGE_SCHEMA), 2).collect(), 2
    )
    actual_cut = cut_size({i for i in shard_by_doc if shard_by_doc[i]})
    all_cuts = list(map(cut_size, combinations(range(12), 6)))
    assert sum(cut < actual_cut for cut in all_cuts) <= 0.05 * len(all_cuts)


def test_skewed_group_fills_a_shard(table, any_size):
    rows = [(i, -1 if i < 100 else i // 2 if i < 160 else None) for i in range(301)]
    docs = table(rows, "doc_id long, family long")
    assigned = assign_shards(docs, build_group_links(docs, "family"), 6)
    shard_by_doc = validate_shard_assignments(assigned.collect(), 6)
    assert max(Counter(shard_by_doc[i] for i in range(100)).values()) >= 40
    assert sum(shard_by_doc[i] == shard_by_doc[i + 1] for i in range(100, 160, 2)) >= 29


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_duplicates_are_spread_across_window_partitions(
    table, monkeypatch, hot_key
):
    join_inputs = []
    original_join = sharding.lookup_join

    def spy_join(df, lookup, keys, *args):
        join_inputs.extend([df] if "cell" in keys else [])
        return original_join(df, lookup, keys, *args)

    monkeypatch.setattr(sharding, "lookup_join", spy_join)
    docs = table([(hot_key,)] * 300 + [(i,) for i in range(100, 700)], "doc_id long")
    assigned = assign_shards(docs, table([(100, 101)], EDGE_SCHEMA), 4).collect()
    shard_by_doc = validate_shard_assignments(assigned, 4)
    assert len(assigned) == 900 and shard_by_doc[100] == shard_by_doc[101]
    assert max(Counter(row.cell for row in join_inputs[-1].collect()).values()) < 60


def test_move_quotas_grant_swaps_before_sharing_spare_capacity():
    requested = {(0, 1): 9, (1, 0): 2, (2, 1): 1, (3, 1): 9, (0, 2): 4}
    granted = compute_move_quotas(requested, dict.fromkeys(requested, 1), [0, 7, 0, 5])
    assert granted == {(0, 1): 5, (1, 0): 2, (2, 1): 1, (3, 1): 3}
    assert (1, 0) not in compute_move_quotas(requested, requested, [0, 7, 0, 5])


def assert_balanced_bytes(rows, n_shards):
    mean_shard_size = sum(row.size for row in rows) / n_shards
    max_doc_size = max(row.size for row in rows)
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_doc_size
        )
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_balances_bytes_with_a_skewed_group_of_long_documents(table):
    rng = random.Random(16)
    rows = [
        (i, -1, 90) if i < 600 else (i, i % 1000, rng.randint(1, 99))
        for i in range(1800)
    ]
    docs = table(rows, "doc_id long, family long, size long")
    assigned = assign_shards(
        docs, build_group_links(docs, "family"), 5, size="size"
    ).collect()
    assert_balanced_bytes(assigned, 5)
    shard_by_doc = {row.doc_id: row.shard for row in assigned}
    assert (
        sum(shard_by_doc[i] == shard_by_doc[i + 1000] for i in range(600, 800)) >= 190
    )


def test_assigns_and_writes_shards_for_edge_case_inputs(
    spark, table, odd_documents, tmp_path
):
    docs = with_clashing_columns(odd_documents)
    edges = table(
        [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (5, 6), (7, 999)], EDGE_SCHEMA
    )
    assigned = assign_shards(docs, edges, 3)
    write_shards(assigned, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    shard_by_doc = validate_shard_assignments(written.collect(), 3)
    assert shard_by_doc[1] == shard_by_doc[2]
    assert_same_rows(written.drop("shard", "slot"), docs)
    assert not assign_shards(docs.filter("doc_id < 0"), edges, 3).collect()


def test_query_colocates_duplicate_texts_without_python_udfs(spark, medium_dir):
    documents = corpus.read_table(spark, medium_dir, "documents")
    text_by_doc = dict(documents.select("doc_id", "text").collect())
    layout = queries.shard_layout(spark, medium_dir)
    rows = layout.collect()
    assert_balanced_bytes(rows, queries.N_SHARDS)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    for row in rows:
        text_bytes = text_by_doc[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
    assert len(
        {(text, shard_by_doc[doc_id]) for doc_id, text in text_by_doc.items()}
    ) == len(set(text_by_doc.values()))
    assert "Python" not in layout._jdf.queryExecution().toString()
