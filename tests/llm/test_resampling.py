"""Tests for importance resampling and rank selection, checked against pure Python and a full sort."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pytest

from straintrace.errors import InputError
from straintrace.llm import corpus, queries, resampling
from straintrace.llm.selection import select_key_by_rank
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def buckets(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [
        zlib.crc32(feature) % 10_000
        for feature in [*words, *map(b" ".join, pairwise(words))]
    ]


def reference_resample(docs, targets, percent=25, min_words=20):
    source_counts = Counter(bucket for _, text in docs for bucket in buckets(text))
    target_counts = Counter(bucket for text in targets for bucket in buckets(text))
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for doc_id, text in docs:
        doc_buckets = buckets(text)
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        id_hash = int(
            sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append([doc_id, len(doc_buckets), weight, weight + gumbel_noise, None])
    eligible = [row for row in rows if (row[1] + 1) // 2 >= min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return rows


def run_resampling(docs, target, **options):
    return resampling.draw(
        resampling.add_importance_weights(
            docs, resampling.compute_bucket_log_ratios(docs, target)
        ),
        **options,
    )


def test_query_matches_reference_on_sample_corpus(spark, medium_dir):
    docs = (
        corpus.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    targets = [
        row.text for row in corpus.read_table(spark, medium_dir, "benchmark").collect()
    ]
    result = queries.resampled_documents(spark, medium_dir)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_same_rows(result, reference_resample(docs, targets))


def test_favors_documents_similar_to_target_and_preserves_text(documents):
    rng = random.Random(11)
    texts = [
        generate_text(rng, 60).replace("n", "nnn" if i % 5 else "q") for i in range(300)
    ]
    target = documents([generate_text(rng, 60).replace("n", "q") for _ in range(900)])
    result = resampling.resample_documents(
        documents(texts), target, percent=10
    ).collect()
    assert sorted(row.rank for row in result) == list(range(1, 31))
    assert all(row.text == texts[row.doc_id] for row in result)
    assert sum(row.doc_id % 5 == 0 for row in result) >= 10


@pytest.mark.parametrize("percent", [0, 40, 100])
def test_handles_edge_case_rows_duplicates_and_column_collisions(
    table, documents, odd_documents, percent, any_size
):
    long_docs = table(
        [(99, generate_text(random.Random(1), 20_000), None, None, None)] * 9,
        DOCUMENT_SCHEMA,
    )
    docs = with_clashing_columns(odd_documents.union(long_docs)).withColumnRenamed(
        "size", "rank"
    )
    result = run_resampling(
        docs, documents(EDGE_CASE_TEXTS), percent=percent, min_words=1
    )
    assert result.columns == [*docs.columns, "n_words", "n_features", "weight"]
    input_rows = docs.select("doc_id", "text").collect()
    assert_same_rows(
        result.select(*COLUMNS),
        reference_resample(input_rows, EDGE_CASE_TEXTS, percent, 1),
    )


def test_handles_empty_input(documents):
    texts = ["some words here", "and more"]
    docs, empty_docs = documents(texts), documents([])
    assert not run_resampling(empty_docs, docs).collect()
    expected = reference_resample(list(enumerate(texts)), [])
    assert_same_rows(run_resampling(docs, empty_docs).select(*COLUMNS), expected)


@pytest.mark.parametrize("rank", [1, 317, 700, 1200])
def test_selection_matches_full_sort_and_prunes_a_quarter_per_pass(
    table, monkeypatch, rank
):
    monkeypatch.setattr("straintrace.llm.selection.KEYS_PER_PARTITION", 100)
    rng = random.Random(rank)
    keys = [
        (rng.randint(-40, 40), rng.choice([None, "é", *"abcdef"])) for _ in range(800)
    ]
    keys += [(3, "b")] * 400
    cutoff = select_key_by_rank(table(keys, "level long, name string"), rank)
    assert cutoff.key == sorted(keys, key=lambda key: (key[0], key[1] or ""))[rank - 1]
    assert all(after <= 0.75 * before for before, after in pairwise(cutoff.remaining))


def test_rejects_out_of_range_rank(table):
    with pytest.raises(InputError, match="no rank 2"):
        select_key_by_rank(table([(1,)], "level long"), 2)
