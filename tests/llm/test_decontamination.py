"""Tests for benchmark leak detection, checked against an exact edit-distance reference."""

import random

import numpy as np
import pytest

from straintrace.llm import corpus, decontamination, queries
from straintrace.llm.cgk import FOREIGN, PassageIndex, WalkHasher
from straintrace.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    get_normalized_words,
)
from tests.llm.texts import generate_text, with_clashing_columns

ITEM_SCHEMA = "item_id long, text string"


def substring_edit_distance(item_words, doc_words):
    row = [0] * (len(doc_words) + 1)
    for i, item_word in enumerate(item_words, start=1):
        prev_row, row = row, [i]
        for j, doc_word in enumerate(doc_words):
            row.append(
                min(
                    prev_row[j] + (doc_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [generate_text(rng, 1), words[pos]]]
        )
    return " ".join(words)


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_leaks_are_exact_and_reach_the_target_recall(table, documents, block_bytes):
    rng = random.Random(2)
    items = [generate_text(rng, n_words) for n_words in (6, 15, 17, 30, 33, 50)]
    texts = []
    for _ in range(300):
        item = rng.choice(items)
        variant = apply_random_edits(rng, item, rng.randint(0, len(item.split()) // 3))
        texts.append(
            f"{generate_text(rng, rng.randint(0, 9))} {variant} {generate_text(rng, rng.randint(0, 9))}"
        )
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (edits := substring_edit_distance(item, text.split())) <= len(item) // 5
    }
    rule = LeakRule(block_bytes=block_bytes)
    actual = set()
    for row in find_leaks(
        documents(texts), table(enumerate(items), ITEM_SCHEMA), rule=rule
    ).collect():
        for item_id, start, end, edits in row.leaks:
            assert (
                substring_edit_distance(
                    items[item_id].split(), row.text[start:end].split()
                )
                == edits
            )
            actual.add((row.doc_id, item_id, edits))
    assert len(expected) > 150
    assert {leak for leak in expected if leak[2] == 0} <= actual <= expected
    assert len(actual) >= 0.98 * len(expected)


def test_handles_case_punctuation_unicode_and_long_inputs(table, documents):
    rng = random.Random(3)
    short_item = "Die große Straße führt heute bis zum Fluß"
    long_item = generate_text(rng, 200)
    cjk_item = "東京は日本の首都であり最大の都市です"
    texts = [
        f"😀 {short_item.upper().replace(' ', ',  ')}!",
        f"前{cjk_item.replace('最', '巨')}後",
        " ".join(long_item.split()[30:]),
        f"{generate_text(rng, 150_000)} {short_item} and {short_item}",
        "the end of one text: Die große Straße führt",
        "heute bis zum Fluß starts the next",
        " ".join(long_item.split()[60:140]),
    ]
    benchmark = table(
        [(1, short_item), (1, short_item), (None, cjk_item), (3, long_item), (4, None)],
        ITEM_SCHEMA,
    )
    leaks = [
        row.leaks
        for row in find_leaks(documents(texts), benchmark).drop("text").collect()
    ]
    assert [
        [(leak.item_id, leak.edits) for leak in doc_leaks] for doc_leaks in leaks
    ] == [*([(1, 0)], [(None, 1)], [(3, 30)], [(1, 0)], [], [], [])]
    assert (leaks[0][0].start, leaks[0][0].end) == (2, len(texts[0]) - 1)
    assert leaks[3][0].start == texts[3].index(short_item)


@pytest.mark.parametrize("n_words", [79, 81, 300])
def test_edit_threshold_applies_to_whole_item_at_any_length(table, documents, n_words):
    rng = random.Random(n_words)
    item = generate_text(rng, n_words)
    variants = [
        apply_random_edits(rng, item, rng.randint(0, n_words // 3)) for _ in range(30)
    ]
    variants += [
        " ".join(item.split()[start:]) for start in (n_words // 5, n_words // 5 + 1)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 50))} zz {variant} {generate_text(rng, 9)}"
        for variant in variants
    ]
    distances = [substring_edit_distance(item.split(), text.split()) for text in texts]
    rule = LeakRule(target_recall=1.0)
    result = find_leaks(
        documents(texts), table([(0, item)], ITEM_SCHEMA), rule=rule
    ).collect()
    assert [[leak.edits for leak in row.leaks] for row in result] == [
        [edits] * (edits <= n_words // 5) for edits in distances
    ]


def test_short_items_match_unless_below_min_words(table, documents):
    docs = documents(["well, yes indeed"])
    benchmark = table([(0, "Yes.")], ITEM_SCHEMA)
    assert drop_contaminated(docs, benchmark).isEmpty()
    assert drop_contaminated(docs, benchmark, rule=LeakRule(min_words=2)).count() == 1


def test_additional_blocks_checkpoint_leaks_without_text(table, documents, monkeypatch):
    rng, checkpoints = random.Random(5), []
    items = [generate_text(rng, 20) for _ in range(6)]
    monkeypatch.setattr(
        decontamination, "checkpointed", lambda df: checkpoints.append(df) or df
    )
    docs = documents([*items, *items, "clean", None])
    clean_docs = drop_contaminated(
        docs, table(enumerate(items), ITEM_SCHEMA), rule=LeakRule(block_bytes=300)
    )
    assert [row.text for row in clean_docs.collect()] == ["clean", None]
    assert {tuple(df.columns) for df in checkpoints} == {
        ("digest", "leak"),
        ("digest", "more"),
    }


def test_handles_edge_case_rows_column_collisions_and_empty_input(table, odd_documents):
    docs = with_clashing_columns(odd_documents)
    benchmark = table([(0, "two words")], ITEM_SCHEMA)
    expected = [row for row in docs.collect() if row.text != "Two Words"]
    assert drop_contaminated(docs, benchmark).collect() == expected
    assert drop_contaminated(docs, table([], ITEM_SCHEMA)).collect() == docs.collect()
    assert (
        drop_contaminated(docs, table([(0, "?!")], ITEM_SCHEMA)).collect()
        == docs.collect()
    )
    empty_result = find_leaks(docs.filter("doc_id < 0"), benchmark)
    assert empty_result.columns == docs.columns and not empty_result.collect()


def test_items_with_same_id_span_blocks_and_are_deduplicated(table, documents):
    rng = random.Random(4)
    items = [generate_text(rng, 20) for _ in range(12)]
    benchmark = table([(None, item) for item in items], ITEM_SCHEMA)
    rule = LeakRule(block_bytes=900)
    assert max(
        map(len, decontamination._iter_benchmark_blocks(benchmark, rule.block_bytes))
    ) < len(items)
    text = " ".join([*(item.replace(" ", " zz ", 1) for item in items[:-1]), items[-1]])
    leaks = find_leaks(documents([text]), benchmark, rule=rule).first().leaks
    assert leaks == [(None, text.index(items[-1]), len(text), 0)]


def test_embedding_maps_shift_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    text, other_text = rng.integers(1, 1 << 32, size=(2, 201), dtype=np.uint32)
    windows = np.array([text[:200], np.delete(text, 10), other_text[:200]])
    embeddings = WalkHasher.draw(200, 50, rng).embed(windows)
    shifted_dist, unrelated_dist = (
        (embeddings[..., 0] != embeddings[..., i]).mean(axis=0) for i in (1, 2)
    )
    assert np.median(shifted_dist) < 0.1 < 0.9 < np.median(unrelated_dist)


@pytest.mark.parametrize("length", [5, 15, 30])
def test_target_recall_holds_on_unseen_variants_with_max_edits(length):
    rng = np.random.default_rng(length)
    n_edits = length // 5
    passages = rng.integers(1, 1 << 32, size=(40, length), dtype=np.uint32)
    index = PassageIndex.with_recall(list(passages), np.full(40, n_edits), 0.99, rng)
    stream = np.full((2000, 2 * length), FOREIGN, np.uint32)
    for i, row in enumerate(stream):
        variant = passages[i % 40].tolist()
        for pos in sorted(rng.permutation(length)[:n_edits], reverse=True):
            variant[pos : pos + 1] = ([], [FOREIGN], [FOREIGN, variant[pos]])[
                rng.integers(3)
            ]
        row[: len(variant)] = variant
    _, start, _, _ = index.search(stream.ravel())
    assert len(set(start // (2 * length))) >= 0.99 * len(stream)


def test_query_matches_reference_on_sample_corpus(spark, medium_dir):
    def load_normalized_texts(table_name):
        rows = corpus.read_table(spark, medium_dir, table_name).collect()
        return {row[0]: f" {' '.join(get_normalized_words(row.text))} " for row in rows}

    docs = load_normalized_texts("documents")
    items = load_normalized_texts("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    result = queries.benchmark_leaks(spark, medium_dir).collect()
    assert (
        {(row.doc_id, row.item_id) for row in result if row.edits == 0}
        == expected
        != set()
    )
    for row in result:
        assert (
            substring_edit_distance(
                items[row.item_id].split(), docs[row.doc_id].split()
            )
            == row.edits
        )
