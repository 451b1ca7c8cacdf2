"""Tests for the compression-based quality classifier, including held-out accuracy."""

import math
import random
import zlib

import pytest
import zstandard

from straintrace.llm import corpus, quality, queries
from tests.llm.texts import (
    generate_text,
    with_clashing_columns,
    copy_with_flipped_labels,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(text):
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def labelled(table, documents):
    rng = random.Random(6)
    texts = [
        (
            generate_text(rng, 150)
            if i % 3
            else make_low_quality_text(generate_text(rng, 150))
        )
        for i in range(150)
    ]
    return documents(texts), table(
        [(i, min(i % 3, 1)) for i in range(150)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return quality.train_classifier(*labelled)


def test_held_out_scores_are_accurate_and_calibrated(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    rows = scores.join(
        corpus.read_table(spark, medium_dir, "labels"), "doc_id", "left"
    ).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [row for row in rows if row.held_out and row.quality is not None]
    assert sum(row.predicted == row.quality for row in held_out) >= 0.95 * len(held_out)
    assert sum((row.score - row.quality) ** 2 for row in held_out) <= 0.04 * len(
        held_out
    )


def test_long_text_is_scored_beyond_its_prefix(documents, model):
    rng = random.Random(7)
    prefix = generate_text(rng, 2000)
    body = generate_text(rng, 100_000)
    texts = [
        f"{prefix} {make_low_quality_text(body)}",
        f"{make_low_quality_text(prefix)} {body}",
    ]
    assert [
        row.doc_id for row in quality.keep_good(documents(texts), model).collect()
    ] == [1]


def test_score_is_calibrated_difference_of_compressed_sizes(documents, model):
    text = generate_text(random.Random(8), 400)[:1536]
    bad_size, good_size = (
        sum(
            len(compressor.compress(text[offset : offset + 512].encode()))
            for offset in (0, 512, 1024)
        )
        for dictionary in model.dictionaries
        for compressor in [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(dictionary),
                write_content_size=False,
                write_dict_id=False,
            )
        ]
    )
    slope, shift, bias = model.weights
    logit = (
        1536
        / (1536 + 128)
        * (slope * 100 * (bad_size - good_size) / (bad_size + good_size) + shift)
        + bias
    )
    score = quality.score_quality(documents([text]), model).first().score
    assert score == pytest.approx(1 / (1 + math.exp(-logit)))


@pytest.mark.parametrize(("max_bytes", "most_texts"), [(1 << 30, 12), (250_000, 4)])
def test_dictionaries_are_built_from_whole_texts(
    table, documents, monkeypatch, max_bytes, most_texts
):
    texts = [generate_text(random.Random(i), 12_000)[:60_000] for i in range(12)]
    captured_blocks = []
    monkeypatch.setattr(
        quality, "_dictionary", lambda blocks, _: captured_blocks.extend(blocks) or b""
    )
    labels = table([(i, i % 2) for i in range(12)], LABEL_SCHEMA)
    quality.train_classifier(documents(texts), labels, max_bytes=max_bytes)
    captured_text = b"".join(captured_blocks).decode()
    used_texts = {
        captured_text[offset : offset + 60_000]
        for offset in range(0, len(captured_text), 60_000)
    }
    assert used_texts <= set(texts) and most_texts // 4 <= len(used_texts) <= most_texts


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flipped_dir = copy_with_flipped_labels(
        spark, small_dir, tmp_path, "quality", corpus.is_held_out
    )
    before, after = (
        queries.quality_scores(spark, data_dir).collect()
        for data_dir in (small_dir, flipped_dir)
    )
    assert sorted(before) == sorted(after)


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    table, labelled, model
):
    docs, labels = labelled
    invalid_labels = table([(None, 1), (1, None), (2, 7), (999, 0)], LABEL_SCHEMA)
    noisy_inputs = docs.union(docs).repartition(5), labels.union(labels).union(
        invalid_labels
    )
    assert quality.train_classifier(*noisy_inputs) == model
    assert quality.train_classifier(docs, labels, max_examples=30) != model


def test_scores_are_defined_for_empty_or_single_class_labels(labelled):
    docs, labels = labelled

    def train_and_score(condition):
        model = quality.train_classifier(docs, labels.filter(condition))
        return {row.score for row in quality.score_quality(docs, model).collect()}

    assert train_and_score("false") == {0.5}
    assert (
        max(train_and_score("quality = 0")) < 0.5 < min(train_and_score("quality = 1"))
    )


def test_handles_edge_case_rows_column_collisions_and_empty_input(odd_documents, model):
    docs = with_clashing_columns(odd_documents)
    scored = quality.score_quality(docs, model).collect()
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and scored[0].score == scored[1].score
    )
    expected = [
        row
        for row, scored_row in zip(docs.collect(), scored, strict=True)
        if scored_row.score >= 0.5
    ]
    assert quality.keep_good(docs, model).collect() == expected
    assert not quality.score_quality(docs.filter("doc_id < 0"), model).collect()
