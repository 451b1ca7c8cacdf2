"""Test the subword classifier's held-out accuracy and numerics. The insults are synthetic."""

import random
import zlib
from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pytest

from straintrace.llm import corpus, queries, toxicity
from straintrace.llm.subwords import SubwordBags
from tests.llm.texts import (
    generate_text,
    with_clashing_columns,
    copy_with_flipped_labels,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ("blorgwhip", "zugfazzle", "quibjuggx")


def make_toxic_text(rng, n_words, insults):
    """Generate text in which every twentieth word is sampled from `insults`."""
    words = generate_text(rng, n_words).split()
    return " ".join(
        word if i % 20 else rng.choice(insults) for i, word in enumerate(words)
    )


def models_equal(first, second):
    return all(map(np.array_equal, astuple(first), astuple(second)))


@pytest.fixture(scope="module")
def labelled(table, documents):
    rng = random.Random(12)
    texts = [
        generate_text(rng, 100) if i % 4 else make_toxic_text(rng, 100, INSULTS)
        for i in range(200)
    ]
    return documents(texts), table(
        [(i, int(i % 4 == 0)) for i in range(200)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train_classifier(*labelled)


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir)
    rows = scores.join(
        corpus.read_table(spark, large_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == corpus.read_table(spark, large_dir, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    clean_preds, toxic_preds = (
        [r.predicted for r in rows if r.held_out and r.toxic == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.93 and np.mean(clean_preds) <= 0.01


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    is_held_out = corpus.is_held_out_for_toxicity
    flipped_dir = copy_with_flipped_labels(
        spark, small_dir, tmp_path, "toxic", is_held_out
    )
    before, after = (
        queries.toxicity_scores(spark, data_dir).collect()
        for data_dir in (small_dir, flipped_dir)
    )
    assert sorted(before) == sorted(after)


def test_detects_unseen_misspellings(documents, model):
    rng = random.Random(13)
    misspelled = ("BLORGWHIPP", "blorgwhyp", "zzugfazzle", "quibjuggz")
    harmless = ("wavecrisp", "jabberwock")
    texts = [
        make_toxic_text(rng, 100, misspelled if i < 20 else harmless) for i in range(40)
    ]
    clean_rows = toxicity.drop_toxic(documents(texts), model).collect()
    assert [row.doc_id for row in clean_rows] == list(range(20, 40))


def test_assigns_one_bucket_per_word_and_per_ngram():
    def char_ngrams(word):
        padded = f"<{word}>"
        return {
            padded[i : i + n] for n in range(3, 7) for i in range(len(padded) - n + 1)
        }

    words = ["größer", "größte", "a", "東京タワー"]
    bags = SubwordBags.of(pa.array([" ".join(words)]), 1 << 30)
    buckets = list(map(set, np.split(bags.bucket, np.cumsum(bags.n_subwords))))
    assert [len(word_buckets) for word_buckets in buckets[:-1]] == [
        len(char_ngrams(word)) + 1 for word in words
    ]
    assert len(buckets[0] & buckets[1]) == len(
        char_ngrams(words[0]) & char_ngrams(words[1])
    )


def test_score_is_softmax_of_projected_mean_subword_embedding(model):
    words = ["zugfazzle", "on", "on", *generate_text(random.Random(1), 60).split()]
    n_buckets = 1 << 18
    buckets = np.concatenate(
        [SubwordBags.of(pa.array([word]), n_buckets).bucket for word in words]
    )
    exp_logits = np.exp(
        model.embeddings[:, buckets].mean(axis=1) @ model.weights + model.biases
    )
    [_, score] = model.chances(
        pa.array(["other", ", ".join(words).upper()])
    ).to_pylist()
    assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-4)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array(["ab cd ab", "", "xyz"])
    labels = [1, 0, 0]
    parameters = [rng.normal(size=shape) for shape in ((3, 5), (3, 2), 2)]
    model = toxicity.SubwordClassifier(*parameters)

    def compute_loss():
        return -np.log(
            abs(1 - np.array(labels) - model.chances(texts).to_numpy())
        ).sum()

    gradients = model.gradients([(SubwordBags.of(texts, 5), np.array(labels))])
    for parameter, gradient in zip(parameters, gradients, strict=True):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_scores_long_texts_without_truncation(documents, model):
    rng = random.Random(14)
    clean = generate_text(rng, 500_000)
    toxic = make_toxic_text(rng, 500_000, INSULTS)
    texts = [f"{clean[:9000]} {toxic}", f"{toxic[:9000]} {clean}"]
    assert toxicity.drop_toxic(documents(texts), model).select("doc_id").collect() == [
        (1,)
    ]


def test_finds_short_toxic_passage_in_long_text_classified_as_clean(documents, model):
    rng = random.Random(15)
    prefix = f"😀 {generate_text(rng, 5020)} "
    toxic_passage = make_toxic_text(rng, 120, INSULTS)
    suffix = generate_text(rng, 5000)
    docs = documents([f"{prefix}{toxic_passage} {suffix}", prefix + suffix, INSULTS[0]])
    assert [row.doc_id for row in toxicity.drop_toxic(docs, model).collect()] == [0, 1]
    mixed_doc, clean_doc, short_doc = toxicity.find_toxic_passages(
        docs, model
    ).collect()
    [(start, end, score)] = mixed_doc.passages
    assert start <= len(prefix) < end and len(mixed_doc.text[start:end].split()) <= 300
    words = mixed_doc.text.split()
    windows = [" ".join(words[i : i + 100]) for i in range(0, len(words), 50)]
    assert score == pytest.approx(max(model.chances(pa.array(windows)).to_pylist()))
    assert not clean_doc.passages and [
        passage[:2] for passage in short_doc.passages
    ] == [(0, len(short_doc.text))]


def test_passage_search_handles_edge_cases_column_conflicts_and_empty_tables(
    odd_documents, model
):
    docs = with_clashing_columns(odd_documents).withColumnRenamed("size", "passages")
    for input_df in (docs, docs.filter("text is null"), docs.filter("doc_id < 0")):
        rows = toxicity.find_toxic_passages(input_df, model, threshold=0).collect()
        assert len(rows) == input_df.count()
        for row in rows:
            stripped = (row.text or "").strip()
            assert [row.text[start:end] for start, end, _ in row.passages] == [
                stripped
            ] * bool(stripped)


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    table, labelled, model
):
    docs, labels = labelled
    invalid_labels = table(
        [(None, 1), (1, None), (2, 7), (999, 0), (0, 0)], LABEL_SCHEMA
    )
    noisy_inputs = docs.union(docs).repartition(5), labels.union(labels).union(
        invalid_labels
    )
    assert models_equal(
        toxicity.train_classifier(*map(with_clashing_columns, noisy_inputs)), model
    )
    for overrides in ({"max_examples": 30}, {"max_bytes": 9000}):
        config = replace(toxicity.ToxicityTrainingConfig(), **overrides)
        assert not models_equal(
            toxicity.train_classifier(docs, labels, training=config), model
        )


def test_scores_are_defined_for_empty_or_single_class_labels(labelled):
    docs, labels = labelled

    def train_and_score(condition):
        model = toxicity.train_classifier(docs, labels.filter(condition))
        return {row.score for row in toxicity.score_toxicity(docs, model).collect()}

    assert train_and_score("false") == {0.5}
    assert (
        max(train_and_score("toxic = 0"))
        < toxicity.THRESHOLD
        < 0.5
        < min(train_and_score("toxic = 1"))
    )


def test_scoring_handles_edge_cases_column_conflicts_and_empty_tables(
    odd_documents, model
):
    docs = with_clashing_columns(odd_documents)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()
    assert toxicity.drop_toxic(docs.filter("text is null"), model).count() == 2
    assert not toxicity.score_toxicity(docs.filter("doc_id < 0"), model).collect()
