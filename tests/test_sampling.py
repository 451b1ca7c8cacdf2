"""Tests for splits, folds and resampling: exact counts, randomness and partition independence."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from straintrace.errors import InputError, SizeLimitError
from straintrace.operators import sampling
from straintrace.queries import balancing as queries
from straintrace.queries.cleaning_sql import CLEAN_METADATA
from tests.support import rows, run_sql

SIZES = {"": 7, "Zed": 1, "asia": 23, "uk": 120}


@pytest.fixture
def samples(table):
    labelled_rows = [
        (f"{label}{i:03d}", label) for label, size in SIZES.items() for i in range(size)
    ]
    return table(labelled_rows, "id string, label string")


def test_holdout_quotas_use_largest_remainder_and_break_ties_by_label():
    assert sampling.holdout_quotas({"a": 6, "b": 3, "c": 1}, 25) == {
        "a": 2,
        "b": 1,
        "c": 0,
    }
    assert sampling.holdout_quotas({"b": 5, "a": 5, "Z": 5}, 25) == {
        "Z": 2,
        "a": 1,
        "b": 1,
    }


@pytest.mark.usefixtures("any_size")
def test_stratified_split_matches_holdout_quotas(samples):
    splits = sampling.stratified_split(samples, "id", "label").collect()
    for pct in sampling.HOLDOUT_PCTS:
        split_rows = [row for row in splits if row.holdout_pct == pct]
        assert (
            len({row.id for row in split_rows})
            == len(split_rows)
            == sum(SIZES.values())
        )
        holdout_counts = Counter(row.label for row in split_rows if row.held_out)
        assert holdout_counts == Counter(sampling.holdout_quotas(SIZES, pct))
    holdout_indices = [
        int(row.id[2:]) for row in splits if row.held_out and row.label == "uk"
    ]
    assert 40 < sum(holdout_indices) / len(holdout_indices) < 80


@pytest.mark.usefixtures("any_size")
def test_fold_sizes_are_balanced_per_class_and_overall(samples):
    folds = sampling.stratified_folds(samples, "id", "label").collect()
    for labels in [*([label] for label in SIZES), SIZES]:
        sizes = Counter(row.fold_no for row in folds if row.label in labels)
        assert max(sizes.values()) - min(sizes[fold_no] for fold_no in range(5)) <= 1


@pytest.mark.usefixtures("any_size")
def test_oversampling_keeps_original_rows_and_samples_uniformly(samples):
    oversampled = (
        sampling.oversample(samples, "id", "label").orderBy("draw_no").collect()
    )
    for label, size in SIZES.items():
        class_rows = [row for row in oversampled if row.label == label]
        assert [row.draw_no for row in class_rows] == list(range(1, 121))
        assert all(row.is_copy == (row.draw_no > size) for row in class_rows)
        assert [row.id for row in class_rows[:size]] == sorted(
            {row.id for row in class_rows}
        )
    copy_counts = Counter(
        row.id for row in oversampled if row.label == "" and row.is_copy
    )
    assert len(copy_counts) == 7 and max(copy_counts.values()) < 32


@pytest.mark.parametrize(
    "draw",
    [
        sampling.stratified_split,
        sampling.stratified_folds,
        sampling.oversample,
        sampling.undersample,
    ],
)
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    samples, monkeypatch, draw
):
    baseline = rows(draw(samples, "id", "label"))
    assert rows(draw(samples, "id", "label", seed=7)) != baseline
    assert draw(samples.limit(0), "id", "label").isEmpty()
    monkeypatch.setattr("straintrace.operators.ranking.WINDOW_ROWS", 2)
    assert (
        rows(draw(samples.orderBy(desc("id")).repartition(5), "id", "label"))
        == baseline
    )


def test_class_sizes_rejects_null_labels_and_too_many_classes(
    table, samples, monkeypatch
):
    with pytest.raises(InputError, match="1 rows have no label"):
        sampling.class_sizes(table([(None,)], "label string"), "label")
    monkeypatch.setattr(sampling, "MAX_CLASSES", 3)
    with pytest.raises(SizeLimitError):
        sampling.class_sizes(samples, "label")


def test_queries_sample_from_cleaned_training_rows(spark, awkward_dir):
    training_sql = (
        f"SELECT accession, region FROM ({CLEAN_METADATA}) WHERE cohort = 'train'"
    )
    expected = rows(run_sql(training_sql, awkward_dir))
    sizes = Counter(region for _, region in expected)

    def run_query(query):
        return rows(query(spark, awkward_dir).select("accession", "region"))

    assert run_query(queries.stratified_folds) == expected
    assert run_query(queries.stratified_split) == rows(expected * 3)
    oversampled = run_query(queries.oversample)
    undersampled = run_query(queries.undersample)
    assert set(oversampled) == set(expected) >= set(undersampled) and len(
        set(undersampled)
    ) == len(undersampled)
    assert Counter(region for _, region in oversampled) == dict.fromkeys(
        sizes, max(sizes.values())
    )
    assert Counter(region for _, region in undersampled) == dict.fromkeys(
        sizes, min(sizes.values())
    )
