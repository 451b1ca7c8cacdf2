"""Tests that counts are shuffled as per-sample arrays and sum to the row-by-row totals."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from straintrace.functions.packing import packed
from straintrace.operators import counts
from tests.test_physical_plans import get_shuffled_columns

COUNT_SCHEMA = "cohort string, sample_id string, kmer_id bigint, n bigint"


def test_profiles_match_reference_sums_without_shuffling_unpacked_rows(
    table, capsys, monkeypatch
):
    monkeypatch.setattr(counts, "ROWS_PER_PACK", 1)
    monkeypatch.setattr(counts, "TASKS_PER_WAVE", 3)
    choices = (
        ["train", None],
        ["S1", " s1", "S2", None],
        [1, -(2**63), None],
        [3, 0, -1, None],
    )
    rng = random.Random(0)
    expected = defaultdict(Counter)
    records = [tuple(map(rng.choice, choices)) for _ in range(400)]
    records += [
        ("train", "zeros", 1, 0),
        ("train", "alone", 1, 2**60 + 1),
        ("train", "alone", 1, 2),
    ]
    for cohort, sample_id, kmer_id, n in records:
        expected[cohort, sample_id and sample_id.strip().lower()][kmer_id] += max(
            n or 0, 0
        )

    profiles_df = counts.sample_profiles(table(records, COUNT_SCHEMA))
    assert "kmer_id" not in get_shuffled_columns(profiles_df, capsys)
    for row in profiles_df.collect():
        positive_counts = +expected.pop((row.cohort, row.sample_id))
        assert dict(zip(row.kmer_ids, row.counts, strict=True)) == positive_counts
        assert (row.n_kmers, row.total_n) == (
            len(positive_counts),
            positive_counts.total(),
        )
    assert not expected and counts.sample_profiles(table([], COUNT_SCHEMA)).isEmpty()


def test_packing_raises_on_sum_overflow():
    record = {"cohort": "train", "sample_id": "s", "kmer_id": 1, "n": 2**62}
    with pytest.raises(OverflowError):
        list(packed(10, [pa.RecordBatch.from_pylist([record] * 2)]))
