"""Tests that k-mer selection avoids redundant reads without missing correlated pairs."""

import numpy as np
import pyarrow as pa

from straintrace.operators import correlation, matrix


def test_search_reads_each_chunk_once_and_finds_pairs_despite_rounding(monkeypatch):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 50, (600, 1)) + rng.integers(0, 9, (600, 12))
    counts *= rng.random((600, 1)) < 0.7
    sparse_rows = [
        {"kmer_ids": row.nonzero()[0], "counts": row[row > 0]} for row in counts
    ]
    batch = pa.RecordBatch.from_pylist([row | {"total_n": 100} for row in sparse_rows])
    space = matrix.FeatureSpace(np.arange(12), counts.mean(axis=0), counts.std(axis=0))
    low, high = range(6), range(6, 12)
    tiles = [(low, low), (low, high), (high, high)]
    read_sizes = []
    owner_rows = matrix.owner_rows
    monkeypatch.setattr(
        matrix,
        "owner_rows",
        lambda lists: read_sizes.append(len(lists)) or owner_rows(lists),
    )

    # With two identical chunks, a pair just above the threshold has no rounding margin in either.
    for a, b in zip(*np.triu_indices(12, 1), strict=True):
        read_sizes.clear()
        threshold = np.corrcoef(counts.T)[a, b] - 1e-12
        n_cells = np.count_nonzero(counts)
        candidates = correlation._search_partition(
            space, 1200, threshold, n_cells, tiles, [batch] * 2
        )
        pairs = (
            pa.Table.from_batches(candidates).select(["kmer_a", "kmer_b"]).to_pylist()
        )
        assert {"kmer_a": a, "kmer_b": b} in pairs and sum(read_sizes) == 1200
