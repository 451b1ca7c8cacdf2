"""Executor-side aggregation of k-mer count rows into sparse counts per sample."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from straintrace.functions.arrays import owner_rows

SPARSE_COUNTS_TYPE = "struct<kmer_ids: array<bigint>, counts: array<bigint>>"


def packed(
    max_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `cohort, sample_id, total_n, cells` per sample in chunks of about `max_rows` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= max_rows:
            yield _group_by_sample(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _group_by_sample(pa.Table.from_batches(buffer))


def merged(kmer_ids: pa.Array, counts: pa.Array) -> pa.Array:
    """Return a `SPARSE_COUNTS_TYPE` struct per row, summing the counts of duplicate k-mers."""
    flattened = pc.list_flatten(kmer_ids), np.asarray(pc.list_flatten(counts))
    return _sum_kmer_counts(owner_rows(counts), *flattened, len(counts))


def _group_by_sample(table: pa.Table) -> pa.RecordBatch:
    arrays = {name: table[name].combine_chunks() for name in table.column_names}
    (cohort_idx, cohorts), (sample_idx, sample_ids) = _dictionary_encode(
        arrays["cohort"]
    ), _dictionary_encode(arrays["sample_id"])
    group_idx, keys = _dictionary_encode(
        pa.array(cohort_idx * len(sample_ids) + sample_idx)
    )
    cohort_idx, sample_idx = np.divmod(keys.to_numpy(), len(sample_ids))
    counts = arrays["n"].to_numpy()
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, group_idx, counts)
    # NumPy integers overflow silently. Detect wraparound by comparing with a floating-point sum.
    if (np.bincount(group_idx, counts) - totals > 2.0**63).any():
        raise OverflowError("the counts of a sample add up to more than a bigint holds")
    columns = cohorts.take(cohort_idx), sample_ids.take(sample_idx), totals
    sparse_counts = _sum_kmer_counts(group_idx, arrays["kmer_id"], counts, len(keys))
    return pa.record_batch(
        [*columns, sparse_counts], ["cohort", "sample_id", "total_n", "cells"]
    )


def _sum_kmer_counts(
    group_idx: np.ndarray, kmer_ids: pa.Array, counts: np.ndarray, n_groups: int
) -> pa.StructArray:
    """Sum positive counts by k-mer, returning one `SPARSE_COUNTS_TYPE` struct per group."""
    kmer_idx, kmers = _dictionary_encode(kmer_ids)
    keys = (group_idx * len(kmers) + kmer_idx)[counts > 0]
    counts = counts[counts > 0]
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    group_idx, kmer_idx = np.divmod(keys[order[starts]], max(len(kmers), 1))
    offsets = np.searchsorted(group_idx, np.arange(n_groups + 1))
    flattened = kmers.take(kmer_idx), np.add.reduceat(counts[order], starts)
    lists = [pa.ListArray.from_arrays(offsets, values) for values in flattened]
    return pa.StructArray.from_arrays(lists, ["kmer_ids", "counts"])


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Encode `values` as `(indices, dictionary)`. Null is encoded like any other value."""
    encoded = pc.dictionary_encode(values, null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
