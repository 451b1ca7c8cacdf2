"""Find highly correlated k-mer pairs without materialising the full correlation matrix.

The first pass generates candidate pairs without a shuffle and has no false negatives. The second
pass computes each candidate's exact correlation over all samples, shuffling only the cells of
k-mers that appear in a candidate pair. Task memory is bounded by one chunk of samples and one
block of pairs, and pairs are never collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, combinations_with_replacement
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from straintrace.execution import checkpointed, map_concurrently, get_task_count
from straintrace.functions.arrays import slice_batches
from straintrace.functions.sparse import SparseRows
from straintrace.operators.identical_kmers import find_identical
from straintrace.operators.matrix import (
    FeatureSpace,
    TrainingMatrix,
    lookup_vocabulary_cells,
)
from straintrace.operators.tiles import explode_range, hash_bucket

THRESHOLD = 0.95
BLOCK_KMERS = 1024
CELLS_PER_TASK = 4_000_000
PAIRS_PER_TASK = 1_000_000

_DENSE_CELLS = 4_000_000
_SCORED_ROWS, _SUMMED_ROWS = 512, 2048
_MAX_READERS = 64
_PAIR = ["kmer_a", "kmer_b"]
_PAIRS = "kmer_a bigint, kmer_b bigint, correlation double"

Tile = tuple[range, range]


def correlated_pairs(
    matrix: TrainingMatrix, threshold: float = THRESHOLD, kmers: DataFrame | None = None
) -> DataFrame:
    """Return all pairs `kmer_a < kmer_b` whose absolute Pearson `correlation` exceeds `threshold`.

    Each task multiplies k-mer blocks one sample chunk at a time and emits the pairs that exceed a
    per-chunk threshold. A pair's per-chunk thresholds sum to `threshold` under any partitioning,
    so a correlated pair must exceed at least one of them. If there are too few chunks to saturate
    the cluster, several tasks read each chunk and split its tiles (block pairs) between them.

    Pass `kmers` to restrict the search to a subset of the matrix's `varying_kmers`.
    """
    space = FeatureSpace.of(
        matrix.varying_kmers() if kmers is None else kmers, "kmer_id"
    )
    blocks = [
        range(len(space))[i : i + BLOCK_KMERS]
        for i in range(0, len(space), BLOCK_KMERS)
    ]
    tiles = list(combinations_with_replacement(blocks, 2))
    n_chunks = _get_chunk_count(matrix)
    spark = matrix.samples.sparkSession
    n_readers = max(min(get_task_count(spark) // n_chunks, len(tiles), _MAX_READERS), 1)
    # Coalesce small partitions, since small chunks produce many false positives.
    samples = matrix.samples.select("total_n", "kmer_ids", "counts").coalesce(n_chunks)
    search = partial(
        _search_partition, space, matrix.n_samples, threshold, CELLS_PER_TASK
    )
    readers = (partial(search, tiles[i::n_readers]) for i in range(n_readers))
    pair_dfs = [samples.mapInArrow(reader, _PAIRS) for reader in readers]
    if n_chunks > 1:
        return confirm_pairs(matrix, reduce(DataFrame.union, pair_dfs), threshold)
    # Spark would run a union of single partitions as one task, so each reader gets its own job.
    return reduce(
        DataFrame.union, map_concurrently(spark, checkpointed, pair_dfs, n_readers)
    )


def confirm_pairs(
    matrix: TrainingMatrix, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the `candidates` whose absolute correlation over all samples exceeds `threshold`.

    Each block of about `PAIRS_PER_TASK` pairs is cogrouped with every sample chunk, and the
    partial correlations are summed per pair.
    """
    pairs = checkpointed(candidates.select(*_PAIR).distinct())
    candidate_ids = pairs.select(explode(array(*_PAIR)).alias("kmer_id")).distinct()
    kmer_stats = checkpointed(matrix.scaler.join(candidate_ids, "kmer_id"))
    space = FeatureSpace.of(kmer_stats, "kmer_id")
    n_cells = matrix.n_samples + (kmer_stats.agg(F.sum("n_present")).first()[0] or 0)
    n_chunks = max(ceil(n_cells / CELLS_PER_TASK), 1)
    n_blocks = max(ceil(pairs.count() / PAIRS_PER_TASK), 1)
    pair_blocks = pairs.select(
        *_PAIR,
        hash_bucket(struct(*_PAIR), n_blocks).alias("block"),
        explode_range(n_chunks).alias("chunk"),
    )
    sample_chunks = space.sparse_vectors(matrix.samples).select(
        "features",
        explode_range(n_blocks).alias("block"),
        hash_bucket("sample_id", n_chunks).alias("chunk"),
    )
    scaled_means = space.means / space.scales
    n_samples = matrix.n_samples
    corr = F.sum("correlation")

    def compute_partial_correlations(block: pa.Table, chunk: pa.Table) -> pa.Table:
        indices = np.searchsorted(
            space.kmer_ids, [block[name].to_numpy() for name in _PAIR]
        )
        partials = _centred_products(chunk["features"], scaled_means, indices) / max(
            n_samples, 1
        )
        return block.select(_PAIR).append_column("correlation", pa.array(partials))

    return (
        pair_blocks.groupBy("block", "chunk")
        .cogroup(sample_chunks.groupBy("block", "chunk"))
        .applyInArrow(compute_partial_correlations, _PAIRS)
        .groupBy(*_PAIR)
        .agg(least(greatest(corr, lit(-1.0)), lit(1.0)).alias("correlation"))
        .where(F.abs("correlation") > threshold)
    )


def find_redundant_pairs(
    matrix: TrainingMatrix, find_pairs: Callable[..., DataFrame] = correlated_pairs
) -> DataFrame:
    """Return a subset of correlated pairs `kmer_a < kmer_b` that preserves pruning and grouping.

    Overlapping k-mers often have identical counts in every sample, and n duplicates produce about
    n^2 / 2 pairs. Only the lowest id in each duplicate group is searched, as its representative.
    Every other member is paired only with its lowest correlated id, which is either the
    representative or the lowest id correlated with the representative.
    """
    duplicates = find_identical(matrix)
    if duplicates.isEmpty():
        return find_pairs(matrix).select(*_PAIR)
    distinct_kmers = matrix.varying_kmers().join(duplicates, "kmer_id", "left_anti")
    pairs = checkpointed(find_pairs(matrix, kmers=distinct_kmers).select(*_PAIR))
    min_correlated = _min_correlated_ids(pairs).withColumnRenamed("kmer_id", "same_as")
    duplicate_links = duplicates.join(min_correlated, "same_as", "left")
    return pairs.union(
        duplicate_links.select(coalesce("correlated_with", "same_as"), "kmer_id")
    )


def prune_correlated(matrix: TrainingMatrix, pairs: DataFrame) -> DataFrame:
    """Assign each k-mer a `status`: constant, correlated (with any lower id, even a pruned one)
    or kept.
    """
    status = (
        when(col("scale").isNull(), "constant")
        .when(col("correlated_with").isNotNull(), "correlated")
        .otherwise("kept")
    )
    return (
        matrix.vocabulary.join(matrix.varying_kmers(), "kmer_id", "left")
        .join(_min_correlated_ids(pairs), "kmer_id", "left")
        .select("kmer_id", status.alias("status"), "correlated_with")
    )


def iter_sample_chunks(
    batches: Iterator[pa.RecordBatch], max_cells: int
) -> Iterator[pa.Table]:
    """Yield a partition's samples in chunks of at most `max_cells` cells.

    A sample that exceeds the limit is yielded as its own chunk.
    """
    buffer, capacity = [], max_cells
    for batch in batches:
        while len(batch):
            cum_cells = np.cumsum(pc.list_value_length(batch["kmer_ids"]))
            n_rows = max(
                int(np.searchsorted(cum_cells, capacity, "right")), 0 if buffer else 1
            )
            buffer.append(batch.slice(0, n_rows))
            capacity = capacity - cum_cells[-1]
            batch = batch.slice(n_rows)
            if len(batch):
                yield pa.Table.from_batches(buffer)
                buffer, capacity = [], max_cells
    if buffer:
        yield pa.Table.from_batches(buffer)


def _get_chunk_count(matrix: TrainingMatrix) -> int:
    return max(ceil(matrix.n_cells / CELLS_PER_TASK), 1)


def _min_correlated_ids(pairs: DataFrame) -> DataFrame:
    min_id = F.min("kmer_a").alias("correlated_with")
    return pairs.groupBy(col("kmer_b").alias("kmer_id")).agg(min_id)


def _search_partition(
    space: FeatureSpace,
    n_samples: int,
    threshold: float,
    max_cells: int,
    tiles: Sequence[Tile],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_sample_chunks(batches, max_cells):
        # A subset of the samples only generates candidates, which are later verified in float64.
        dtype = np.float32 if len(chunk) < n_samples else np.float64
        blocks = _standardize_blocks(space, {*chain(*tiles)}, chunk, dtype)
        for left, right in tiles:
            yield _search_tile(
                n_samples, threshold, blocks[left], blocks[right], len(chunk)
            )


@dataclass(frozen=True, eq=False)
class _ZScoreBlock:
    """Z-scores for one sample chunk and k-mer block, in COO format sorted by row.

    `absent` holds each k-mer's fill value: the z-score of a zero count.
    """

    kmer_ids: np.ndarray
    absent: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    def dense(self, start: int, stop: int) -> np.ndarray:
        """Return a dense z-score matrix for the samples in `[start, stop)`."""
        cells = slice(*self.rows.searchsorted(np.int32([start, stop])))
        matrix = np.tile(self.absent, (stop - start, 1))
        matrix[self.rows[cells] - start, self.columns[cells]] = self.scores[cells]
        return matrix


def _standardize_blocks(
    space: FeatureSpace, blocks: set[range], samples: pa.Table, dtype: type
) -> dict[range, _ZScoreBlock]:
    """Compute each block's z-scores once, so they can be reused across tiles."""
    kmer_index = pd.Index(space.kmer_ids)
    block_parts = {block: [] for block in blocks}
    for i, batch in enumerate(slice_batches([samples], _SCORED_ROWS)):
        rows, columns, abundances = lookup_vocabulary_cells(batch, kmer_index)
        scores = ((abundances - space.means[columns]) / space.scales[columns]).astype(
            dtype
        )
        rows = (rows + i * _SCORED_ROWS).astype(np.int32)
        columns = columns.astype(np.int32)
        for block, parts in block_parts.items():
            cells = np.flatnonzero((columns >= block.start) & (columns < block.stop))
            parts.append((rows[cells], columns[cells] - block.start, scores[cells]))
    absent = ((0.0 - space.means) / space.scales).astype(dtype)
    return {
        block: _ZScoreBlock(
            space.kmer_ids[block], absent[block], *map(np.concatenate, zip(*parts))
        )
        for block, parts in block_parts.items()
    }


def _search_tile(
    n_samples: int,
    threshold: float,
    left: _ZScoreBlock,
    right: _ZScoreBlock,
    n_rows: int,
) -> pa.RecordBatch:
    """Return the pairs whose partial correlation in this chunk exceeds the per-chunk threshold.

    The threshold is weighted equally by the chunk's fraction of the samples and its fraction of
    the two k-mers' variance. The first term filters out pairs absent from the chunk, and the
    second filters out rare k-mers that co-occur in it by chance. The threshold is lowered by an
    upper bound on the rounding error to avoid false negatives.
    """
    widths = len(left.kmer_ids), len(right.kmer_ids)
    batch_size = min(ceil(_DENSE_CELLS / sum(widths)), _SUMMED_ROWS)
    products, left_sum_sq, right_sum_sq = np.zeros(widths), *map(np.zeros, widths)
    for start in range(0, n_rows, batch_size):
        left_z = left.dense(start, min(start + batch_size, n_rows))
        right_z = left_z if left is right else right.dense(start, start + len(left_z))
        products += left_z.T @ right_z
        left_sum_sq += np.einsum("ij,ij->j", left_z, left_z)
        right_sum_sq += np.einsum("ij,ij->j", right_z, right_z)
    sum_sq = left_sum_sq[:, None] + right_sum_sq
    chunk_threshold = threshold * (n_rows / 2 + sum_sq / 4)
    if n_rows < n_samples:
        chunk_threshold -= (batch_size + 4) * float(np.finfo(np.float32).eps) * sum_sq
    is_candidate = np.abs(products) > chunk_threshold
    a, b = np.nonzero(np.triu(is_candidate, 1) if left is right else is_candidate)
    return pa.record_batch(
        {
            "kmer_a": left.kmer_ids[a],
            "kmer_b": right.kmer_ids[b],
            "correlation": np.clip(products[a, b] / n_samples, -1.0, 1.0),
        }
    )


def _centred_products(
    vectors: pa.ChunkedArray, means: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return the mean-centred dot product over `vectors` of each feature pair (`pairs` column)."""
    columns, (a, b) = np.unique(pairs, return_inverse=True)
    products = np.zeros(len(a))
    batch_size = ceil(_DENSE_CELLS / max(pairs.size, 1))
    for start in range(0, len(vectors), batch_size):
        batch = SparseRows.of_vectors(vectors.slice(start, batch_size))
        scores = batch.dense(columns) - means[columns]
        products += np.einsum(
            "ij,ij->j", scores.take(a, axis=1), scores.take(b, axis=1)
        )
    return products
