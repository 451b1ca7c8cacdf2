"""Approximate correlation search for vocabularies too large for an all-pairs comparison.

Each k-mer's z-scores are compressed into a CountSketch, which approximately preserves cosine
similarity (Charikar et al., 2002). Sketches are bucketed with random-hyperplane locality-sensitive
hashing (LSH; Charikar, 2002) and compared only within a bucket. Candidate pairs are then verified
by computing their exact correlation.
"""

from collections.abc import Iterator
from functools import partial
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, struct

from straintrace.execution import checkpointed
from straintrace.functions.arrays import (
    flatten_lists,
    from_matrix,
    owner_rows,
    to_matrix,
)
from straintrace.functions.numeric import random_bits, random_index
from straintrace.operators.correlation import THRESHOLD, confirm_pairs
from straintrace.operators.counts import explode_profiles
from straintrace.operators.matrix import TrainingMatrix
from straintrace.operators.tiles import compare_in_tiles
from straintrace.rules import SEED

SKETCH_WIDTH = 256
BUCKET_KMERS = 1024


def approx_correlated_pairs(
    matrix: TrainingMatrix,
    threshold: float = THRESHOLD,
    miss_rate: float = 0.005,
    seed: int = SEED,
    kmers: DataFrame | None = None,
) -> DataFrame:
    """Find correlated pairs using LSH, with no false positives.

    `miss_rate` is the false negative rate at `threshold`; it is lower for stronger correlations.
    Pass `kmers` to restrict the search to a subset of the matrix's `varying_kmers`.
    """
    kmers = matrix.varying_kmers() if kmers is None else kmers
    planes_per_band = max(ceil(log2(matrix.n_kmers / BUCKET_KMERS + 1)), 1) + 1
    collision_prob = 1 - acos(threshold) / pi
    n_bands = ceil(log(miss_rate) / log(1 - collision_prob**planes_per_band))
    planes = np.random.default_rng(seed).standard_normal(
        (n_bands, SKETCH_WIDTH, planes_per_band)
    )
    banded = checkpointed(_build_sketches(matrix, kmers, planes, seed)).select(
        "kmer_id", "sketch", posexplode("buckets").alias("band", "bucket")
    )
    standard_error = (1 - threshold**2) / sqrt(SKETCH_WIDTH)
    find_similar = partial(_find_similar_pairs_in_tile, threshold - 6 * standard_error)
    candidates = compare_in_tiles(
        banded,
        banded,
        ["band", "bucket"],
        "kmer_id",
        find_similar,
        "kmer_a bigint, kmer_b bigint",
    )
    return confirm_pairs(matrix, candidates, threshold)


def _build_sketches(
    matrix: TrainingMatrix, kmers: DataFrame, planes: np.ndarray, seed: int
) -> DataFrame:
    """Return `kmer_id, sketch, buckets`: a unit-norm sketch and its LSH bucket in each band."""
    hashed_samples = matrix.samples.withColumns(
        {
            "slot": random_index(random_bits(seed, "slot", "sample_id"), SKETCH_WIDTH),
            "sign": 2 * random_index(random_bits(seed, "sign", "sample_id"), 2) - 1,
        }
    )
    # Sketch the all-ones vector, which is used later to mean-centre the sparse sums.
    ones_sketch = np.zeros(SKETCH_WIDTH)
    for slot, total in hashed_samples.groupBy("slot").sum("sign").take(SKETCH_WIDTH):
        ones_sketch[slot] = total
    return (
        explode_profiles(hashed_samples, "slot", "sign")
        .groupBy("kmer_id", "slot")
        .agg(F.sum(col("sign") * col("abundance")).alias("total"))
        .repartition("kmer_id")
        .groupBy("kmer_id")
        .agg(collect_list(struct("slot", "total")).alias("slots"))
        .join(kmers.hint("shuffle_hash"), "kmer_id")
        .select("kmer_id", "mean", "slots.slot", "slots.total")
        .mapInArrow(
            partial(_centre_and_hash, ones_sketch, planes),
            "kmer_id bigint, sketch array<float>, buckets array<bigint>",
        )
    )


def _centre_and_hash(
    ones: np.ndarray, planes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketch = -np.outer(batch["mean"], ones)
        sketch[
            owner_rows(batch["slot"]), flatten_lists(batch["slot"])
        ] += flatten_lists(batch["total"])
        sketch /= np.linalg.norm(sketch, axis=1, keepdims=True).clip(
            np.finfo(float).tiny
        )
        sign_bits = sketch @ planes > 0
        # XOR with each band's first bit so that negatively correlated k-mers share a bucket.
        buckets = (sign_bits ^ sign_bits[:, :, :1]) @ (1 << np.arange(planes.shape[2]))
        yield pa.record_batch(
            {
                "kmer_id": batch["kmer_id"],
                "sketch": from_matrix(sketch.astype(np.float32)),
                "buckets": from_matrix(buckets.T),
            }
        )


def _find_similar_pairs_in_tile(
    least: float, left: pa.Table, right: pa.Table
) -> pa.Table:
    ids_a = left["kmer_id"].to_numpy()
    ids_b = right["kmer_id"].to_numpy()
    similarity = to_matrix(left["sketch"]) @ to_matrix(right["sketch"]).T
    a, b = np.nonzero((np.abs(similarity) > least) & (ids_a[:, None] < ids_b))
    return pa.table({"kmer_a": ids_a[a], "kmer_b": ids_b[b]})
