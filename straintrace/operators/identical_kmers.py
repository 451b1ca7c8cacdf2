"""Detect k-mers with identical counts in every sample, as is common within one DNA region."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from straintrace.errors import SizeLimitError
from straintrace.execution import checkpointed, local_table
from straintrace.functions.arrays import flatten_lists, slice_batches, owner_rows
from straintrace.operators.matrix import MAX_VECTOR_WIDTH, TrainingMatrix

_DUPLICATES_SCHEMA = "kmer_id bigint, same_as bigint"


def find_identical(matrix: TrainingMatrix) -> DataFrame:
    """Map each non-constant duplicate `kmer_id` to `same_as`, the lowest id with identical counts.

    Candidates are found by matching digests, then verified cell by cell in one pass over the
    samples. The candidate list is sent to every task, so it is capped at `MAX_VECTOR_WIDTH`.
    """
    digest_window = Window.partitionBy("digest", "n_present")
    candidates = (
        matrix.kmer_statistics.where(col("variance") > 0)
        .select(
            "kmer_id",
            F.min("kmer_id").over(digest_window).alias("same_as"),
            "n_present",
        )
        .where(col("same_as") < col("kmer_id"))
        .limit(MAX_VECTOR_WIDTH + 1)
        .toArrow()
    )
    spark = matrix.samples.sparkSession
    if len(candidates) > MAX_VECTOR_WIDTH:
        raise SizeLimitError(f"found more than {MAX_VECTOR_WIDTH:,} identical k-mers")
    if not len(candidates):
        return local_table(spark, [], _DUPLICATES_SCHEMA)
    count_matches = partial(
        _count_equal_cells, *(candidates[c].to_numpy() for c in ("kmer_id", "same_as"))
    )
    match_counts = (
        matrix.samples.select("kmer_ids", "counts")
        .mapInArrow(count_matches, "kmer_id bigint, n bigint")
        .groupBy("kmer_id")
        .agg(F.sum("n").alias("n_present"))
    )
    confirmed = spark.createDataFrame(candidates).join(
        match_counts, ["kmer_id", "n_present"]
    )
    return checkpointed(confirmed.drop("n_present"))


def _count_equal_cells(
    copies: np.ndarray, originals: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the samples where each k-mer in `copies` matches its original's positive count."""
    original_codes, original_ids = pd.factorize(originals)
    copy_lookup = pd.Index(copies)
    original_lookup = pd.Index(original_ids)
    n_matches = np.zeros(len(copies), np.int64)
    for batch in slice_batches(batches):
        kmers = flatten_lists(batch["kmer_ids"])
        counts = flatten_lists(batch["counts"])
        row_offsets = owner_rows(batch["kmer_ids"]) * len(original_ids)
        copy_idx = copy_lookup.get_indexer(kmers)
        original_idx = original_lookup.get_indexer(kmers)
        is_copy = copy_idx >= 0
        is_original = original_idx >= 0
        original_counts = pd.Series(
            counts[is_original], (row_offsets + original_idx)[is_original]
        )
        expected = original_counts.reindex(
            row_offsets[is_copy] + original_codes[copy_idx[is_copy]], fill_value=0
        )
        matched_idx = copy_idx[is_copy][counts[is_copy] == expected.to_numpy()]
        n_matches += np.bincount(matched_idx, minlength=len(copies))
    nonzero_idx = np.flatnonzero(n_matches)
    yield pa.record_batch({"kmer_id": copies[nonzero_idx], "n": n_matches[nonzero_idx]})
