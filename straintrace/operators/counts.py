"""Aggregate count rows (`cohort, sample_id, kmer_id, n`) into cells, profiles and vocabularies.

A sample is keyed by cohort and normalised id, and a cell is the sum of a sample's positive counts
for one k-mer. Rows are always aggregated into cells first to limit skew: a control strain sequenced
in every batch can account for any fraction of the rows, but has at most one cell per k-mer.
"""

from fractions import Fraction
from functools import partial
from math import floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    flatten,
    greatest,
    inline,
    lit,
    size,
    spark_partition_id,
    when,
)

from straintrace.errors import InputError
from straintrace.execution import checkpointed
from straintrace.functions.packing import SPARSE_COUNTS_TYPE, merged, packed
from straintrace.functions.text import sample_key
from straintrace.operators.identity import SAMPLE_KEY
from straintrace.operators.joins import lookup_join
from straintrace.rules import TEST, TRAIN

MIN_KMER_SHARE = 0.05
# Rows per map-side aggregation batch, and tasks whose output is combined in the first merge stage.
ROWS_PER_PACK = 500_000
TASKS_PER_WAVE = 16


def non_negative_count() -> Column:
    """Return `n` with null and negative counts replaced by 0."""
    return greatest("n", lit(0))


def abundance(n: Column, total: Column) -> Column:
    """Return a count as a percentage of its sample's total."""
    return 100.0 * n / total


def filter_cohort(df: DataFrame, cohort: str) -> DataFrame:
    """Return the rows that belong to `cohort`."""
    return df.filter(col("cohort") == cohort)


def sample_keys(counts: DataFrame) -> DataFrame:
    """Return the cohort and normalised sample id of every row."""
    return counts.select("cohort", sample_key("sample_id").alias("sample_id"))


def sum_cells(counts: DataFrame) -> DataFrame:
    """Sum the counts for each sample and k-mer in the input. The resulting `n` may be 0."""
    return counts.groupBy(
        "cohort", sample_key("sample_id").alias("sample_id"), "kmer_id"
    ).agg(F.sum(non_negative_count()).alias("n"))


def relative_abundance(counts: DataFrame) -> DataFrame:
    """Return the positive cells with their `abundance`, which normalises for sequencing depth."""
    total = F.sum("n").over(Window.partitionBy(*SAMPLE_KEY))
    cells = sum_cells(counts.filter(col("n") > 0))
    return cells.withColumn("abundance", abundance(col("n"), total))


def sample_profiles(counts: DataFrame) -> DataFrame:
    """Build one sparse profile row per sample, including samples whose counts are all zero.

    `kmer_ids` and `counts` list the `n_kmers` positive cells in arbitrary order, and `total_n` is
    their sum. In this form, filtering, labelling and vectorising need no further shuffle of cells.

    Cells are pre-aggregated by sample on the map side and shuffled as arrays. The arrays are merged
    in two stages, so a sample present in every partition does not create one oversized group.
    """
    rows = counts.select(
        *SAMPLE_KEY,
        col("kmer_id").cast("long"),
        non_negative_count().cast("long").alias("n"),
    )
    packed_counts = rows.mapInArrow(
        partial(packed, ROWS_PER_PACK),
        f"{counts.select(*SAMPLE_KEY).schema.toDDL()}, total_n bigint, cells {SPARSE_COUNTS_TYPE}",
    ).select(
        "cohort",
        sample_key("sample_id").alias("sample_id"),
        F.floor(spark_partition_id() / TASKS_PER_WAVE).alias("wave"),
        "total_n",
        "cells.*",
    )
    n_kmers = size("counts").cast("long").alias("n_kmers")
    profiles = _merge_packed_counts(_merge_packed_counts(packed_counts, "wave"))
    return profiles.select(*SAMPLE_KEY, n_kmers, "total_n", "kmer_ids", "counts")


def explode_profiles(profiles: DataFrame, *keep: str) -> DataFrame:
    """Explode `profiles` to one row per cell: the `keep` columns, then `kmer_id, n, abundance`."""
    cells = profiles.select(
        *keep, "total_n", inline(arrays_zip("kmer_ids", "counts")).alias("kmer_id", "n")
    )
    return cells.withColumn("abundance", abundance(col("n"), col("total_n"))).drop(
        "total_n"
    )


def vocabulary(counts: DataFrame) -> DataFrame:
    """Return the distinct `kmer_id` values, regardless of their counts."""
    return counts.select("kmer_id").distinct()


def sparsity_cutoff(n_kmers: int, min_share: float = MIN_KMER_SHARE) -> int:
    """Return the number of positive cells that a training sample must exceed."""
    return floor(Fraction(str(min_share)) * n_kmers)


def flag_sparse_samples(
    counts: DataFrame, min_share: float = MIN_KMER_SHARE
) -> DataFrame:
    """Return each sample's positive cell count, total count and `kept` flag.

    Raises `InputError` if no sample exceeds the sparsity cutoff.
    """
    cutoff = sparsity_cutoff(vocabulary(counts).count(), min_share)
    samples = checkpointed(
        sum_cells(counts)
        .groupBy(*SAMPLE_KEY)
        .agg(count_if(col("n") > 0).alias("n_kmers"), F.sum("n").alias("total_n"))
        .withColumns(
            {"cutoff": lit(cutoff).cast("long"), "kept": col("n_kmers") > cutoff}
        )
    )
    if samples.filter("kept").isEmpty():
        raise InputError(f"no sample has more than {cutoff} k-mers")
    return samples


def vocabulary_drift(counts: DataFrame) -> DataFrame:
    """Return the train-only and test-only k-mers with their carrier and total counts."""
    rows = counts.filter(col("cohort").isin(TRAIN, TEST))
    single_cohort_kmers = checkpointed(
        rows.groupBy("kmer_id")
        .agg(
            bool_or(col("cohort") == TRAIN).alias("in_train"),
            bool_or(col("cohort") == TEST).alias("in_test"),
        )
        .filter(col("in_train") != col("in_test"))
        .select("kmer_id")
    )
    return (
        lookup_join(rows, single_cohort_kmers, ["kmer_id"], "left_semi")
        .groupBy("kmer_id", concat("cohort", lit("_only")).alias("status"))
        .agg(
            count_distinct(_carrier_sample_key()).alias("n_samples"),
            F.sum(non_negative_count()).alias("total_n"),
        )
    )


def approx_prevalence(counts: DataFrame, rsd: float = 0.0125) -> DataFrame:
    """Return the exact total count and approximate carrier count per cohort and k-mer.

    `rsd` is the relative standard deviation of the estimate. Each task shuffles one HyperLogLog
    sketch per k-mer, regardless of how many samples it reads.
    """
    return counts.groupBy("cohort", "kmer_id").agg(
        F.sum(non_negative_count()).alias("total_n"),
        approx_count_distinct(_carrier_sample_key(), rsd).alias("approx_samples"),
    )


def _carrier_sample_key() -> Column:
    return when(col("n") > 0, sample_key("sample_id"))


def _merge_packed_counts(packed_counts: DataFrame, *by: str) -> DataFrame:
    """Merge partial counts into one `total_n, kmer_ids, counts` row per sample and `by` group.

    Single-row groups are passed through without sending their arrays to the UDF.
    """
    array_cols = ["kmer_ids", "counts"]
    is_single = col("n_packs") == 1
    grouped = packed_counts.groupBy(*SAMPLE_KEY, *by).agg(
        count("*").alias("n_packs"),
        F.sum("total_n").alias("total_n"),
        *(flatten(collect_list(c)).alias(c) for c in array_cols),
    )
    udf_inputs = (when(is_single, array()).otherwise(col(c)) for c in array_cols)
    return grouped.withColumn(
        "sums", arrow_udf(merged, SPARSE_COUNTS_TYPE)(*udf_inputs)
    ).select(
        *SAMPLE_KEY,
        "total_n",
        *(
            when(is_single, col(c)).otherwise(col("sums")[c]).alias(c)
            for c in array_cols
        ),
    )
