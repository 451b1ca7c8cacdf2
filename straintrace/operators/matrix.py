"""The training matrix and its scaler. The matrix stays sparse until after feature selection."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    count_if,
    lit,
    sqrt,
    var_pop,
    when,
    xxhash64,
    zip_with,
)

from straintrace.errors import InputError, SizeLimitError
from straintrace.execution import checkpointed, map_concurrently
from straintrace.functions.arrays import (
    flatten_lists,
    from_matrix,
    slice_batches,
    owner_rows,
)
from straintrace.functions.numeric import double_array
from straintrace.functions.sparse import SparseRows, map_vectors
from straintrace.operators.counts import (
    MIN_KMER_SHARE,
    filter_cohort,
    explode_profiles,
    sample_profiles,
    sparsity_cutoff,
    vocabulary,
)
from straintrace.operators.identity import SAMPLE_KEY
from straintrace.operators.joins import lookup_join
from straintrace.rules import TRAIN

MAX_VECTOR_WIDTH = 1_000_000
_DENSE_CELLS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class TrainingMatrix:
    """The profiles of the training samples that pass the sparsity rule, and their vocabulary."""

    samples: DataFrame
    vocabulary: DataFrame
    n_samples: int
    n_too_sparse: int
    n_kmers: int
    n_cells: int

    def require_samples(self) -> "TrainingMatrix":
        """Return this matrix, or raise an `InputError` explaining why it has no samples."""
        if self.n_samples:
            return self
        if self.n_too_sparse:
            raise InputError("no training sample passes the sparsity rule")
        raise InputError("the training metadata and counts share no sample")

    @property
    def scaler(self) -> DataFrame:
        """Abundance statistics, including zeros: `kmer_id, n_present, mean, variance, scale`.

        `scale` is the population standard deviation, or 1 for a constant k-mer. The result is
        empty if the matrix has no samples.
        """
        return self.kmer_statistics.drop("digest")

    @cached_property
    def kmer_statistics(self) -> DataFrame:
        """The `scaler` columns plus an order-independent `digest` of each k-mer's cells.

        The moments of the non-zero cells are pooled with those of the implicit zeros, so zeros are
        never materialised. Constant k-mers are detected by comparing values, because a computed
        variance is subject to rounding error.
        """
        nonzero_stats = (
            explode_profiles(
                self.samples.withColumn("sample", xxhash64("sample_id")), "sample"
            )
            .groupBy("kmer_id")
            .agg(
                count("*").alias("n_present"),
                avg("abundance").alias("level"),
                var_pop("abundance").alias("spread"),
                (F.max("abundance") - F.min("abundance")).alias("span"),
                bit_xor(xxhash64("sample", "n")).alias("digest"),
            )
        )
        prevalence = col("n_present") / max(self.n_samples, 1)
        is_constant = (col("span") == 0) & col("n_present").isin(0, self.n_samples)
        variance = prevalence * (
            col("spread") + (1 - prevalence) * col("level") * col("level")
        )
        return checkpointed(
            self.vocabulary.where(lit(self.n_samples > 0))
            .join(nonzero_stats, "kmer_id", "left")
            .fillna(0)
            .select(
                "kmer_id",
                "n_present",
                (prevalence * col("level")).alias("mean"),
                when(is_constant, 0.0).otherwise(variance).alias("variance"),
                when(is_constant, 1.0).otherwise(sqrt(variance)).alias("scale"),
                "digest",
            )
        )

    def varying_kmers(self) -> DataFrame:
        """Return `kmer_id, mean, scale` for the non-constant k-mers."""
        return self.scaler.where(col("variance") > 0).select("kmer_id", "mean", "scale")

    def scaled_cells(self, *keep: str) -> DataFrame:
        """Return the `keep` columns, `kmer_id` and z-score (`scaled`) for each positive cell."""
        scaler = self.scaler.select("kmer_id", "mean", "scale")
        scaled = (col("abundance") - col("mean")) / col("scale")
        return lookup_join(
            explode_profiles(self.samples, *keep), scaler, ["kmer_id"]
        ).select(*keep, "kmer_id", scaled.alias("scaled"))

    def flag_low_variance(self, threshold: float = 0.0001) -> DataFrame:
        """Return `kmer_id, variance, kept`, where `kept` means the variance exceeds `threshold`."""
        above_threshold = col("variance") > threshold
        return self.scaler.select("kmer_id", "variance", above_threshold.alias("kept"))


def cohort_profiles(
    counts: DataFrame, cohort: str, labels: DataFrame | None = None
) -> DataFrame:
    """Return a cohort's sample profiles, inner joined to `labels` if provided."""
    profiles = sample_profiles(filter_cohort(counts, cohort))
    if labels is None:
        return profiles
    # The profiles are already partitioned by sample, and far larger than the planner estimates.
    return profiles.join(filter_cohort(labels, cohort).hint("shuffle_hash"), SAMPLE_KEY)


def build_training_matrix(
    counts: DataFrame,
    labels: DataFrame | None = None,
    kmers: DataFrame | None = None,
    min_share: float = MIN_KMER_SHARE,
) -> TrainingMatrix:
    """Build the matrix from training samples with positive counts for over `min_share` of `kmers`.

    `kmers` defaults to every k-mer with a row in the training cohort.
    """
    if kmers is None:
        kmers = vocabulary(filter_cohort(counts, TRAIN))
    profiles, kmers = map_concurrently(
        counts.sparkSession,
        checkpointed,
        [cohort_profiles(counts, TRAIN, labels), kmers],
    )
    n_kmers = kmers.count()
    is_valid = col("n_kmers") > sparsity_cutoff(n_kmers, min_share)
    n_samples, n_too_sparse, n_cells = profiles.agg(
        count_if(is_valid), count_if(~is_valid), F.sum(when(is_valid, col("n_kmers")))
    ).first()
    return TrainingMatrix(
        profiles.where(is_valid), kmers, n_samples, n_too_sparse, n_kmers, n_cells or 0
    )


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """Feature vector layout: an ordered list of k-mers with their training means and scales.

    Safe to serialise to every task, since its size depends only on the vector width.
    """

    kmer_ids: np.ndarray
    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, scaler: DataFrame, order: str) -> "FeatureSpace":
        """Build a feature space from `scaler`, sorted ascending by the `order` column."""
        features = scaler.select(col(order).alias("place"), "kmer_id", "mean", "scale")
        table = features.limit(MAX_VECTOR_WIDTH + 1).toArrow().sort_by("place")
        if len(table) > MAX_VECTOR_WIDTH:
            raise SizeLimitError(
                f"a dense vector holds at most {MAX_VECTOR_WIDTH:,} k-mers"
            )
        return cls(*(table[name].to_numpy() for name in ("kmer_id", "mean", "scale")))

    def __len__(self) -> int:
        return len(self.kmer_ids)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a `feature_no, kmer_id, mean, scale` DataFrame, with features numbered from 1."""
        columns = {
            "feature_no": np.arange(1, len(self) + 1, dtype=np.int32),
            "kmer_id": self.kmer_ids,
            "mean": self.means,
            "scale": self.scales,
        }
        return spark.createDataFrame(pa.table(columns))

    def vectors(self, profiles: DataFrame) -> DataFrame:
        """Replace each profile's cells with dense, standardised `features`, without a shuffle.

        K-mers outside the feature space still contribute to the sample total, and are counted in
        `n_unknown`.
        """
        passthrough_schema = profiles.drop("kmer_ids", "counts").schema
        passthrough_cols = passthrough_schema.names
        batch_size = max(_DENSE_CELLS_PER_BATCH // max(len(self), 1), 1)

        def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kmer_index = pd.Index(self.kmer_ids)
            for batch in slice_batches(batches, batch_size):
                matrix, n_unknown = z_scores(batch, kmer_index, self.means, self.scales)
                yield (
                    batch.select(passthrough_cols)
                    .append_column("n_unknown", pa.array(n_unknown))
                    .append_column("features", from_matrix(matrix))
                )

        return profiles.mapInArrow(
            densify,
            f"{passthrough_schema.toDDL()}, n_unknown bigint, features array<double>",
        )

    def sparse_vectors(self, profiles: DataFrame) -> DataFrame:
        """Replace each profile's cells with `features` that are scaled but not centred.

        Absent k-mers stay 0, which preserves sparsity. The offset from `vectors` is the same for
        all samples, so it does not affect distances or tree models.
        """
        return map_vectors(profiles, ["kmer_ids", "counts"], self.scaled_rows)

    def scaled_rows(self, profiles: pa.RecordBatch) -> SparseRows:
        """Compute the `sparse_vectors` features for a batch of profiles. Runs on executors."""
        rows, columns, abundances = lookup_vocabulary_cells(
            profiles, pd.Index(self.kmer_ids)
        )
        scaled = abundances / self.scales[columns]
        return SparseRows.of_cells(rows, columns, scaled, (len(profiles), len(self)))

    def centred(self, rows: DataFrame) -> DataFrame:
        """Mean-centre the `features` from `sparse_vectors` to match the output of `vectors`."""
        offsets = double_array((self.means / self.scales).tolist())
        return rows.withColumn(
            "features",
            zip_with(vector_to_array("features"), offsets, lambda x, mean: x - mean),
        )


def z_scores(
    profiles: pa.RecordBatch | pa.Table,
    kmers: pd.Index,
    means: np.ndarray,
    scales: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each profile's z-scores for `kmers` and its unknown k-mer count. Runs on executors."""
    rows, columns, abundances = lookup_vocabulary_cells(profiles, kmers)
    matrix = np.tile((0.0 - means) / scales, (len(profiles), 1))
    matrix[rows, columns] = (abundances - means[columns]) / scales[columns]
    n_cells = np.asarray(pc.list_value_length(profiles["kmer_ids"]))
    return matrix, n_cells - np.bincount(rows, minlength=len(profiles))


def lookup_vocabulary_cells(
    profiles: pa.RecordBatch | pa.Table, kmers: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, `kmers` index and abundance of each cell whose k-mer is in `kmers`."""
    rows = owner_rows(profiles["kmer_ids"])
    columns = kmers.get_indexer(flatten_lists(profiles["kmer_ids"]))
    abundances = (
        100.0
        * flatten_lists(profiles["counts"])
        / np.asarray(profiles["total_n"])[rows]
    )
    in_vocabulary = columns >= 0
    return rows[in_vocabulary], columns[in_vocabulary], abundances[in_vocabulary]
