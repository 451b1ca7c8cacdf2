"""Build model features from clean metadata and k-mer counts, and select the k-mers to use."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from straintrace.errors import InputError
from straintrace.execution import checkpointed
from straintrace.models.bundle import ModelBundle
from straintrace.models.fitting import TrainingSet, fit_forest
from straintrace.models.forest import ForestSettings
from straintrace.models.ledger import FitLedger
from straintrace.operators.correlation import (
    correlated_pairs,
    prune_correlated,
    find_redundant_pairs,
)
from straintrace.operators.correlation_sketch import approx_correlated_pairs
from straintrace.operators.counts import filter_cohort
from straintrace.operators.identity import sample_labels
from straintrace.operators.importance import attach_sequences, rank_importances
from straintrace.operators.joins import lookup_join
from straintrace.operators.matrix import (
    FeatureSpace,
    TrainingMatrix,
    cohort_profiles,
    build_training_matrix,
)
from straintrace.operators.profiling import value_counts
from straintrace.operators.sampling import class_sizes
from straintrace.rules import TARGETS, TEST, TRAIN

RANKING_FOREST = ForestSettings(n_estimators=500, max_depth=20)


@dataclass(frozen=True)
class Cohorts:
    """Clean `metadata` matched to `counts`, with intermediate results cached across targets.

    The training `vocabulary` defaults to every k-mer with a training row in `counts`. If a
    `catalogue` is given, reports and models include the k-mer sequences. Reports identify a target
    by its column name unless `titles` overrides it.
    """

    metadata: DataFrame
    counts: DataFrame
    targets: Sequence[str] = TARGETS
    vocabulary: DataFrame | None = None
    catalogue: DataFrame | None = None
    titles: Mapping[str, str] = field(default_factory=dict)
    exact_correlations: bool = True

    @cached_property
    def labels(self) -> DataFrame:
        """Target labels per sample, excluding samples with any null target."""
        labels = sample_labels(self.metadata, self.targets).drop("row_no", "n_rows")
        return labels.dropna(subset=list(self.targets))

    @cached_property
    def matrix(self) -> TrainingMatrix:
        """Matrix of labelled training samples that pass the sparsity filter. May be empty."""
        return build_training_matrix(self.counts, self.labels, self.vocabulary)

    @cached_property
    def test_profiles(self) -> DataFrame:
        """Labelled test profiles, with no sparsity filter. Raises `InputError` if empty."""
        profiles = checkpointed(cohort_profiles(self.counts, TEST, self.labels))
        if profiles.isEmpty():
            raise InputError("the test metadata and counts share no sample")
        return profiles

    @cached_property
    def kmer_status(self) -> DataFrame:
        """Status of each training k-mer: constant, correlated with an earlier k-mer, or kept."""
        matrix = self.matrix.require_samples()
        find_pairs = (
            correlated_pairs if self.exact_correlations else approx_correlated_pairs
        )
        return checkpointed(
            prune_correlated(matrix, find_redundant_pairs(matrix, find_pairs))
        )

    @cached_property
    def pruned_space(self) -> FeatureSpace:
        """Feature space with constant and redundant k-mers removed."""
        return self.space(self.kmer_status.filter(col("status") == "kept"), "kmer_id")

    def name_of(self, target: str) -> str:
        """Return the target's display name for reports and messages."""
        return self.titles.get(target, target)

    def title(self, target: str) -> Column:
        """Return the target's display name as a literal `target_name` column."""
        return lit(self.name_of(target)).alias("target_name")

    def with_sequences(self, kmers: DataFrame) -> DataFrame:
        """Add the `kmer` sequence column to `kmers` if a catalogue is available."""
        return (
            kmers if self.catalogue is None else attach_sequences(kmers, self.catalogue)
        )

    def filter_report(self) -> DataFrame:
        """Count the k-mers remaining after each filter."""
        return self.kmer_status.agg(
            count("*").alias("vocabulary"),
            count_if(col("status") != "constant").alias("varying"),
            count_if(col("status") == "kept").alias("uncorrelated"),
        ).unpivot([], None, "filter", "n_kmers")

    def space(self, kmers: DataFrame, order_col: str) -> FeatureSpace:
        """Build a feature space from `kmers` in the training scaler, by ascending `order_col`."""
        return FeatureSpace.of(
            self.matrix.require_samples().scaler.join(kmers, "kmer_id"), order_col
        )

    def vectors(self, space: FeatureSpace) -> DataFrame:
        """Return the labelled feature vectors of the training and test cohorts."""
        profiles = self.matrix.samples.unionByName(
            cohort_profiles(self.counts, TEST, self.labels)
        )
        return space.vectors(profiles).select(
            "cohort", "sample_id", *self.targets, "features"
        )

    def examples(self, space: FeatureSpace, target: str) -> DataFrame:
        """Return checkpointed training examples: `sample_id`, `label` and sparse `features`."""
        vectors = space.sparse_vectors(self.matrix.samples)
        return checkpointed(
            vectors.select("sample_id", col(target).alias("label"), "features")
        )

    def dated_examples(self, space: FeatureSpace, target: str) -> DataFrame:
        """Return `examples` with `sample_year` taken from the same metadata row as the label."""
        years = filter_cohort(sample_labels(self.metadata, ["sample_year"]), TRAIN)
        years = checkpointed(years.select("sample_id", "sample_year"))
        vectors = space.sparse_vectors(
            lookup_join(self.matrix.samples, years, ["sample_id"])
        )
        label = col(target).alias("label")
        return checkpointed(
            vectors.select("sample_id", label, "features", "sample_year")
        )

    def fit(
        self,
        space: FeatureSpace,
        target: str,
        settings: ForestSettings,
        ledger: FitLedger | None = None,
    ) -> ModelBundle:
        """Fit a model for `target` on all training samples."""
        label = col(target).alias("label")
        profiles = self.matrix.samples.select(
            "sample_id", label, "total_n", "kmer_ids", "counts"
        )
        sizes = class_sizes(profiles, "label")
        training_set = TrainingSet.of_unbuilt(
            profiles, sizes, space.sparse_vectors, settings
        )
        return ModelBundle(
            fit_forest(training_set, settings, ledger=ledger), space, self.matrix.scaler
        )

    def rank_kmers(
        self,
        space: FeatureSpace,
        target: str,
        settings: ForestSettings = RANKING_FOREST,
        ledger: FitLedger | None = None,
    ) -> DataFrame:
        """Rank the k-mers in `space` by random forest feature importance.

        Returns `target_name, kmer_id, importance, top_rank, cumulative`.
        """
        scores = self.fit(space, target, settings, ledger).importances()
        target_scores = scores.select(self.title(target), "kmer_id", "importance")
        return rank_importances(target_scores, ["target_name"])

    def predict_test(self, bundle: ModelBundle, target: str) -> DataFrame:
        """Return `sample_id, true_label, predicted_label` for every test sample."""
        predictions = bundle.predict(self.test_profiles)
        return predictions.select(
            "sample_id", col(target).alias("true_label"), "predicted_label"
        )

    def class_counts(self) -> DataFrame:
        """Count labels per `stage`: `before` (all training rows) and `selected` (matrix rows)."""
        stages = {
            "before": filter_cohort(self.metadata, TRAIN),
            "selected": self.matrix.samples,
        }
        before, selected = (
            df.select(lit(stage).alias("stage"), *self.targets)
            for stage, df in stages.items()
        )
        return label_counts(before.unionByName(selected), self.targets, by=["stage"])


def label_counts(
    samples: DataFrame, targets: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return class counts (`target_name, class_label, n`) for each target, grouped by `by`."""
    return value_counts(samples, targets, by).withColumnsRenamed(
        {"field_name": "target_name", "field_value": "class_label"}
    )
