"""Input loaders, intermediate results and output paths shared by the queries."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from straintrace.execution import run_concurrently, new_scratch_path
from straintrace.models.bundle import ModelBundle
from straintrace.operators import importance
from straintrace.operators.counts import filter_cohort
from straintrace.operators.matrix import (
    FeatureSpace,
    TrainingMatrix,
    build_training_matrix,
)
from straintrace.plans.cleaning import Cleaning
from straintrace.plans.features import Cohorts
from straintrace.rules import TRAIN
from straintrace.sources.store import VersionedFolder
from straintrace.sources.tables import read_table


def output_dir(spark: SparkSession, name: str) -> str:
    """Return a new output path for a single query run."""
    return new_scratch_path(spark, f"outputs/{name}")


def publish_output(spark: SparkSession, name: str) -> AbstractContextManager[str]:
    """Return a context manager that publishes the first version of a new `output_dir`."""
    return VersionedFolder(spark, output_dir(spark, name)).publish()


def metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sample metadata table."""
    return read_table(spark, data_dir, "sample_metadata")


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw k-mer counts table."""
    return read_table(spark, data_dir, "kmer_counts")


def cleaning(spark: SparkSession, data_dir: str) -> Cleaning:
    """Build the cleaning pipeline for the raw metadata."""
    return Cleaning(metadata(spark, data_dir), counts(spark, data_dir))


def load_training_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned metadata for the training cohort."""
    return filter_cohort(cleaning(spark, data_dir).clean, TRAIN)


def load_unlabelled_matrix(spark: SparkSession, data_dir: str) -> TrainingMatrix:
    """Build the training matrix from sequenced samples, with or without metadata."""
    return build_training_matrix(counts(spark, data_dir))


def cohorts(spark: SparkSession, data_dir: str) -> Cohorts:
    """Build the cohorts by matching cleaned metadata to k-mer counts."""
    return Cohorts(cleaning(spark, data_dir).clean, counts(spark, data_dir))


def load_selected_features(
    spark: SparkSession, data_dir: str
) -> tuple[Cohorts, FeatureSpace]:
    """Return the cohorts and the feature space of k-mers selected by the latest logged run."""

    def load_validated_cohorts() -> Cohorts:
        samples = cohorts(spark, data_dir)
        samples.matrix.require_samples()
        return samples

    samples, selection = run_concurrently(
        spark,
        load_validated_cohorts,
        lambda: importance.get_latest_selection(
            read_table(spark, data_dir, "kmer_scores")
        ),
    )
    return samples, samples.space(selection, "top_rank")


def load_region_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region-labelled training examples with the features from `load_selected_features`."""
    samples, feature_space = load_selected_features(spark, data_dir)
    return samples.examples(feature_space, "region")


def save_and_reload_bundle(bundle: ModelBundle, target: str) -> ModelBundle:
    """Save `bundle` to a new model directory and reload it as a downstream job would."""
    spark = bundle.scaler.sparkSession
    model_dir = f"{output_dir(spark, 'models')}/{target}"
    bundle.save(model_dir)
    return ModelBundle.load(spark, model_dir)


def load_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid importance scores for all logged runs."""
    return importance.filter_valid_scores(read_table(spark, data_dir, "kmer_scores"))


def top_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's ten most important k-mers with their raw sequences."""
    top_df = importance.top_kmers(load_logged_scores(spark, data_dir))
    with_sequences = importance.attach_sequences(
        top_df, read_table(spark, data_dir, "kmers")
    )
    return with_sequences.select("run_id", "top_rank", "kmer_id", "importance", "kmer")
