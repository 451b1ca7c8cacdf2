"""Queries that run each streaming job until its source table is fully processed."""

from pyspark.sql import DataFrame, SparkSession

from straintrace.models.forest import ForestSettings
from straintrace.operators.counts import filter_cohort
from straintrace.queries import inputs
from straintrace.rules import TEST
from straintrace.sources.tables import stream_table
from straintrace.streaming import jobs


def stream_metadata_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the metadata stream and keep the first valid record for each sample."""
    stream_df = stream_table(spark, data_dir, "sample_metadata")
    return jobs.metadata_intake(
        stream_df, inputs.output_dir(spark, "live_metadata")
    ).catch_up()


def stream_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of samples with valid typing results per region and year."""
    stream_df = stream_table(spark, data_dir, "sample_metadata")
    return jobs.counts_by_year(
        stream_df, inputs.output_dir(spark, "live_counts")
    ).catch_up()


def stream_sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cumulative sequencing coverage per sample to detect low coverage early."""
    stream_df = stream_table(spark, data_dir, "kmer_counts")
    return jobs.sample_coverage(
        stream_df, inputs.output_dir(spark, "live_coverage")
    ).catch_up()


def stream_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's accuracy and F1 as labelled predictions arrive."""
    stream_df = stream_table(spark, data_dir, "logged_predictions")
    return jobs.model_scores(
        stream_df, inputs.output_dir(spark, "live_scores")
    ).catch_up()


def stream_score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test sample's region with a saved model, rescoring as its counts arrive."""
    cohorts, features = inputs.load_selected_features(spark, data_dir)
    bundle = inputs.save_and_reload_bundle(
        cohorts.fit(features, "region", ForestSettings()), "region"
    )
    stream_df = filter_cohort(stream_table(spark, data_dir, "kmer_counts"), TEST)
    job = jobs.score_samples(
        stream_df, bundle, inputs.output_dir(spark, "live_predictions")
    )
    return job.catch_up().select("sample_id", "total_n", "predicted_label")
