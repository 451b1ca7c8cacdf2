"""Queries that train, tune, persist and apply the origin models."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop

from straintrace.execution import checkpointed, map_concurrently, run_concurrently
from straintrace.models import confidence, forward, out_of_bag, splits, tuning
from straintrace.models.forest import ForestSettings
from straintrace.operators.importance import attach_sequences
from straintrace.operators.trials import SETTINGS
from straintrace.plans import named_targets, prediction, release, training
from straintrace.plans.training import DEFAULT_CONFIG, TrainingConfig
from straintrace.plans.workflow import run_workflow
from straintrace.queries import inputs
from straintrace.sources.delivery import LandingTableSource
from straintrace.sources.reports import write_csv
from straintrace.sources.tables import read_table, get_table_path


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest with a 20% holdout and predict the region of every training sample."""
    examples = inputs.load_region_examples(spark, data_dir)
    return tuning.fit_and_predict(examples, ForestSettings(), holdout_pct=20).select(
        "sample_id", col("label").alias("true_label"), "held_out", "predicted_label"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected k-mer's feature importance in a large forest that predicts region."""
    cohorts, feature_space = inputs.load_selected_features(spark, data_dir)
    ranking = cohorts.rank_kmers(feature_space, "region")
    ranking_with_sequences = attach_sequences(
        ranking, read_table(spark, data_dir, "kmers")
    )
    return ranking_with_sequences.select("kmer_id", "kmer", "importance", "top_rank")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-constant, uncorrelated k-mers by importance and publish the selection per target."""
    output_dir = inputs.output_dir(spark, "kmer_selection")
    return training.publish_selection(
        inputs.cohorts(spark, data_dir), output_dir, DEFAULT_CONFIG
    )


def choose_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a class-balanced region forest at three holdout sizes and write the best split."""
    split_result = splits.choose_split(
        inputs.load_region_examples(spark, data_dir), ForestSettings()
    )
    with inputs.publish_output(spark, "chosen_split") as output_dir:
        run_concurrently(
            spark,
            lambda: split_result.balanced.write.parquet(f"{output_dir}/training"),
            lambda: split_result.validation.write.parquet(f"{output_dir}/validation"),
        )
    return split_result.scores


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ten random hyperparameter sets for the region model and return their scores.

    The best candidate is refitted on all rows and saved.
    """
    cohorts, feature_space = inputs.load_selected_features(spark, data_dir)
    candidates = tuning.draw_candidates(ForestSettings())
    search = tuning.random_search(cohorts.examples(feature_space, "region"), candidates)
    cohorts.fit(feature_space, "region", search.best).save(
        f"{inputs.output_dir(spark, 'models')}/region",
        reports={"search_results": search.results()},
    )
    return search.candidates.select(
        "candidate_no",
        *SETTINGS,
        col("folds.score").alias("fold_scores"),
        "mean_score",
        "std_score",
        "score_rank",
        (col("candidate_no") == search.best_no).alias("is_best"),
    )


def oob_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training sample's out-of-bag region prediction and the overall OOB accuracy."""
    examples = inputs.load_region_examples(spark, data_dir)
    votes = checkpointed(out_of_bag.oob_votes(examples, ForestSettings()))
    accuracy = lit(out_of_bag.oob_accuracy(votes)).cast("double")
    return votes.select(
        "sample_id",
        col("label").alias("true_label"),
        "n_trees",
        "oob_label",
        accuracy.alias("oob_accuracy"),
    )


def prediction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test sample's region, with a confidence calibrated on out-of-bag votes."""
    cohorts, feature_space = inputs.load_selected_features(spark, data_dir)
    forest, votes = out_of_bag.fit_with_oob(
        cohorts.examples(feature_space, "region"), ForestSettings()
    )
    test_df = feature_space.sparse_vectors(cohorts.test_profiles)
    test_df = test_df.select("sample_id", col("region").alias("true_label"), "features")
    return confidence.predict_with_confidence(
        forest, confidence.calibrate(votes), test_df
    )


def validate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation, predicting each training year's regions from earlier years."""
    cohorts, feature_space = inputs.load_selected_features(spark, data_dir)
    examples = cohorts.dated_examples(feature_space, "region")
    return forward.walk_forward_validate(examples, "sample_year", ForestSettings())


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold macro F1 per target, with mean and standard deviation to show stability."""
    cohorts, feature_space = inputs.load_selected_features(spark, data_dir)

    def score_folds(target: str) -> DataFrame:
        fold_scores = tuning.cross_validate(
            cohorts.examples(feature_space, target), [ForestSettings()]
        )
        return fold_scores.withColumn("target_name", lit(target))

    target_window = Window.partitionBy("target_name")
    return reduce(
        DataFrame.unionByName, map_concurrently(spark, score_folds, cohorts.targets)
    ).select(
        "target_name",
        "fold_no",
        F.sum("n_scored").over(target_window).alias("n_samples"),
        "n_scored",
        "macro_f1",
        avg("macro_f1").over(target_window).alias("mean_f1"),
        stddev_pop("macro_f1").over(target_window).alias("std_f1"),
    )


def save_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a region model, verify it after reloading, and return the reloaded k-mer importances."""
    cohorts, feature_space = inputs.load_selected_features(spark, data_dir)
    bundle = cohorts.fit(feature_space, "region", ForestSettings())
    loaded_bundle = inputs.save_and_reload_bundle(bundle, "region")
    loaded_bundle.confirm_same_answers(bundle, cohorts.matrix.samples)
    return loaded_bundle.importances()


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a saved model's country predictions from the test cohort's k-mer counts."""
    cohorts, feature_space = inputs.load_selected_features(spark, data_dir)
    loaded_bundle = inputs.save_and_reload_bundle(
        cohorts.fit(feature_space, "country", ForestSettings()), "country"
    )
    predictions = checkpointed(cohorts.predict_test(loaded_bundle, "country"))
    with inputs.publish_output(spark, "predictions") as output_dir:
        write_csv(predictions, f"{output_dir}/country")
    return predictions


def predict_delivered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved model's predicted region and the true region for each delivered sample."""
    cohorts, feature_space = inputs.load_selected_features(spark, data_dir)
    bundle = cohorts.fit(feature_space, "region", ForestSettings())
    scaler_with_sequences = attach_sequences(
        bundle.scaler, read_table(spark, data_dir, "kmers")
    )
    source = LandingTableSource(spark, data_dir)
    return prediction.predict_matrices(
        inputs.save_and_reload_bundle(
            replace(bundle, scaler=scaler_with_sequences), "region"
        ),
        source.matrices,
        inputs.output_dir(spark, "predictions"),
        source.metadata,
    )


def refit_best_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a region model with the latest search's best hyperparameters; return fold scores."""
    best_candidate, (cohorts, feature_space) = run_concurrently(
        spark,
        lambda: release.newest_winner(read_table(spark, data_dir, "search_trials")),
        lambda: inputs.load_selected_features(spark, data_dir),
    )
    reports_dir, models_dir = (
        inputs.output_dir(spark, name) for name in ("release_reports", "models")
    )
    return release.release_model(
        cohorts,
        feature_space,
        "region",
        best_candidate,
        reports_dir,
        f"{models_dir}/region",
    )


def train_named_targets(
    spark: SparkSession, data_dir: str, config: TrainingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Train toxin profile and year models from the landing tables and return the results."""
    return named_targets.train_named_targets(
        LandingTableSource(spark, data_dir),
        ["Stx", "Year"],
        inputs.output_dir(spark, "training_reports"),
        inputs.output_dir(spark, "models"),
        config,
    )


def train_origin_models(
    spark: SparkSession, data_dir: str, config: TrainingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run the training job for region and country, and return its test predictions."""
    return training.train_models(
        inputs.cohorts(spark, data_dir),
        inputs.output_dir(spark, "training_reports"),
        inputs.output_dir(spark, "models"),
        config,
    )


def origin_workflow(
    spark: SparkSession, data_dir: str, config: TrainingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run the full workflow on the landing tables; return each model's top k-mers and hits."""
    return run_workflow(
        LandingTableSource(spark, data_dir),
        get_table_path(data_dir, "subject_sequences"),
        inputs.output_dir(spark, "workflow"),
        config,
    )
