"""Queries that evaluate logged model runs from their predictions and tuning trials."""

from pyspark.sql import DataFrame, SparkSession

from straintrace.execution import checkpointed
from straintrace.operators import evaluation, trials
from straintrace.plans.reporting import report_order, write_confusion_grids
from straintrace.queries import inputs
from straintrace.sources.reports import write_csv
from straintrace.sources.tables import read_table

_MODEL_KEY = ("run_id", "target_name")


def label_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true, predicted and correct occurrences of each label per run and target."""
    return evaluation.label_tallies(_read_predictions(spark, data_dir), _MODEL_KEY)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and weighted F1 per run and target."""
    return evaluation.model_scores(_read_predictions(spark, data_dir), _MODEL_KEY).drop(
        "n_correct"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's per-label precision, recall and F1, with summary rows."""
    report = checkpointed(
        evaluation.classification_report(_read_predictions(spark, data_dir), _MODEL_KEY)
    )
    sorted_report = report.orderBy("target_name", "run_id", *report_order())
    with inputs.publish_output(spark, "class_reports") as output_dir:
        write_csv(sorted_report, f"{output_dir}/report", ["target_name"])
    return report


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's confusion matrices as counts and row-normalised proportions."""
    cells = checkpointed(
        evaluation.confusion_matrix(_read_predictions(spark, data_dir), _MODEL_KEY)
    )
    with inputs.publish_output(spark, "confusion_matrices") as output_dir:
        write_confusion_grids(cells, f"{output_dir}/matrices")
    return cells


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranked candidates of each tuning run, with score and time statistics."""
    candidates = checkpointed(_candidates(spark, data_dir))
    results = trials.with_fold_columns(candidates).orderBy("run_id", "candidate_no")
    with inputs.publish_output(spark, "search_results") as output_dir:
        write_csv(results, f"{output_dir}/search_results")
    stat_cols = (
        f"{stat}_{name}"
        for name in ("score", *trials.TIMES)
        for stat in ("mean", "std")
    )
    return candidates.select(
        "run_id", "candidate_no", "n_folds", *stat_cols, "score_rank"
    )


def best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters for each tuning run."""
    return trials.best_candidates(_candidates(spark, data_dir))


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean score per value of `n_estimators`, `max_depth` and `max_features`."""
    return trials.setting_effects(_candidates(spark, data_dir))


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logged_predictions")


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.summarize_candidates(read_table(spark, data_dir, "search_trials"))
