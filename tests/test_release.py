"""Tests for the release job's hyperparameter selection, saved model and reports."""

from pathlib import Path
from statistics import mean, pstdev

import pytest
from straintrace.models.bundle import ModelBundle
from straintrace.queries import inputs, modelling
from straintrace.queries.evaluation_sql import BEST_CANDIDATES
from straintrace.sources.store import VersionedFolder
from tests.support import (
    macro_f1,
    majority_baseline_f1,
    read_report,
    read_summary,
    rows,
    run_sql,
)


def make_trial(run_id, candidate_no, score, hyperparams=(200, 20, "0.3", 5, 2)):
    return run_id, candidate_no, 0, *hyperparams, score, 1.0, 1.0


def test_released_model_and_reports_on_sample_data(spark, medium_dir, outputs):
    folds = sorted(modelling.refit_best_setting(spark, medium_dir).collect())
    first_fold = folds[0]
    scores = [row.macro_f1 for row in folds]
    assert first_fold[1:3] == rows(run_sql(BEST_CANDIDATES, medium_dir))[-1][:2]
    assert [row.fold_no for row in folds] == list(range(5))
    assert sum(row.n_scored for row in folds) == first_fold.n_balanced
    assert (first_fold.mean_f1, first_fold.std_f1) == pytest.approx(
        (mean(scores), pstdev(scores))
    )
    assert abs(first_fold.mean_f1 - first_fold.oob_accuracy) <= 0.05

    def get_current_path(name):
        return Path(VersionedFolder(spark, str(outputs / name)).current_path())

    reports_dir = get_current_path("release_reports")
    samples_df = inputs.cohorts(spark, medium_dir).matrix.samples
    holdout_ids = {
        row["sample_id"] for row in read_report(reports_dir / "validation/predictions")
    }
    predictions = (
        ModelBundle.load(spark, str(outputs / "models/region"))
        .predict(samples_df)
        .collect()
    )
    label_pairs = [
        (row.region, row.predicted_label)
        for row in predictions
        if row.sample_id in holdout_ids
    ]
    assert len(label_pairs) == first_fold.n_valid == -(-len(predictions) // 5)
    assert first_fold.valid_f1 == pytest.approx(macro_f1(label_pairs))
    assert first_fold.valid_f1 >= 2 * majority_baseline_f1(
        [label for label, _ in label_pairs]
    )
    for name in ("report", "confusion_raw", "confusion_normalized"):
        assert read_report(reports_dir / "validation" / name)

    summary = read_summary(get_current_path("models/region"))
    for name in ("mean_f1", "std_f1", "oob_accuracy", "valid_f1"):
        assert float(summary[name]) == first_fold[name]
    assert f"the {first_fold.n_valid} held-out samples" in summary["valid_f1 scored"]
