"""Tests for probability calibration against reference isotonic regression and a later cohort."""

import random
from statistics import mean

import pytest

from straintrace.models.confidence import (
    N_CALIBRATION_BINS,
    PRIOR_SAMPLES,
    calibrate,
    predict_with_confidence,
)
from straintrace.queries import modelling
from tests.support import assert_same_rows, rows

VOTE_SCHEMA = "label string, oob_label string, vote_share double"


def reference_calibration_curve(votes, target_label):
    pools = []
    bin_sizes = []
    prior = PRIOR_SAMPLES / N_CALIBRATION_BINS
    for bin_no in range(N_CALIBRATION_BINS):
        hits = [
            label == target_label
            for label, oob_label, share in votes
            if oob_label == target_label
            and min(int(share * N_CALIBRATION_BINS), N_CALIBRATION_BINS - 1) == bin_no
        ]
        bin_sizes.append(len(hits))
        pool = (
            sum(hits) + prior * (bin_no + 0.5) / N_CALIBRATION_BINS,
            len(hits) + prior,
            1,
        )
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = tuple(map(sum, zip(pools.pop(), pool, strict=True)))
        pools.append(pool)
    probs = [
        n_correct / weight for n_correct, weight, n_bins in pools for _ in range(n_bins)
    ]
    return [
        (target_label, bin_no, bin_sizes[bin_no], probs[bin_no])
        for bin_no in range(N_CALIBRATION_BINS)
    ]


def test_calibration_curves_match_pool_adjacent_violators(table):
    rng = random.Random(3)
    predictions = [(rng.choice(["uk", "uk", ""]), rng.random()) for _ in range(600)]
    votes = [
        (pred if rng.random() < share**2 else "?", pred, share)
        for pred, share in predictions
    ]
    votes += [("uk", None, None), ("uk", "uk", 1.0), ("uk", "once", 0.4)]
    expected = [
        row
        for label in ("uk", "", "once")
        for row in reference_calibration_curve(votes, label)
    ]
    assert_same_rows(calibrate(table(votes, VOTE_SCHEMA)), expected)


def test_calibrated_probabilities_outperform_vote_shares_on_later_cohort(
    spark, medium_dir
):
    predictions = modelling.prediction_confidence(spark, medium_dir).collect()

    def get_errors(column):
        return [
            row[column] - (row.true_label == row.predicted_label) for row in predictions
        ]

    assert abs(mean(get_errors("chance_right"))) < 0.1
    assert sum(e * e for e in get_errors("chance_right")) < sum(
        e * e for e in get_errors("vote_share")
    )
