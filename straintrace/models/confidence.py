"""Probability calibration for forest predictions, fitted on out-of-bag votes.

A vote share is not a probability. Class weights boost rare classes, so the same share can mean high
confidence for the majority class and low confidence for a minority class. Out-of-bag votes estimate
each label's precision at each vote share without a holdout set. Isotonic regression makes that
estimate non-decreasing in the vote share (Zadrozny and Elkan, 2002).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, floor, least, lit

from straintrace.execution import checkpointed
from straintrace.models.forest import Forest
from straintrace.operators.joins import lookup_join

N_CALIBRATION_BINS = 50
# Each label's curve uses the raw vote share as a prior, with the weight of this many samples.
PRIOR_SAMPLES = 2.0

_CURVE_SCHEMA = "predicted_label string, step int, n_votes bigint, chance_right double"


def calibrate(votes: DataFrame) -> DataFrame:
    """Return `predicted_label, step, n_votes, chance_right` per predicted label and vote share bin.

    `votes` has `label, oob_label, vote_share` rows; those without a prediction are ignored. Use only
    original samples, since duplicates leak into each other's out-of-bag votes. Rows are aggregated by
    bin before the shuffle, so a label's task gets at most `N_CALIBRATION_BINS` rows regardless of skew.
    """
    is_correct = col("oob_label") == col("label")
    return checkpointed(
        votes.filter(col("oob_label").isNotNull())
        .groupBy("oob_label", _vote_share_bin().alias("step"))
        .agg(count("*").alias("n_votes"), count_if(is_correct).alias("n_right"))
        .groupBy("oob_label")
        .applyInArrow(_fit_isotonic_curve, _CURVE_SCHEMA)
    )


def predict_with_confidence(
    forest: Forest, curves: DataFrame, df: DataFrame
) -> DataFrame:
    """Replace `features` with `predicted_label, vote_share, chance_right`.

    For labels not seen by `calibrate`, `chance_right` falls back to the raw vote share.
    """
    predictions = forest.decided(forest.votes(df)).withColumn("step", _vote_share_bin())
    return (
        lookup_join(
            predictions, curves.drop("n_votes"), ["predicted_label", "step"], "left"
        )
        .withColumn("chance_right", coalesce("chance_right", "vote_share"))
        .select(*predictions.drop("step").columns, "chance_right")
    )


def _vote_share_bin() -> Column:
    return least(
        floor(col("vote_share") * N_CALIBRATION_BINS), lit(N_CALIBRATION_BINS - 1)
    ).cast("int")


def _fit_isotonic_curve(counted: pa.Table) -> pa.Table:
    """Fit one label's isotonic curve as the max-min precision over intervals containing each bin."""
    bins = np.arange(N_CALIBRATION_BINS, dtype=np.int32)
    n_votes, n_correct = (
        np.bincount(counted["step"], counted[name], N_CALIBRATION_BINS)
        for name in ("n_votes", "n_right")
    )
    prior_weight = PRIOR_SAMPLES / N_CALIBRATION_BINS
    cum_correct = np.cumsum(
        [0, *(n_correct + prior_weight * (bins + 0.5) / N_CALIBRATION_BINS)]
    )
    cum_weights = np.cumsum([0, *(n_votes + prior_weight)])

    def estimate_probability(bin_idx: int) -> float:
        starts = bins[: bin_idx + 1, None]
        ends = bins[bin_idx:] + 1
        return (
            (
                (cum_correct[ends] - cum_correct[starts])
                / (cum_weights[ends] - cum_weights[starts])
            )
            .min(axis=1)
            .max()
        )

    return pa.table(
        {
            "predicted_label": pa.repeat(counted["oob_label"][0], N_CALIBRATION_BINS),
            "step": bins,
            "n_votes": n_votes.astype(np.int64),
            "chance_right": list(map(estimate_probability, bins)),
        }
    )
