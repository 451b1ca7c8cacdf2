"""Tests for walk-forward validation against a manually fitted forest and on the sample data."""

from collections import Counter

import pytest

from straintrace.errors import SizeLimitError
from straintrace.models.fitting import TrainingSet, fit_forest
from straintrace.models.forward import walk_forward_validate
from straintrace.queries import modelling
from tests.support import macro_f1
from tests.test_forest import EXAMPLE_SCHEMA, SETTINGS, make_examples

DATED_EXAMPLE_SCHEMA = f"{EXAMPLE_SCHEMA}, year int"


def test_walk_forward_trains_only_on_prior_years(table):
    examples = [
        (*row, (2014, 2015, 2018, None)[i % 4])
        for i, row in enumerate(make_examples(240))
    ]
    examples += [(f"n{i}", "new", [9.0] * 5, 2018) for i in range(20)]
    scores = walk_forward_validate(
        table(examples, DATED_EXAMPLE_SCHEMA), "year", SETTINGS
    ).collect()
    assert [row[:4] for row in scores] == [(2015, 60, 60, 0), (2018, 120, 80, 20)]
    train_df = table(
        [row[:3] for row in examples if row[3] in (2014, 2015)], EXAMPLE_SCHEMA
    )
    test_df = table([row[:3] for row in examples if row[3] == 2018], EXAMPLE_SCHEMA)
    forest = fit_forest(TrainingSet.of(train_df, SETTINGS), SETTINGS)
    predictions = forest.predict(test_df).select("label", "predicted_label").collect()
    assert scores[1].macro_f1 == pytest.approx(macro_f1(predictions))
    assert scores[1].accuracy == pytest.approx(
        Counter(a == b for a, b in predictions)[True] / 80
    )


def test_single_period_returns_no_scores_and_too_many_periods_raise(table):
    one_year_df = table(
        [(*row, 2014) for row in make_examples(9)], DATED_EXAMPLE_SCHEMA
    )
    assert walk_forward_validate(one_year_df, "year", SETTINGS).isEmpty()
    many_years_df = table(
        [(*row, i) for i, row in enumerate(make_examples(300))], DATED_EXAMPLE_SCHEMA
    )
    with pytest.raises(SizeLimitError, match="periods"):
        walk_forward_validate(many_years_df, "year", SETTINGS)


def test_validate_by_year_on_sample_data(spark, small_dir):
    scores = modelling.validate_by_year(spark, small_dir).collect()
    assert [row.sample_year for row in scores] == [2015, 2016, 2017, 2018]
    assert [row.n_earlier + row.n_scored for row in scores[:-1]] == [
        row[1] for row in scores[1:]
    ]
