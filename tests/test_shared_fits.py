"""Test tree block reuse across hyperparameter candidates and the ledger of completed fits."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import RandomForestClassifier
from straintrace.models.blocks import plan_tree_blocks
from straintrace.models.fitting import TrainingSet, max_concurrent_fits, fit_blocks
from straintrace.models.forest import ForestSettings
from straintrace.models.ledger import FitLedger
from straintrace.operators.sampling import stratified_folds
from tests.support import macro_f1
from tests.test_forest import EXAMPLE_SCHEMA, make_examples

DEEP_FOREST_SETTINGS = ForestSettings(n_estimators=8, max_depth=6, max_features="0.5")
CANDIDATES = [
    DEEP_FOREST_SETTINGS,
    replace(DEEP_FOREST_SETTINGS, n_estimators=4),
    replace(DEEP_FOREST_SETTINGS, min_samples_split=40),
    replace(DEEP_FOREST_SETTINGS, max_depth=2),
    replace(DEEP_FOREST_SETTINGS, n_estimators=4, min_samples_leaf=9),
]


@pytest.fixture(scope="module")
def examples(table):
    """Return examples with label noise in half the rows, so each candidate scores differently."""
    pairs = zip(make_examples(400), make_examples(400, seed=1), strict=True)
    noisy_rows = [
        (row[0], (row, other)[i % 2][1], row[2]) for i, (row, other) in enumerate(pairs)
    ]
    return table(noisy_rows, EXAMPLE_SCHEMA)


@pytest.fixture
def issued(monkeypatch):
    """Record each MLlib fit's input hash and parameters, and set the block size to four trees."""
    fit_calls = []
    original_fit = RandomForestClassifier._fit

    def spy_fit(estimator, df):
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        fit_calls.append((df.semanticHash(), *sorted(params.items())))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    monkeypatch.setattr("straintrace.models.blocks.TREES_PER_SHARED_BLOCK", 4)
    return fit_calls


def scores(trials_df):
    return [
        (row.n_scored, row.weighted_f1, row.macro_f1) for row in trials_df.collect()
    ]


def test_concurrent_identical_fits_are_deduplicated(spark, examples, issued, tmp_path):
    ledger, [block] = FitLedger(spark, str(tmp_path)), plan_tree_blocks(
        DEEP_FOREST_SETTINGS, 100
    )
    fits = fit_blocks(
        TrainingSet.of(examples, DEEP_FOREST_SETTINGS), [block] * 3, ledger
    )
    assert len(issued) == len({fit.folder for fit in fits}) == 1


@pytest.mark.parametrize(
    ("total_cores", "heap", "cores", "expected"),
    [(40, "8g", "4", 80), (4000, "16G", "8", 128), (64, "1024m", "8", 48)],
)
def test_max_concurrent_fits_scales_with_cores_and_memory(
    total_cores, heap, cores, expected
):
    conf = {"spark.executor.memory": heap, "spark.executor.cores": cores}
    context = SimpleNamespace(
        master="yarn", defaultParallelism=total_cores, getConf=conf.copy
    )
    assert max_concurrent_fits(SimpleNamespace(sparkContext=context)) == expected
