"""Tests that the lightweight forest classes match MLlib without a Python wrapper per tree."""

import numpy as np
import pytest
from pyspark.ml import classification
from pyspark.ml.linalg import Vectors

from straintrace.models.mllib import ForestLearner, ForestModel

SETTINGS = {"numTrees": 7, "maxDepth": 4, "seed": 3, "labelCol": "label_no"}


@pytest.fixture(scope="module")
def examples(spark):
    points = np.random.default_rng(5).random((80, 4))
    labelled_rows = [
        (float(point[0] > point[1]), Vectors.dense(point)) for point in points
    ]
    return (
        spark.createDataFrame(labelled_rows, ["label_no", "features"])
        .coalesce(1)
        .cache()
    )


def test_tree_wrappers_are_created_lazily(examples, tmp_path, monkeypatch):
    wrapped_trees = []
    monkeypatch.setattr(
        classification, "DecisionTreeClassificationModel", wrapped_trees.append
    )
    ForestLearner(**SETTINGS).fit(examples).save(str(tmp_path / "model"))
    loaded_model = ForestModel.load(str(tmp_path / "model"))
    assert loaded_model.transform(examples).count() == 80 and not wrapped_trees
    assert len(loaded_model.trees) == len(wrapped_trees) == SETTINGS["numTrees"]


def test_fitted_and_loaded_forests_match_mllib_predictions(examples, tmp_path):
    expected_df = (
        classification.RandomForestClassifier(**SETTINGS)
        .fit(examples)
        .transform(examples)
    )
    fitted_model = ForestLearner(**SETTINGS).fit(examples)
    model_dir = str(tmp_path / "model")
    fitted_model.save(model_dir)
    mllib_model = classification.RandomForestClassificationModel.load(model_dir)
    for model in (fitted_model, ForestModel.load(model_dir), mllib_model):
        assert model.transform(examples).collect() == expected_df.collect()
        assert {name: model.getOrDefault(name) for name in SETTINGS} == SETTINGS
