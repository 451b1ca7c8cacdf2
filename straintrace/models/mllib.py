"""MLlib random forest wrappers whose Python overhead is independent of the number of trees.

To discover a new model's params, PySpark reads every attribute that is not a plain property. That
includes `trees`, which wraps each tree in a Python model at a cost of dozens of Py4J calls. A
training job fits thousands of trees, so all its threads would contend for the GIL.
"""

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)


class ForestModel(RandomForestClassificationModel):
    """An MLlib forest that fetches its trees from the JVM lazily. Uses the standard save format."""

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        """The trees as Python models."""
        return super().trees

    @classmethod
    def load(cls, path: str) -> "ForestModel":
        """Load a saved MLlib forest from `path`."""
        model = cls(RandomForestClassificationModel.read()._jread.load(path))
        model._transfer_params_from_java()
        return model


class ForestLearner(RandomForestClassifier):
    """An MLlib random forest estimator that returns a `ForestModel`."""

    def _create_model(self, java_model: JavaObject) -> ForestModel:
        return ForestModel(java_model)
