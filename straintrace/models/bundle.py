"""A trained forest bundled with the artifacts needed for inference in a later job."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from straintrace.execution import map_concurrently, run_concurrently
from straintrace.models.forest import Forest, ForestSettings
from straintrace.models.mllib import ForestModel
from straintrace.operators.matrix import FeatureSpace
from straintrace.sources import files
from straintrace.sources.reports import write_reports
from straintrace.sources.store import VersionedFolder


@dataclass(frozen=True)
class ModelBundle:
    """The `forest`, its k-mer feature `space`, and the `scaler` for the full training vocabulary."""

    forest: Forest
    space: FeatureSpace
    scaler: DataFrame

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Replace each profile's feature values with its `predicted_label`."""
        return self.forest.predict(self.space.sparse_vectors(profiles))

    def importances(self) -> DataFrame:
        """Return `feature_no, kmer_id, mean, scale, importance` for every k-mer feature."""
        features = self.space.table(self.scaler.sparkSession)
        return features.join(self.forest.importances(), "feature_no", "left").fillna(
            0.0
        )

    def confirm_same_answers(self, other: "ModelBundle", profiles: DataFrame) -> None:
        """Raise `RuntimeError` unless both bundles predict the same label for every profile."""
        n_mismatches = self.predict(profiles).exceptAll(other.predict(profiles)).count()
        if n_mismatches:
            raise RuntimeError(f"the bundles disagree on {n_mismatches} samples")

    def save(
        self,
        model_dir: str,
        scores: Mapping[str, object] | None = None,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically replace the bundle in `model_dir`, including any `scores` and CSV `reports`."""
        spark = self.scaler.sparkSession
        forest = self.forest
        metadata = {
            "labels": forest.labels,
            "n_models": len(forest.models),
            "settings": asdict(forest.settings),
        }
        summary = {**metadata["settings"], "n_kmers": len(self.space), **(scores or {})}
        with VersionedFolder(spark, model_dir).publish() as folder:
            files.create_text(
                spark, f"{folder}/model.json", json.dumps(metadata, indent=2)
            )
            lines = (f"{name}: {value}\n" for name, value in summary.items())
            files.create_text(spark, f"{folder}/summary.txt", "".join(lines))
            run_concurrently(
                spark,
                lambda: forest.save(f"{folder}/forest"),
                lambda: self.space.table(spark)
                .coalesce(1)
                .write.parquet(f"{folder}/kmers"),
                lambda: self.scaler.write.parquet(f"{folder}/scaler"),
                lambda: write_reports(spark, reports or {}, folder),
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ModelBundle":
        """Load the current bundle from `model_dir`. The training tables are not required."""
        folder = VersionedFolder(spark, model_dir).current_path()
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        kmers, scaler = (
            spark.read.parquet(f"{folder}/{name}") for name in ("kmers", "scaler")
        )
        model_paths = [f"{folder}/forest/{idx}" for idx in range(metadata["n_models"])]
        models = map_concurrently(spark, ForestModel.load, model_paths)
        forest = Forest(
            models, metadata["labels"], ForestSettings(**metadata["settings"])
        )
        return cls(forest, FeatureSpace.of(kmers, "feature_no"), scaler)
