"""Random forest settings, the fitted model, and scoring."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    col,
    element_at,
    lit,
    try_divide,
    when,
    zip_with,
)

from straintrace.execution import (
    checkpointed,
    local_table,
    map_concurrently,
    temporary_dir,
)
from straintrace.functions.arrays import (
    from_matrix,
    slice_batches,
    to_matrix,
    with_vectors,
)
from straintrace.functions.numeric import deterministic_sum
from straintrace.models.mllib import ForestModel
from straintrace.models.trees import Trees, read_tree_nodes
from straintrace.rules import SEED

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    `max_features` is "sqrt", "log2" or a fraction such as "0.3". Node sizes include bootstrap
    duplicates. `max_bins` is the number of quantiles at which a feature can be split.

    `max_rows` caps the labelled rows per fit, and therefore the model size. Larger inputs are
    downsampled by class with a seeded hash, starting with the largest classes. Scoring and all
    reports still cover every row.
    """

    n_estimators: int = 100
    max_depth: int = 15
    max_features: str = "sqrt"
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    max_bins: int = 32
    max_rows: int = 10_000
    seed: int = SEED

    @property
    def stops_early(self) -> bool:
        """Whether `min_samples_split` forbids any split that `min_samples_leaf` allows."""
        return self.min_samples_split > 2 * self.min_samples_leaf


@dataclass(frozen=True)
class Forest:
    """An ensemble of MLlib models over sorted `labels`; `folders` holds their paths if saved."""

    models: Sequence[ForestModel]
    labels: list[str]
    settings: ForestSettings
    folders: Sequence[str] = ()

    def save(self, folder: str) -> None:
        """Write the models to numbered subfolders of a new `folder`."""
        indices = range(len(self.models))
        map_concurrently(
            SparkSession.active(),
            lambda i: self.models[i].save(f"{folder}/{i}"),
            indices,
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """The output of `read_tree_nodes`, with nodes under `min_samples_split` rows as leaves."""
        spark = SparkSession.active()
        tree_offsets = self._first_trees
        if self.folders:
            nodes = read_tree_nodes(spark, self.folders, tree_offsets)
        else:
            with temporary_dir(spark, "trees") as folder:
                self.save(folder)
                model_paths = [f"{folder}/{i}" for i in range(len(self.models))]
                nodes = checkpointed(read_tree_nodes(spark, model_paths, tree_offsets))
        can_split = col("n_rows") >= self.settings.min_samples_split
        return nodes.withColumn("left", when(can_split, col("left")).otherwise(-1))

    @cached_property
    def trees(self) -> Trees:
        """The `nodes` collected into a single `Trees` object."""
        if self._is_outside_jvm and not self.settings.stops_early:
            return Trees.of_unsaved(
                [model.nodes for model in self.models], self._first_trees
            )
        return Trees.of(self.nodes)

    def importances(self) -> DataFrame:
        """Return mean normalized impurity decrease per `feature_no` (1-based) used in a split."""
        if self.settings.stops_early:
            return _compute_feature_importances(self.nodes)
        summed = sum(
            m.featureImportances.toArray() * m.getNumTrees for m in self.models
        ).tolist()
        total = sum(summed)
        normalized = [
            (i, value / total) for i, value in enumerate(summed, start=1) if value > 0
        ]
        return local_table(
            SparkSession.active(), normalized, "feature_no int, importance double"
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `predicted_label`, the label with the most votes."""
        return self.decided(self.votes(df)).drop("vote_share")

    def decided(self, df: DataFrame, output_col: str = "predicted_label") -> DataFrame:
        """Replace `votes` with the top label, in `output_col`, and its `vote_share`."""
        votes = col("votes")
        share = try_divide(
            array_max(votes), aggregate(votes, lit(0.0), lambda acc, x: acc + x)
        )
        return df.withColumns(
            {output_col: self.winner(votes), "vote_share": share}
        ).drop("votes")

    def winner(self, votes: Column) -> Column:
        """Return the label with the most `votes` (the lowest on ties), or null without votes."""
        max_votes = array_max(votes)
        position = array_position(votes, max_votes).cast("int")
        return when(max_votes > 0, element_at(lit(self.labels), position))

    def votes(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `votes`, the class probabilities summed over the trees.

        An optional `voters` column (one boolean per tree) selects the trees that count. Scoring
        uses MLlib in the JVM, unless trees stop early, only some of a model's trees may vote, or
        the models would first have to be loaded. The last case preserves MLlib's summation order.
        """
        scored = with_vectors(df).withColumn("votes", lit([0.0] * len(self.labels)))
        result = scored.drop("features", "voters")
        has_voters = "voters" in df.columns
        has_model_per_tree = len(self.models) == self.settings.n_estimators
        is_partial = self.settings.stops_early or (
            has_voters and not has_model_per_tree
        )
        if is_partial or (self._is_outside_jvm and not has_voters):
            arrays = self.trees.broadcast(df.sparkSession)
            subtotals_at = [] if is_partial else self._first_trees[1:]
            score_batches = partial(
                _compute_tree_votes, arrays, self.settings, subtotals_at, result.columns
            )
            return scored.mapInArrow(score_batches, result.schema)
        summed = zip_with("votes", vector_to_array("rawPrediction"), lambda a, b: a + b)
        for i, model in enumerate(self.models):
            can_vote = col("voters")[i] if has_voters else lit(True)
            votes = when(can_vote, summed).otherwise(col("votes"))
            scored = (
                model.transform(scored)
                .withColumn("votes", votes)
                .select(scored.columns)
            )
        return scored.select(result.columns)

    @property
    def _first_trees(self) -> list[int]:
        return list(
            accumulate((model.getNumTrees for model in self.models[:-1]), initial=0)
        )

    @property
    def _is_outside_jvm(self) -> bool:
        return not any(isinstance(model, ForestModel) for model in self.models)


def _compute_feature_importances(nodes: DataFrame) -> DataFrame:
    splits = nodes.filter((col("left") >= 0) & (col("decrease") > 0))
    totals = checkpointed(
        splits.groupBy("tree_no").agg(deterministic_sum(col("decrease")).alias("total"))
    )
    importance = deterministic_sum(try_divide("decrease", "total")) / max(
        totals.count(), 1
    )
    # Safe to broadcast: the totals have one row per tree, regardless of input size.
    return (
        splits.join(broadcast(totals), "tree_no")
        .groupBy((col("feature") + 1).alias("feature_no"))
        .agg(importance.alias("importance"))
    )


def _compute_tree_votes(
    arrays: Broadcast,
    settings: ForestSettings,
    subtotals_at: list[int],
    keep: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trees = Trees(**arrays.value)
    terminal_nodes = trees.ends(settings.max_depth, settings.min_samples_split)
    for batch in slice_batches(batches):
        voters = (
            to_matrix(batch["voters"]).T if "voters" in batch.column_names else None
        )
        leaf_groups = np.split(
            terminal_nodes[trees.leaves(batch["features"])], subtotals_at
        )
        votes = from_matrix(sum(trees.votes(leaves, voters) for leaves in leaf_groups))
        yield pa.record_batch(
            {name: votes if name == "votes" else batch[name] for name in keep}
        )
