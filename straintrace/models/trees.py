"""Load saved MLlib trees as a node table and score them with NumPy.

MLlib scores in the JVM, but always uses every tree at full depth. Reading the nodes directly
supports voting with a subset of trees and stopping traversal early.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, col, get, lit, transform

from straintrace.functions.arrays import (
    flatten_lists,
    from_matrix,
    owner_rows,
    to_matrix,
)
from straintrace.functions.numeric import ratio_or_zero
from straintrace.functions.sparse import SparseRows

# Trees per batch (sized to fit the CPU cache), and traversal steps between dropping finished rows.
_TREES_AT_ONCE, _STEPS_AT_ONCE = 16, 5
# The subset of MLlib's saved node schema that is read.
_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def read_tree_nodes(
    spark: SparkSession, model_dirs: Sequence[str], offsets: Sequence[int]
) -> DataFrame:
    """Read the tree nodes of the MLlib models saved in `model_dirs`.

    Returns `tree_no, node_no, feature, threshold, left, right, n_rows, decrease, shares`. Each
    model's trees are numbered from its entry in `offsets`, and each tree's nodes from 0 at the
    root. Leaves have `left` set to -1.
    """
    model_dfs = (
        spark.read.schema(_SAVED_NODE_SCHEMA)
        .parquet(f"{model_dir}/data")
        .withColumn("first", lit(offset))
        for model_dir, offset in zip(model_dirs, offsets, strict=True)
    )
    nodes = reduce(DataFrame.union, model_dfs).select("first", "treeID", "nodeData.*")
    weight = aggregate("impurityStats", lit(0.0), lambda acc, x: acc + x)
    class_probs = transform("impurityStats", lambda x: ratio_or_zero(x, col("weight")))
    return nodes.withColumn("weight", weight).select(
        (col("first") + col("treeID")).alias("tree_no"),
        col("id").alias("node_no"),
        col("split.featureIndex").alias("feature"),
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
            "threshold"
        ),
        col("leftChild").alias("left"),
        col("rightChild").alias("right"),
        col("rawCount").alias("n_rows"),
        (col("gain") * col("weight")).alias("decrease"),
        class_probs.alias("shares"),
    )


@dataclass(frozen=True, eq=False)
class Trees:
    """Tree nodes stored as arrays for scoring on executors.

    A leaf's child pointers refer to the leaf itself. `feature` is an index into `columns`.
    """

    roots: np.ndarray
    columns: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    n_rows: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, nodes: DataFrame) -> "Trees":
        """Collect the output of `read_tree_nodes` to the driver.

        The size is bounded: a tree has fewer than twice as many nodes as training rows.
        """
        return cls._of_table(nodes.drop("decrease").toArrow())

    @classmethod
    def of_unsaved(cls, models: Sequence[pa.Table], offsets: Sequence[int]) -> "Trees":
        """Build from in-memory node tables; equivalent to `of(read_tree_nodes(...))`."""
        tree_no = [
            model["treeID"].to_numpy() + offset
            for model, offset in zip(models, offsets, strict=True)
        ]
        nodes = pa.Table.from_struct_array(
            pa.concat_tables(models)["nodeData"]
        ).flatten()
        split_values = nodes["split.leftCategoriesOrThreshold"]
        threshold = np.zeros(len(nodes))
        threshold[owner_rows(split_values)] = flatten_lists(split_values)
        impurity_stats = to_matrix(nodes["impurityStats"])
        # Sum sequentially to match MLlib.
        weight = impurity_stats.cumsum(axis=1)[:, -1:]
        columns = {
            "tree_no": np.concatenate(tree_no),
            "node_no": nodes["id"],
            "feature": nodes["split.featureIndex"],
            "threshold": threshold,
            "left": nodes["leftChild"],
            "right": nodes["rightChild"],
            "n_rows": nodes["rawCount"],
            "shares": from_matrix(impurity_stats / np.where(weight > 0, weight, 1)),
        }
        return cls._of_table(pa.table(columns))

    @classmethod
    def _of_table(cls, table: pa.Table) -> "Trees":
        table = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        names = ("node_no", "feature", "threshold", "left", "right", "n_rows")
        node_no, feature, threshold, left, right, n_rows = (
            table[name].to_numpy() for name in names
        )
        node_idx = np.arange(len(table), dtype=np.int32)
        children = (
            np.where(left >= 0, node_idx - node_no + child, node_idx)
            for child in (left, right)
        )
        feature_mapping = np.unique(feature.clip(0), return_inverse=True)
        class_probs = to_matrix(table["shares"])
        return cls(
            node_idx[node_no == 0],
            *feature_mapping,
            threshold,
            *children,
            n_rows,
            class_probs,
        )

    def broadcast(self, spark: SparkSession) -> Broadcast[dict[str, np.ndarray]]:
        """Broadcast the fields as a dict, which executors can deserialize without this package."""
        return spark.sparkContext.broadcast(vars(self))

    def up_to_depth(self, max_depth: int) -> "Trees":
        """Prune to `max_depth`, merging sibling leaves with the same prediction as MLlib does."""
        left = self.left.copy()
        right = self.right.copy()
        prediction = self.shares.argmax(axis=1)
        levels = [self.roots]
        for _ in range(max_depth):
            splits = levels[-1][left[levels[-1]] != levels[-1]]
            levels.append(np.concatenate([left[splits], right[splits]]))
        for nodes in reversed(levels):
            a, b = left[nodes], right[nodes]
            mergeable = (
                (left[a] == a) & (left[b] == b) & (prediction[a] == prediction[b])
            )
            leaves = nodes if nodes is levels[-1] else nodes[mergeable]
            left[leaves] = right[leaves] = leaves
        return replace(self, left=left, right=right)

    def ballots(
        self,
        vectors: pa.Array,
        trees: np.ndarray | slice,
        max_depth: int,
        min_samples_split: int,
    ) -> np.ndarray:
        """Return class probabilities at each row's terminal node, shaped `[row, tree, class]`."""
        return self.shares[
            self.ends(max_depth, min_samples_split)[self.leaves(vectors, trees).T]
        ]

    def leaves(
        self, vectors: pa.Array, trees: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the index of the leaf each row reaches, shaped `[tree, row]`."""
        return self.walk(SparseRows.of_vectors(vectors).dense(self.columns), trees)

    def walk(
        self, features: np.ndarray, trees: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Compute `leaves` from a dense matrix holding only the `columns` the trees use."""
        row_offsets = np.arange(len(features)) * len(self.columns)
        roots = self.roots[trees]
        leaves = np.repeat(roots.astype(np.int64), len(row_offsets)).reshape(
            len(roots), len(row_offsets)
        )
        for batch_start in range(0, len(roots), _TREES_AT_ONCE):
            batch = leaves[batch_start : batch_start + _TREES_AT_ONCE].reshape(-1)
            active = np.arange(len(batch))
            nodes = batch
            offsets = np.resize(row_offsets, len(batch))
            while len(active):
                for _ in range(_STEPS_AT_ONCE):
                    values = features.take(offsets + self.feature.take(nodes))
                    nodes = self._children.take(
                        2 * nodes + (values <= self.threshold.take(nodes))
                    )
                batch[active], non_leaf = nodes, np.flatnonzero(
                    self.left.take(nodes) != nodes
                )
                active = active[non_leaf]
                nodes = nodes[non_leaf]
                offsets = offsets[non_leaf]
        return leaves

    def ends(
        self, max_depth: int, min_samples_split: int, pruned: "Trees | None" = None
    ) -> np.ndarray:
        """Map each node to the terminal node on its path from the root.

        Traversal stops early at `max_depth`, at a node with fewer than `min_samples_split` rows,
        or at a leaf of `pruned`.
        """
        terminals = np.arange(len(self.left))
        level = self.roots
        is_terminal = (self.n_rows < min_samples_split) | (
            (pruned or self).left == terminals
        )
        for depth in count():
            level = level[self.left[level] != level]
            if not len(level):
                return terminals
            stopped = level[
                is_terminal[level] | (terminals[level] != level) | (depth >= max_depth)
            ]
            terminals[self.left[stopped]] = terminals[self.right[stopped]] = terminals[
                stopped
            ]
            level = np.concatenate([self.left[level], self.right[level]])

    def votes(
        self, nodes: np.ndarray, tree_mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum class probabilities at `nodes[tree, row]` over all trees, or those in `tree_mask`."""
        votes = np.zeros((nodes.shape[1], self.shares.shape[1]))
        for tree_no, tree_nodes in enumerate(nodes):
            class_probs = self.shares.take(tree_nodes, axis=0)
            votes += (
                class_probs
                if tree_mask is None
                else class_probs * tree_mask[tree_no, :, None]
            )
        return votes

    @cached_property
    def _children(self) -> np.ndarray:
        return np.column_stack([self.right, self.left]).astype(np.int64).ravel()
