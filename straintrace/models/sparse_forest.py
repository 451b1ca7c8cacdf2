"""Sparse random forest training for large cohorts, with one Spark job per tree depth.

MLlib builds and shuffles a dense bin-by-class histogram for every node and sampled feature, which
is almost all zeros for k-mer data. Here each task counts only the non-zero entries of its rows. The
histograms are shuffled by tree and merged, and only the selected splits are collected to the
driver. The result is saved as a standard MLlib forest.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from straintrace.execution import checkpointed, local_table, temporary_dir
from straintrace.functions.arrays import (
    flatten_lists,
    from_matrix,
    slice_batches,
    owner_rows,
    to_matrix,
)
from straintrace.functions.sparse import SparseRows
from straintrace.models.binning import Levels
from straintrace.models.blocks import TreeBlock
from straintrace.models.mllib import ForestModel
from straintrace.models.tallies import (
    Bins,
    sum_by_key,
    find_best_splits,
    compute_bootstrap_counts,
)
from straintrace.sources import files

_BINNED_SCHEMA = "sample_hash bigint, label_no int, bins array<int>"
_HISTOGRAM_SCHEMA = "tree int, keys binary, counts binary"
_SPLITS_SCHEMA = "tree int, cut bigint, gain double, totals array<bigint>, apart array<bigint>, no bigint"
_MLLIB_PACKAGE = "org.apache.spark.ml.classification"
_UNREACHABLE_INDEX = np.iinfo(np.int32).max
# Small enough to fit in the CPU cache.
_RANDOM_KEYS_PER_BATCH = 16_000


@dataclass(frozen=True, eq=False)
class BinnedRows:
    """Training `rows` encoded as the `bins` of their non-zero entries, with class `weights`."""

    rows: DataFrame
    bins: Bins
    weights: np.ndarray
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, levels: Levels, weights: list[float], width: int
    ) -> "BinnedRows":
        """Encode `sample_id, label_no, features` rows that are already quantized to `levels`."""
        bins = Bins.of(levels)

        def encode_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                entries = SparseRows.of_vectors(batch["features"])
                level = np.searchsorted(
                    levels.limits, entries.columns + 1j * entries.values
                )
                offsets = np.searchsorted(entries.rows, np.arange(len(batch) + 1))
                bin_lists = pa.ListArray.from_arrays(
                    offsets, bins.of_level[level].astype(np.int32)
                )
                yield batch.drop_columns("features").append_column("bins", bin_lists)

        keys = xxhash64("sample_id").alias("sample_hash"), col("label_no").cast("int")
        binned = checkpointed(
            df.select(*keys, "features").mapInArrow(encode_bins, _BINNED_SCHEMA)
        )
        return cls(binned, bins, np.array(weights), width)

    def grow(self, block: TreeBlock) -> "SparseForest":
        """Fit the trees of `block`, each on its own bootstrap sample of all rows."""
        layers = [
            _create_leaf_layer(
                np.arange(block.n_trees), np.zeros((block.n_trees, len(self.weights)))
            )
        ]
        is_open = np.ones(block.n_trees, bool)
        while is_open.any():
            parents, idx = layers[-1], np.flatnonzero(is_open)
            splits = self._splits(block, layers, is_open)
            # With very few rows a bootstrap sample can be empty, in which case its tree has no vote.
            idx = idx[np.isin(parents["tree"][idx], splits["tree"])]
            parents["counts"][idx] = to_matrix(splits["totals"]).reshape(
                -1, len(self.weights)
            )
            is_split = (splits["cut"].to_numpy() >= 0) & (block.max_depth > 0)
            splits = splits.filter(is_split)
            idx = idx[is_split]
            split_bin = splits["cut"].to_numpy()
            outer = to_matrix(splits["apart"]).reshape(-1, len(self.weights))
            inner = parents["counts"][idx] - outer
            rank = self.bins.rank[split_bin]
            n_nodes = sum(len(layer["tree"]) for layer in layers)
            parents["left"][idx] = n_nodes + 2 * np.arange(len(idx))
            parents["feature"][idx], parents["gain"][idx] = (
                self.bins.feature[split_bin],
                splits["gain"],
            )
            parents["rank"][idx] = rank - (rank > 0)
            parents["threshold"][idx] = self.bins.threshold[split_bin]
            children = np.where(
                rank[:, None] > 0, np.hstack([inner, outer]), np.hstack([outer, inner])
            )
            counts = children.reshape(-1, len(self.weights))
            is_open = ((counts > 0).sum(axis=1) > 1) & (len(layers) < block.max_depth)
            layers.append(
                _create_leaf_layer(np.repeat(parents["tree"][idx], 2), counts)
            )
        return SparseForest(_build_node_table(layers, self.weights), block, self.width)

    def _splits(
        self, block: TreeBlock, layers: list[dict], is_open: np.ndarray
    ) -> pa.Table:
        """Return the best split for each open node in the last layer, in node order."""
        bins = self.bins
        weights = self.weights
        spark = self.rows.sparkSession

        def select_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys = counts = np.zeros(0, np.int64)
            for batch in batches:
                unpacked = (_unpack_int64(batch[name]) for name in ("keys", "counts"))
                tree = batch["tree"][0]
                keys, counts = sum_by_key(*map(np.append, (keys, counts), unpacked))
            split_bins, gains, *class_counts = find_best_splits(
                keys, counts, bins, weights, block.min_samples_leaf
            )
            columns = (
                pa.repeat(tree, len(split_bins)),
                split_bins,
                gains,
                *map(from_matrix, class_counts),
            )
            names = ["tree", "cut", "gain", "totals", "apart", "no"]
            yield pa.record_batch([*columns, np.arange(len(split_bins))], names)

        paths = {
            name: _concat_layers(layers, name) for name in ("left", "feature", "rank")
        }
        paths["open"] = len(paths["left"]) - len(is_open) + np.flatnonzero(is_open)
        paths = spark.sparkContext.broadcast(
            paths | {"tree": layers[-1]["tree"][is_open]}
        )
        histogram_fn = partial(
            _build_histograms,
            paths,
            len(layers) - 1,
            block,
            bins,
            len(weights),
            self.width,
        )
        histograms = self.rows.mapInArrow(histogram_fn, _HISTOGRAM_SCHEMA)
        splits = (
            histograms.groupBy("tree")
            .applyInArrow(select_splits, _SPLITS_SCHEMA)
            .toArrow()
        )
        paths.destroy()
        return splits.sort_by([("tree", "ascending"), ("no", "ascending")])


@dataclass(frozen=True, eq=False)
class SparseForest:
    """A proxy for an MLlib model that loads its fitted `nodes` into the JVM only when needed."""

    nodes: pa.Table
    block: TreeBlock
    width: int

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return self.block.n_trees

    @property
    def featureImportances(self) -> Vector:
        """Each feature's normalized impurity decrease, averaged over the trees."""
        return self._loaded.featureImportances

    def transform(self, df: DataFrame) -> DataFrame:
        """Add MLlib's prediction columns to `df`."""
        return self._loaded.transform(df)

    def save(self, path: str) -> None:
        """Write the forest to a new folder in MLlib's model format."""
        spark, block = SparkSession.active(), self.block
        n_classes = len(self.nodes["nodeData"][0]["impurityStats"])
        tree_params = {
            "maxDepth": block.max_depth,
            "minInstancesPerNode": block.min_samples_leaf,
        }
        tree_params |= {
            "maxBins": block.max_bins,
            "seed": block.seed,
            "impurity": "gini",
        }

        def build_metadata(model_type: str, uid: str, **params: int | str) -> str:
            metadata = {
                "class": f"{_MLLIB_PACKAGE}.{model_type}ClassificationModel",
                "uid": uid,
                "timestamp": 0,
            }
            metadata |= {"sparkVersion": spark.version, "numTrees": block.n_trees}
            metadata |= {"numFeatures": self.width, "numClasses": n_classes}
            return json.dumps(
                metadata | {"paramMap": tree_params | params, "defaultParamMap": {}}
            )

        tree_metadata = build_metadata("DecisionTree", "tree")
        tree_rows = ((i, tree_metadata, 1.0) for i in range(block.n_trees))
        trees_df = local_table(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        trees_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(self.nodes).write.parquet(f"{path}/data")
        forest_params = {
            "numTrees": block.n_trees,
            "featureSubsetStrategy": block.max_features,
        }
        forest_metadata = build_metadata("RandomForest", "forest", **forest_params)
        files.create_text(spark, f"{path}/metadata/part-00000", forest_metadata)

    @cached_property
    def _loaded(self) -> ForestModel:
        with temporary_dir(SparkSession.active(), "forest") as folder:
            self.save(f"{folder}/model")
            return ForestModel.load(f"{folder}/model")


def bootstrap_counts_column(seed: int, n_trees: int) -> Column:
    """Return the per-tree bootstrap counts that `BinnedRows` uses for each `sample_id`."""

    def compute_counts(hashes: pa.Array) -> pa.Array:
        counts = [
            compute_bootstrap_counts(hashes.to_numpy(), seed, i) for i in range(n_trees)
        ]
        return from_matrix(np.column_stack(counts))

    return arrow_udf(compute_counts, "array<tinyint>")(xxhash64("sample_id"))


def features_per_split(strategy: str, width: int) -> int:
    """Return the feature subset size for a named MLlib strategy, an integer or a fraction."""
    subset_sizes = {
        "sqrt": sqrt(width),
        "log2": log2(width),
        "onethird": width / 3,
        "all": width,
    }
    size = (subset_sizes | {"auto": sqrt(width)}).get(strategy.lower())
    if size is None:
        size = int(strategy) if strategy.isdigit() else float(strategy) * width
    return min(max(ceil(size), 1), width)


def _build_histograms(
    paths: Broadcast,
    depth: int,
    block: TreeBlock,
    bins: Bins,
    n_labels: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each tree's in-bag rows by open node, bin and label for one size-bounded partition."""
    if not (buffered := list(batches)):
        return
    rows = pa.Table.from_batches(buffered)
    nodes = paths.value
    hashes, labels = (rows[name].to_numpy() for name in ("sample_hash", "label_no"))
    entry_rows = owner_rows(rows["bins"])
    entry_bins = flatten_lists(rows["bins"])
    row_nnz = np.asarray(pc.list_value_length(rows["bins"]))
    feature = bins.feature[entry_bins]
    ranks = np.zeros(len(rows) * width, np.min_scalar_type(-block.max_bins))
    ranks[entry_rows * width + feature] = bins.rank[entry_bins]
    left = np.where(nodes["left"] < 0, np.arange(len(nodes["left"])), nodes["left"])
    column = nodes["feature"].clip(0).astype(np.int64)
    subset_size = features_per_split(block.max_features, width)
    open_idx = np.full(len(left), -1)
    open_idx[nodes["open"]] = _index_within_tree(nodes["tree"])
    arm_ends = np.searchsorted(bins.arm, np.arange(2 * width), "right")

    def find_candidate_entries(
        node: np.ndarray, subsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and bin of each non-zero entry in the feature subset of its row's node.

        Looks up the sampled features directly, or scans the non-zero entries if there are fewer.
        """
        active = np.flatnonzero(node >= 0)
        if len(active) * subset_size <= len(entry_rows):
            features = subsets[node[active]]
            rank = ranks.take(features + active[:, None] * width).ravel()
            nonzero = np.flatnonzero(rank != 0)
            arm = 2 * features.take(nonzero) + (rank[nonzero] > 0)
            return active[nonzero // subset_size], arm_ends[arm] - np.abs(rank[nonzero])
        # Rows outside any open node (-1) index the extra, all-False mask row.
        is_candidate = np.zeros((len(subsets) + 1, width), bool)
        np.put_along_axis(is_candidate[:-1], subsets, True, axis=1)
        entries = np.flatnonzero(
            is_candidate.take(np.repeat(node * width, row_nnz) + feature)
        )
        return entry_rows[entries], entry_bins[entries]

    for tree, n_open in zip(*np.unique(nodes["tree"], return_counts=True), strict=True):
        bag_counts = compute_bootstrap_counts(
            hashes, block.seed, block.first_tree + tree
        )
        in_bag = np.flatnonzero(bag_counts > 0)
        current = np.full(len(in_bag), tree)
        offsets = in_bag * width
        for _ in range(depth):
            current = left.take(current) + (
                ranks.take(column.take(current) + offsets) > nodes["rank"].take(current)
            )
        node = np.full(len(rows), -1)
        node[in_bag] = open_idx[current]
        seeds = [block.seed % 2**64, block.first_tree + tree, depth + 1]
        row, bin_idx = find_candidate_entries(
            node, _sample_features(seeds, n_open, subset_size, width)
        )
        active = np.flatnonzero(node >= 0)
        row = np.append(row, active)
        bin_idx = np.append(bin_idx, np.full(len(active), len(bins)))
        keys = np.repeat(
            bins.keys(node[row], bin_idx, labels[row], n_labels), bag_counts[row]
        )
        if len(keys):
            histogram = (
                [array.tobytes()] for array in np.unique(keys, return_counts=True)
            )
            yield pa.record_batch(
                [np.int32([tree]), *histogram], ["tree", "keys", "counts"]
            )


def _sample_features(
    seeds: list[int], n_nodes: int, subset_size: int, width: int
) -> np.ndarray:
    """Sample `subset_size` features per node by taking those with the smallest random keys."""
    rng = np.random.default_rng(seeds)
    chunk_size = ceil(_RANDOM_KEYS_PER_BATCH / width)
    subsets = np.empty((n_nodes, subset_size), np.int64)
    for chunk in np.split(subsets, range(chunk_size, n_nodes, chunk_size)):
        chunk[:] = np.argpartition(rng.random((len(chunk), width)), subset_size - 1)[
            :, :subset_size
        ]
    return subsets


def _index_within_tree(tree_ids: np.ndarray) -> np.ndarray:
    return np.arange(len(tree_ids)) - tree_ids.searchsorted(tree_ids)


def _unpack_int64(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)


def _create_leaf_layer(
    tree_ids: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Create a layer of unsplit nodes. A node's right child is stored at index `left + 1`."""
    defaults = {
        "left": np.int32(-1),
        "feature": np.int32(-1),
        "rank": np.int32(_UNREACHABLE_INDEX),
    }
    defaults |= {"threshold": 0.0, "gain": -1.0}
    layer = {name: np.full(len(tree_ids), value) for name, value in defaults.items()}
    return layer | {"tree": tree_ids, "counts": counts.astype(np.int64)}


def _concat_layers(layers: list[dict], name: str) -> np.ndarray:
    return np.concatenate([layer[name] for layer in layers])


def _build_node_table(layers: list[dict], weights: np.ndarray) -> pa.Table:
    """Build MLlib's node table, pruning sibling leaves with the same prediction as MLlib does."""
    tree, left, counts = (
        _concat_layers(layers, name) for name in ("tree", "left", "counts")
    )
    prediction = (counts * weights).argmax(axis=1)
    is_retained = np.ones(len(tree), bool)
    layer_ends = np.cumsum([len(layer["tree"]) for layer in layers])
    for layer in reversed(np.split(np.arange(len(tree)), layer_ends)):
        splits = layer[left[layer] >= 0]
        a, b = left[splits], left[splits] + 1
        can_prune = (left[a] < 0) & (left[b] < 0) & (prediction[a] == prediction[b])
        is_retained[a[can_prune]] = is_retained[b[can_prune]] = False
        left[splits[can_prune]] = -1
    retained, node_ids = np.flatnonzero(is_retained), np.zeros(len(tree), np.int32)
    retained = retained[np.argsort(tree[retained], kind="stable")]
    node_ids[retained] = _index_within_tree(tree[retained])
    names = ("feature", "threshold", "gain")
    feature, threshold, gain = (
        _concat_layers(layers, name)[retained] for name in names
    )
    weighted_counts = np.pad(
        counts[retained] * weights, [(0, 0), (0, max(2 - len(weights), 0))]
    )
    is_split = left[retained] >= 0
    total = weighted_counts.sum(axis=1, keepdims=True)
    probabilities = weighted_counts / np.where(total > 0, total, 1)
    thresholds = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(is_split)), threshold[is_split]
    )
    split = {
        "featureIndex": np.where(is_split, feature, -1),
        "leftCategoriesOrThreshold": thresholds,
        "numCategories": np.full(len(retained), -1, np.int32),
    }
    node = {
        "id": node_ids[retained],
        "prediction": prediction[retained].astype(float),
        "impurity": (probabilities * (1 - probabilities)).sum(axis=1),
        "impurityStats": from_matrix(weighted_counts),
        "rawCount": counts[retained].sum(axis=1),
        "gain": np.where(is_split, gain, -1.0),
        "leftChild": np.where(is_split, node_ids[left[retained]], -1),
        "rightChild": np.where(is_split, node_ids[left[retained] + 1], -1),
        "split": pa.record_batch(split).to_struct_array(),
    }
    node_data = pa.record_batch(node).to_struct_array()
    return pa.table({"treeID": tree[retained].astype(np.int32), "nodeData": node_data})
