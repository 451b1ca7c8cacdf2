"""Approximate nearest neighbour search by cosine similarity, with a vantage-point tree per shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from straintrace.errors import InputError
from straintrace.execution import checkpointed, get_task_count
from straintrace.llm.columns import quoted_col
from straintrace.llm.vp_tree import TreeSearch, VantageTree
from straintrace.operators.ranking import top_per_group
from straintrace.rules import SEED

# Vector components per shard or query block: 16,384 vectors of 64 dimensions.
COMPONENTS_PER_GROUP = 1 << 20
# Keeps recall near 0.99 even on low-rank vectors, where pruning is most aggressive.
RELAXATION = 2.0


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index of all valid vectors, stored as `dimensions, shard, tree` rows."""

    trees: DataFrame
    n_shards: int


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_components: int = COMPONENTS_PER_GROUP,
) -> VectorIndex:
    """Hash-partition the vectors into shards by their integer key and build a tree per shard.

    Hashing the key spreads duplicate vectors across shards. Rows with a null key are dropped, as are
    vectors that are null, empty, zero or contain a null or non-finite component. Rows are deduplicated
    by key and vector length, keeping the first vector in sort order. Other columns are ignored.
    """
    sharded, n_shards = _assign_hash_groups(
        _filter_valid_vectors(vectors, key, vector), "shard", shard_components
    )

    def build_tree(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tree = VantageTree.build(
            *_to_deduplicated_matrix(table["id"], table["vector"].combine_chunks()),
            SEED
        )
        return pa.table(
            {
                "dimensions": [group_key[0]],
                "shard": [group_key[1]],
                "tree": [tree.to_bytes()],
            }
        )

    trees = sharded.groupBy("dimensions", "shard").applyInArrow(
        build_tree, "dimensions int, shard int, tree binary"
    )
    return VectorIndex(checkpointed(trees), n_shards)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = RELAXATION,
    key: str = "vec_id",
    vector: str = "embedding",
    block_components: int = COMPONENTS_PER_GROUP,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query as `query_id, rank, vec_id, score`.

    `score` is the exact cosine similarity, with ties broken by the lower key. A query never matches
    its own key or a vector of another length; invalid and duplicate rows are handled as in
    `build_index`. A `relaxation` of 1 gives an exact search. Larger values prune more and return
    neighbours at most `relaxation` times as distant as the true ones; tune it with `compute_recall`.

    Each task deserializes a tree once and streams query blocks through it. Trees are replicated
    only when there are too few shards to keep the cluster busy.
    """
    if k < 1 or relaxation < 1:
        raise InputError("k and the relaxation factor must be 1 or more")
    valid_queries, n_blocks = _assign_hash_groups(
        _filter_valid_vectors(queries, key, vector), "block", block_components
    )
    query_blocks = valid_queries.groupBy("dimensions", "block").agg(
        collect_list(struct("id", "vector")).alias("queries")
    )
    n_tasks = get_task_count(queries.sparkSession)
    partition_cols = ["dimensions", "shard", "lane"]
    n_replicas = min(-(-n_tasks // index.n_shards), n_blocks)
    trees = index.trees.withColumn("lane", _explode_range(n_replicas))
    query_blocks = query_blocks.withColumn("lane", col("block") % n_replicas)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = tree_key = None
        for batch in batches:
            for partition_key, serialized_tree, query_block in zip(
                *batch.columns, strict=True
            ):
                if serialized_tree.is_valid:
                    tree = VantageTree.from_bytes(serialized_tree.as_py())
                    tree_key = partition_key
                elif partition_key == tree_key:
                    query_arrays = _to_deduplicated_matrix(
                        *query_block.values.flatten()
                    )
                    results = TreeSearch(tree, *query_arrays, k, relaxation).run()
                    yield pa.record_batch(
                        list(results), ["query_id", "vec_id", "score"]
                    )

    candidates = (
        query_blocks.withColumn("shard", _explode_range(index.n_shards))
        .unionByName(trees, allowMissingColumns=True)
        .repartition(n_tasks, *partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("block"))
        .select(struct(*partition_cols).alias("lane"), "tree", "queries")
        .mapInArrow(search_partition, "query_id long, vec_id long, score double")
    )
    ranked = top_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    values = quoted_col(vector)
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists(values, lambda x: x != 0)
    return vectors.filter(quoted_col(key).isNotNull() & is_finite & is_nonzero).select(
        quoted_col(key).cast("long").alias("id"),
        values.alias("vector"),
        size(values).alias("dimensions"),
    )


def _assign_hash_groups(
    vectors: DataFrame, group_col: str, components_per_group: int
) -> tuple[DataFrame, int]:
    """Return the rows with a hash-based group id in `group_col`, and the number of groups."""
    total_components = vectors.agg(F.sum("dimensions")).first()[0] or 1
    n_groups = -(-total_components // components_per_group)
    return (
        vectors.withColumn(group_col, pmod(xxhash64("id"), n_groups).cast("int")),
        n_groups,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_deduplicated_matrix(
    ids: pa.Array, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids in ascending order and the first vector in sort order for each."""
    ids = ids.to_numpy()
    matrix = vectors.flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort((*matrix.T[::-1], ids))
    unique_ids, first_idx = np.unique(ids[order], return_index=True)
    return unique_ids, matrix[order[first_idx]]
