"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Follows Ugander and Backstrom (2013): each document proposes a move to the shard that holds most
of its neighbours, and quotas limit how many moves are accepted.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from straintrace.errors import InputError
from straintrace.execution import checkpointed, local_table, get_task_count
from straintrace.llm.columns import quoted_col, pack, unpack
from straintrace.operators.joins import lookup_join
from straintrace.rules import SEED

# Bounded because the driver computes a quota for every pair of shards.
MAX_SHARDS = 1000

ShardFlows = Mapping[tuple[int, int], int]


def build_group_links(docs: DataFrame, group: str, key: str = "doc_id") -> DataFrame:
    """Build `(src, dst)` links from each row to its group's minimum key, ignoring null groups."""
    members = docs.select(
        quoted_col(key).alias("src"), quoted_col(group).alias("group")
    )
    multi_row_groups = (
        members.groupBy("group")
        .agg(F.min("src").alias("dst"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    links = lookup_join(members, checkpointed(multi_row_groups), ["group"])
    return links.filter(col("src") != col("dst")).select("src", "dst")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    size: str | None = None,
    tolerance: float = 0.0,
    max_passes: int = 10,
) -> DataFrame:
    """Add zero-based `shard` and `slot` columns, balancing the total `size` across shards.

    No shard deviates from the mean by more than the largest row. Without a `size` column every row
    has weight 1, so row counts differ by at most one; null sizes and sizes below 1 also count as 1.
    `tolerance` is the fraction by which linked rows may overfill a shard, which helps when nearly
    all rows are linked.

    `links` holds `(src, dst)` key pairs to co-locate. Links are undirected and deduplicated;
    self-links and links to null or unknown keys are ignored. A row with a null or duplicate key is
    treated as unlinked but still gets a unique slot. A group larger than a shard fills one shard
    and overflows into others. Ties are broken by a seeded hash of the key. Existing `shard` and
    `slot` columns are replaced. Other columns of any size pass through without being inspected.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise InputError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    weight = greatest(quoted_col(size) if size else lit(1), lit(1)).cast("long")
    rows = pack(docs, node=quoted_col(key), weight=weight)
    node_weights = checkpointed(
        rows.groupBy("node").agg(
            F.sum("weight").alias("weight"), F.max("weight").alias("heaviest")
        )
    )
    is_duplicate = col("weight") > col("heaviest")
    total_weight, max_weight, has_duplicates = node_weights.agg(
        F.sum("weight"), F.max("heaviest"), bool_or(is_duplicate)
    ).first()
    target_loads = _split_evenly(total_weight or 0, n_shards)
    slack = (max_weight or 0) // 2 + int(tolerance * target_loads[0])

    unique_nodes = node_weights.filter(~is_duplicate).drop("heaviest")
    edges = _build_bidirectional_edges(links, unique_nodes)
    linked_nodes = checkpointed(
        unique_nodes.join(edges.select("node").distinct(), "node", "left_semi")
    )
    initial_loads = _split_evenly(
        linked_nodes.agg(F.sum("weight")).first()[0] or 0, n_shards
    )
    labels = _with_cumulative_weight(linked_nodes, [], []).select(
        "node", "weight", _shard_by_cumulative_weight(initial_loads).alias("shard")
    )
    labels = _propagate_labels(
        edges, checkpointed(labels), [load + slack for load in target_loads], max_passes
    )

    if has_duplicates:
        rows = _with_copy_numbers(rows, node_weights.filter(is_duplicate))
    rows_with_shard = lookup_join(rows, labels.drop("weight"), ["node"], "left")
    return _finalize_assignments(
        rows_with_shard,
        _remaining_capacity(labels, target_loads),
        sum(target_loads) - sum(initial_loads),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous slot range per file."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def compute_move_quotas(
    demand: ShardFlows, max_weights: ShardFlows, free_capacity: Sequence[int]
) -> ShardFlows:
    """Compute how much weight may move between each pair of shards, given their `free_capacity`.

    Opposing flows are swapped first. Nodes cannot be split, so the larger flow may underfill its
    quota; a swap reserves capacity only for that shortfall, which `max_weights` bounds. The
    remaining `demand` shares the free capacity of its target shard, smallest demand first.
    """
    quotas = dict.fromkeys(demand, 0)
    free_capacity = list(free_capacity)
    for (source, target), weight in sorted(demand.items()):
        reverse_pair = target, source
        if (weight, source) < (demand.get(reverse_pair, 0), target):
            shortfall = min(max_weights[reverse_pair] - 1, weight)
            if shortfall <= free_capacity[target]:
                free_capacity[target] -= shortfall
                quotas[source, target] = quotas[reverse_pair] = weight
    pending_counts = Counter(target for _, target in demand)
    for unmet_demand, (source, target) in sorted(
        (demand[pair] - quotas[pair], pair) for pair in demand
    ):
        allocation = min(
            unmet_demand, -(-free_capacity[target] // pending_counts[target])
        )
        quotas[source, target] += allocation
        free_capacity[target] -= allocation
        pending_counts[target] -= 1
    return {pair: weight for pair, weight in quotas.items() if weight}


def _build_bidirectional_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one edge in each direction for every distinct link with both endpoints in `nodes`."""
    edges = checkpointed(
        links.filter(col("src") != col("dst"))
        .select(
            least("src", "dst").alias("node"), greatest("src", "dst").alias("neighbour")
        )
        .distinct()
    )
    endpoints = edges.select(
        explode(array("node", "neighbour")).alias("node")
    ).distinct()
    unknown_nodes = checkpointed(endpoints.join(nodes, "node", "left_anti"))
    for endpoint_col in ("neighbour", "node"):
        edges = lookup_join(
            edges, unknown_nodes.toDF(endpoint_col), [endpoint_col], "left_anti"
        )
    edges = checkpointed(edges)
    return edges.union(edges.select("neighbour", "node"))


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, capacity: Sequence[int], max_passes: int
) -> DataFrame:
    """Propagate shard labels until two consecutive passes move no node, up to `max_passes`."""
    stalled = False
    for pass_index in range(max_passes):
        proposals = checkpointed(
            _propose_moves(edges, labels, follow_lower=pass_index % 2 == 0)
        )
        flow_stats = (
            proposals.groupBy("shard", "target")
            .agg(F.sum("weight"), F.max("weight"))
            .collect()
        )
        demand, max_weights = (
            {row[:2]: row[column] for row in flow_stats} for column in (2, 3)
        )
        quotas = flow_stats and compute_move_quotas(
            demand, max_weights, _remaining_capacity(labels, capacity)
        )
        moves = (
            _filter_moves_by_quota(proposals, quotas) if quotas else proposals.limit(0)
        )
        if not moves.isEmpty():
            labels_with_target = labels.join(
                moves.select("node", "target"), "node", "left"
            )
            labels = checkpointed(
                labels_with_target.select(
                    "node", "weight", coalesce("target", "shard").alias("shard")
                )
            )
            stalled = False
        elif stalled:
            break
        else:
            stalled = True
    return labels


def _propose_moves(
    edges: DataFrame, labels: DataFrame, follow_lower: bool
) -> DataFrame:
    """Return the nodes whose move would reduce the edge cut, with the best `target` and its `gain`.

    Passes alternate between following lower-key and higher-key neighbours, which prevents two
    neighbours from simply swapping shards.
    """
    can_follow = (col("neighbour") < col("node")) == follow_lower
    votes = (
        lookup_join(
            edges, labels.drop("weight").toDF("neighbour", "target"), ["neighbour"]
        )
        .groupBy("node", "target")
        .agg(count("*").alias("votes"), bool_or(can_follow).alias("led"))
    )
    is_current_shard = col("target") == col("shard")
    candidate = struct("votes", xxhash64("node", "target", lit(SEED)), "target")
    return (
        votes.join(labels, "node")
        .groupBy("node", "weight", "shard")
        .agg(
            F.sum(when(is_current_shard, col("votes")).otherwise(0)).alias("at_home"),
            F.max(when(~is_current_shard & col("led"), candidate)).alias("best"),
        )
        .withColumn("gain", col("best.votes") - col("at_home"))
        .filter(col("gain") > 0)
        .select("node", "weight", "shard", "best.target", "gain")
    )


def _filter_moves_by_quota(proposals: DataFrame, quotas: ShardFlows) -> DataFrame:
    """Return the proposed moves that fit their shard pair's quota, prioritized by gain."""
    quotas_df = local_table(
        proposals.sparkSession,
        ((*pair, weight) for pair, weight in quotas.items()),
        "shard int, target int, quota long",
    )
    eligible_moves = proposals.join(broadcast(quotas_df), ["shard", "target"]).filter(
        "weight <= quota"
    )
    ranked_moves = _with_cumulative_weight(
        eligible_moves, ["shard", "target"], [-col("gain")]
    )
    return checkpointed(
        ranked_moves.filter(col("ahead") + col("weight") <= col("quota"))
    )


def _with_copy_numbers(rows: DataFrame, duplicate_nodes: DataFrame) -> DataFrame:
    """Add `copy`, a unique ID for each row of `duplicate_nodes` and null for all other rows.

    The numbered rows are checkpointed so that their IDs are stable across reads.
    """
    keyed_rows, duplicate_nodes = (
        df.withColumn("key", struct("node")) for df in (rows, duplicate_nodes)
    )
    duplicate_rows, unique_rows = (
        lookup_join(keyed_rows, duplicate_nodes.select("key"), ["key"], how).drop("key")
        for how in ("left_semi", "left_anti")
    )
    numbered_rows = checkpointed(
        duplicate_rows.withColumn("copy", monotonically_increasing_id())
    )
    return numbered_rows.unionByName(unique_rows, allowMissingColumns=True)


def _finalize_assignments(
    rows: DataFrame, free_capacity: Sequence[int], unlinked_weight: int
) -> DataFrame:
    """Fill free capacity with unlinked rows and return the original rows with shard and slot."""
    boundaries = [
        end * unlinked_weight // max(sum(free_capacity), 1)
        for end in accumulate(free_capacity, initial=0)
    ]
    is_unlinked = col("shard") < 0
    unlinked_shard = _shard_by_cumulative_weight(
        [end - start for start, end in pairwise(boundaries)]
    )
    assigned_rows = _with_cumulative_weight(
        rows.fillna({"shard": -1}), ["shard"], []
    ).withColumns(
        {
            "late": is_unlinked,
            "shard": when(is_unlinked, unlinked_shard).otherwise(col("shard")),
        }
    )
    # A shard's unlinked rows have contiguous positions, so one offset puts them after its linked rows.
    unlinked_position = when(col("late"), col("place"))
    slot_offset = count_if(~col("late")) - F.min(unlinked_position)
    offsets_by_shard = dict(assigned_rows.groupBy("shard").agg(slot_offset).collect())
    offset_array = lit(
        [offsets_by_shard.get(shard) or 0 for shard in range(len(free_capacity))]
    )
    slot = coalesce(unlinked_position + offset_array[col("shard")], "place")
    return unpack(assigned_rows, {"shard": col("shard"), "slot": slot})


def _split_evenly(total: int, n_shards: int) -> list[int]:
    return [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]


def _remaining_capacity(labels: DataFrame, capacity: Sequence[int]) -> list[int]:
    loads = dict(labels.groupBy("shard").sum("weight").collect())
    return [max(limit - loads.get(shard, 0), 0) for shard, limit in enumerate(capacity)]


def _shard_by_cumulative_weight(loads: Sequence[int]) -> Column:
    """Return the shard whose cumulative range of `loads` contains the row's weight midpoint."""
    boundaries = lit(list(accumulate(loads[:-1]))).cast("array<long>")
    return F.size(
        F.filter(boundaries, lambda end: end <= col("ahead") + shiftright("weight", 1))
    )


def _with_cumulative_weight(
    nodes: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's position in its group (`place`) and the total preceding weight (`ahead`).

    Rows are sorted by `order_by`, then pseudo-randomly. Each group is bucketed by a hash of the
    node, and of `copy` if present, and the buckets are summed independently. Only the bucket totals
    go to a single task, which computes each bucket's offsets.
    """

    def exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    row_hash = xxhash64("node", lit(SEED), *{"copy"}.intersection(nodes.columns))
    bucket = struct(*order_by, pmod(row_hash, 4 * get_task_count(nodes.sparkSession)))
    bucketed_nodes = nodes.withColumn("cell", bucket)
    group_window = Window.partitionBy(*group_cols or [lit(0)]).orderBy("cell")
    bucket_window = Window.partitionBy(*group_cols, "cell").orderBy(
        row_hash, "node", "weight"
    )
    offsets = (
        bucketed_nodes.groupBy(*group_cols, "cell")
        .agg(count("*").alias("place"), F.sum("weight").alias("ahead"))
        .withColumns(
            {
                name: exclusive_cumsum(col(name), group_window)
                for name in ("place", "ahead")
            }
        )
    )
    return lookup_join(
        bucketed_nodes, checkpointed(offsets), [*group_cols, "cell"]
    ).select(
        *nodes.columns,
        (col("place") + exclusive_cumsum(lit(1), bucket_window)).alias("place"),
        (col("ahead") + exclusive_cumsum(col("weight"), bucket_window)).alias("ahead"),
    )
