"""Distributed selection of the k-th smallest key, without a global sort.

Each partition reports the median of its remaining keys. The median of these medians, weighted by
key count, has at least a quarter of all remaining keys on either side (Saukas and Song, 1998).
Using it as the pivot discards at least that fraction in every pass, and usually half.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from straintrace.errors import InputError
from straintrace.execution import checkpointed

KEYS_PER_PARTITION = 2_000_000
# Checkpoint the remaining keys again once they fall below this fraction of the keys being scanned.
REWRITE_FRACTION = 1 / 8

_BELOW, _EQUAL, _ABOVE = -1, 0, 1


@dataclass(frozen=True)
class Cutoff:
    """The selected `key` and the number of candidate keys `remaining` before each pass."""

    key: Row
    remaining: list[int]


def select_key_by_rank(keys: DataFrame, rank: int) -> Cutoff:
    """Select the `rank`-th smallest row of `keys`. Ranks are 1-based and include duplicates.

    Rows are compared column by column, nulls first. Columns must be integers or strings.
    """
    n_keys = n_checkpointed = keys.count()
    if not 1 <= rank <= n_keys:
        raise InputError(f"there is no rank {rank} among {n_keys} keys")
    key = col("key")
    checkpointed_keys = _laid_out(keys.select(struct("*").alias("key")), n_keys)
    medians = _collect_partition_medians(checkpointed_keys, lit(_EQUAL))
    bounds = {}
    remaining_counts = []
    while True:
        remaining_counts.append(n_keys)
        candidates = checkpointed_keys.filter(
            bounds.get(_BELOW, lit(True)) & bounds.get(_ABOVE, lit(True))
        )
        if (
            n_checkpointed > KEYS_PER_PARTITION
            and n_keys < REWRITE_FRACTION * n_checkpointed
        ):
            checkpointed_keys = candidates = _laid_out(candidates, n_keys)
            n_checkpointed = n_keys
        pivot = _weighted_median(medians)
        pivot_literal = as_literal(pivot, keys.schema)
        side_of_key = (
            when(key < pivot_literal, _BELOW)
            .when(key > pivot_literal, _ABOVE)
            .otherwise(_EQUAL)
        )
        side_medians = _collect_partition_medians(candidates, side_of_key)
        n_below, n_above = (
            sum(m.n for m in side_medians if m.side == side)
            for side in (_BELOW, _ABOVE)
        )
        if n_below < rank <= n_keys - n_above:
            return Cutoff(pivot, remaining_counts)
        if rank <= n_below:
            side, n_keys = _BELOW, n_below
        else:
            side, rank, n_keys = _ABOVE, rank - (n_keys - n_above), n_above
        bounds[side] = side_of_key == side
        medians = [median for median in side_medians if median.side == side]


def as_literal(key: Row, schema: StructType) -> Column:
    """Convert `key` to a struct literal that is comparable with structs of type `schema`."""
    return struct(*map(lit, key)).cast(schema.toNullable())


def _laid_out(keys: DataFrame, n_keys: int) -> DataFrame:
    """Checkpoint `keys` in balanced, size-bounded partitions, each sorted for median lookup."""
    parallelism = keys.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(ceil(n_keys / KEYS_PER_PARTITION), min(parallelism, n_keys))
    return checkpointed(keys.repartition(n_partitions).sortWithinPartitions("key"))


def _collect_partition_medians(keys: DataFrame, side: Column) -> list[Row]:
    """Collect the median key and key count per partition and pivot side, as `(key, side, n)`.

    A single pass both counts the keys on each side and provides the medians for the next pivot,
    whichever side is retained.
    """
    keys_with_side = keys.select("key", side.alias("side"))
    return keys_with_side.mapInArrow(
        _compute_side_medians, f"{keys_with_side.schema.toDDL()}, n bigint"
    ).collect()


def _compute_side_medians(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if partition := list(batches):
        table = pa.Table.from_batches(partition)
        _, first_indices, counts = np.unique(
            table["side"], return_index=True, return_counts=True
        )
        yield from table.take(first_indices + counts // 2).append_column(
            "n", pa.array(counts)
        ).to_batches()


def _weighted_median(medians: Sequence[Row]) -> Row:
    sorted_medians = sorted(
        medians, key=lambda median: [(value is not None, value) for value in median.key]
    )
    cumulative_counts = list(accumulate(median.n for median in sorted_medians))
    return sorted_medians[
        np.searchsorted(cumulative_counts, cumulative_counts[-1] / 2)
    ].key
