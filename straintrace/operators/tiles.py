"""Pairwise row comparison within groups, partitioned into tiles of bounded size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from straintrace.execution import checkpointed, get_task_count
from straintrace.operators.joins import lookup_join, size_in_bytes

BLOCK_ROWS = 32_768
BLOCK_CELLS = 2048 * 2048


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to `count` - 1. `count` must be positive."""
    return explode(sequence(lit(0), lit(count) - 1))


def hash_bucket(key: Column | str, n_buckets: Column | int) -> Column:
    """Hash `key` to a bucket ID from 0 to `n_buckets` - 1."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    key: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    cells_per_row: Column | int = 2048,
) -> DataFrame:
    """Apply `compare` to every pair of `left` and `right` blocks within each group.

    Rows are hashed by `key` into blocks, spreading a skewed group evenly across tasks. A block is
    limited to roughly `BLOCK_CELLS` cells (`cells_per_row` per row) and `BLOCK_ROWS` rows. Row
    pairs are materialized only inside `compare`, which returns the few relevant ones as `schema`.
    """

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        size_in_blocks = greatest(
            F.count("*") / BLOCK_ROWS, F.sum(lit(cells_per_row)) / BLOCK_CELLS
        )
        n_blocks = ceil(size_in_blocks).cast("int")
        return df.groupBy(*group_cols).agg(n_blocks.alias(f"_n_{side}"))

    block_counts = checkpointed(
        count_blocks(left, "left").join(count_blocks(right, "right"), [*group_cols])
    )
    n_bytes = size_in_bytes(block_counts)

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        tiled = (
            lookup_join(df, block_counts, group_cols, n_bytes=n_bytes)
            .withColumn(f"_{side}", hash_bucket(key, col(f"_n_{side}")))
            .withColumn(f"_{other_side}", explode_range(col(f"_n_{other_side}")))
        )
        # Re-alias the columns to avoid ambiguous references when both sides share a DataFrame.
        tiled = tiled.toDF(*tiled.columns)
        tile_cols = [*group_cols, "_left", "_right"]
        # Set the partition count explicitly: cost scales with row pairs, not input bytes.
        return tiled.repartition(get_task_count(df.sparkSession), *tile_cols).groupBy(
            *tile_cols
        )

    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            compare(left_rows, right_rows)
            if len(left_rows) and len(right_rows)
            else empty_table
        )

    tiles = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return tiles.applyInArrow(compare_tile, schema)
