"""Lookup joins that handle data skew by broadcasting or by salting hot keys."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    spark_partition_id,
    struct,
    unwrap_udt,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType, StructField

from straintrace.execution import checkpointed
from straintrace.rules import SEED

BROADCAST_BYTES = 128 << 20
ROWS_PER_SALT = 1_000_000
PROBE_FRACTION = 0.001
MAX_HOT_KEYS = 10_000

_BYTES_PER_ENTRY = 48
_BYTES_PER_CELL = 12


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table; `how` is inner, left, left_semi or left_anti.

    Unless `n_bytes` is given, the lookup is scanned first to get its size, so checkpoint it if it
    is expensive to compute. A small lookup is broadcast to avoid shuffling `rows`. A large one
    uses a salted shuffle join, with each hot key salted in proportion to its row count.
    """
    if can_broadcast(size_in_bytes(lookup) if n_bytes is None else n_bytes):
        return rows.join(broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, list(keys), how)


def can_broadcast(n_bytes: int) -> bool:
    """Return whether a size from `size_in_bytes` is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES


def size_in_bytes(df: DataFrame) -> int:
    """Scan `df` to estimate its size as a hash table, since planner estimates can be inaccurate."""

    def estimate_field_size(field: StructField) -> Column:
        if isinstance(field.dataType, VectorUDT):
            return _BYTES_PER_ENTRY + _BYTES_PER_CELL * size(
                unwrap_udt(field.name)["values"]
            )
        return octet_length(col(field.name).cast("string"))

    fixed_size = lit(_BYTES_PER_ENTRY + 8 * len(df.columns))
    variable_sizes = (
        coalesce(estimate_field_size(field), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    )
    return df.agg(F.sum(sum(variable_sizes, fixed_size))).first()[0] or 0


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Sampling only affects partitioning: an undetected hot key still joins correctly with salt 0.
    hot_keys = checkpointed(
        rows.select(*keys)
        .sample(fraction=PROBE_FRACTION, seed=SEED)
        .groupBy(*keys)
        .agg(ceil(count("*") / (PROBE_FRACTION * ROWS_PER_SALT)).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    # Include the partition id in the hash so that duplicate rows can get different salts.
    salted_rows = rows.join(broadcast(hot_keys), keys, "left").withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), *hashable_cols), n_salts)
    )
    salted_lookup = lookup.join(broadcast(hot_keys), keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(salted_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_group_values(
    rows: DataFrame, group_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `group_values` to `rows` on `keys`. The join is null-safe, consistent with `groupBy`."""
    group_key = struct(*keys)
    return lookup_join(
        rows.withColumn("_group", group_key),
        group_values.withColumn("_group", group_key).drop(*keys),
        ["_group"],
    ).drop("_group")
