"""Stratified splits, folds and random sampling with exact class counts.

Rows must have a unique `key` and a non-null `label`. Randomness comes from hashing the key with the
seed, so results are deterministic regardless of input order, partitioning or task retries.
Per-class lookup tables are broadcast; `class_sizes` enforces their size limit.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, create_map, explode, lit

from straintrace.errors import InputError
from straintrace.execution import (
    checkpointed,
    collect_bounded,
    local_table,
    get_task_count,
)
from straintrace.functions.numeric import random_bits, random_index
from straintrace.operators.joins import lookup_join
from straintrace.operators.ranking import with_row_number
from straintrace.operators.tiles import explode_range
from straintrace.rules import SEED

MAX_CLASSES = 10_000
HOLDOUT_PCTS = (30, 25, 20)
N_FOLDS = 5
DRAWS_PER_KEY = 10_000

ClassSizes = Mapping[str, int]


def class_sizes(df: DataFrame, label: str) -> dict[str, int]:
    """Return row counts per label, with labels sorted by code point.

    Fails if there are more than `MAX_CLASSES` classes; merge rare classes first.
    """
    sizes = dict(
        collect_bounded(df.groupBy(label).count(), MAX_CLASSES, f"classes of {label}")
    )
    if None in sizes:
        raise InputError(f"{sizes[None]} rows have no {label}")
    return dict(sorted(sizes.items()))


def explode_class_values(class_values: ClassSizes) -> Column:
    """Explode `class_values` into one `(label, value)` row per class."""
    class_map = create_map(
        *(lit(value) for pair in class_values.items() for value in pair)
    )
    return explode(class_map.cast("map<string, bigint>"))


def with_class_values(df: DataFrame, label: str, **lookups: ClassSizes) -> DataFrame:
    """Add a column per keyword argument, looked up by class. Unmatched classes are dropped."""
    classes = next(iter(lookups.values()))
    rows = [(name, *(lookup[name] for lookup in lookups.values())) for name in classes]
    schema = ", ".join([f"{label} string", *(f"{name} bigint" for name in lookups)])
    return df.join(broadcast(local_table(df.sparkSession, rows, schema)), label)


def class_weights(df: DataFrame, label: str, sizes: ClassSizes) -> DataFrame:
    """Add `class_size`, `class_share` and a `weight` that gives every class equal total weight."""
    total = sum(sizes.values())
    size = col("class_size")
    return with_class_values(df, label, class_size=sizes).withColumns(
        {"class_share": size / total, "weight": total / (len(sizes) * size)}
    )


def holdout_quotas(sizes: ClassSizes, holdout_pct: int) -> dict[str, int]:
    """Allocate `holdout_pct` of all rows, rounded up, across classes by largest remainder."""
    total = sum(sizes.values())
    n_holdout = -(-holdout_pct * total // 100)
    quotas = {name: n_holdout * size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(n_holdout * sizes[name] % total), name)
    )
    for name in by_remainder[: n_holdout - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def even_quotas(sizes: ClassSizes, limit: int) -> dict[str, int]:
    """Allocate at most `limit` rows across classes as evenly as their sizes allow."""
    if limit < len(sizes):
        raise InputError(f"{limit} rows cannot represent {len(sizes)} classes")
    quotas = {}
    for name in sorted(sizes, key=lambda name: (sizes[name], name)):
        quotas[name] = min(sizes[name], limit // (len(sizes) - len(quotas)))
        limit -= quotas[name]
    return {name: quotas[name] for name in sizes}


def stratified_sample(
    df: DataFrame,
    key: str,
    label: str,
    sizes: ClassSizes,
    quotas: ClassSizes,
    seed: int = SEED,
) -> DataFrame:
    """Sample each class's quota of rows without replacement."""
    if quotas == sizes:
        return df
    ranked = _with_random_class_rank(
        df.select(key, label), key, label, sizes, random_bits(seed, "quota", key)
    )
    sampled = with_class_values(ranked, label, quota=quotas).filter("place <= quota")
    return lookup_join(df, checkpointed(sampled.select(key)), [key], "left_semi")


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    holdout_pcts: Sequence[int] = HOLDOUT_PCTS,
    seed: int = SEED,
) -> DataFrame:
    """Return each row once per `holdout_pct`, with its class `quota` and a `held_out` flag."""
    sizes = class_sizes(df, label)
    quotas = local_table(
        df.sparkSession,
        [
            (pct, *quota)
            for pct in holdout_pcts
            for quota in holdout_quotas(sizes, pct).items()
        ],
        f"holdout_pct int, {label} string, quota bigint",
    )
    return (
        _with_random_class_rank(df, key, label, sizes, random_bits(seed, "split", key))
        .join(broadcast(quotas), label)
        .withColumn("held_out", col("place") <= col("quota"))
        .select("holdout_pct", *df.columns, "quota", "held_out")
    )


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign rows to stratified folds, adding `class_size` and `fold_no`.

    Assignment is round-robin and continues from one class to the next, so fold sizes differ by at
    most one row, both per class and overall.
    """
    sizes = class_sizes(df, label)
    class_offsets = dict(
        zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
    )
    ranked = _with_random_class_rank(
        df, key, label, sizes, random_bits(seed, "fold", key)
    )
    fold = (col("dealt") + col("place") - 1) % n_folds
    return with_class_values(
        ranked, label, class_size=sizes, dealt=class_offsets
    ).select(*df.columns, "class_size", fold.cast("int").alias("fold_no"))


def undersample(df: DataFrame, key: str, label: str, seed: int = SEED) -> DataFrame:
    """Undersample each class to the size of the smallest class, without replacement."""
    sizes = class_sizes(df, label)
    ranked = _with_random_class_rank(
        df, key, label, sizes, random_bits(seed, "undersample", key)
    )
    sampled = ranked.filter(col("place") <= min(sizes.values(), default=0))
    return with_class_values(sampled, label, class_size=sizes).withColumnRenamed(
        "place", "draw_no"
    )


def oversample(df: DataFrame, key: str, label: str, seed: int = SEED) -> DataFrame:
    """Oversample each class to the size of the largest class.

    `draw_no` numbers the original rows in key order, followed by the randomly sampled copies.
    """
    sizes = class_sizes(df, label)
    max_size = max(sizes.values(), default=0)
    originals = _with_class_rank(df, key, label, sizes, [key])
    n_copies = {
        name: max_size - size for name, size in sizes.items() if size < max_size
    }
    copies = with_class_values(
        sample_with_replacement(originals, label, sizes, n_copies, seed),
        label,
        size=sizes,
    )
    return originals.select(
        *df.columns, col("place").alias("draw_no"), lit(False).alias("is_copy")
    ).union(copies.select(*df.columns, col("size") + col("draw_no"), lit(True)))


def sample_with_replacement(
    ranked: DataFrame, label: str, sizes: ClassSizes, quotas: ClassSizes, seed: int
) -> DataFrame:
    """Sample each class's quota of rows with replacement, adding a 1-based `draw_no`.

    `place` in `ranked` must run from 1 to the class size. A tiny class may be sampled millions of
    times, so its rows are replicated across enough salts to avoid a skewed join.
    """
    spark = ranked.sparkSession
    n_salts = {
        name: ceil(n / sizes[name] / DRAWS_PER_KEY) for name, n in quotas.items()
    }
    draw_ids = spark.range(
        1, max(quotas.values(), default=0) + 1, numPartitions=get_task_count(spark)
    )
    class_draws = draw_ids.select(
        col("id").alias("draw_no"), explode_class_values(quotas).alias(label, "wanted")
    )
    rank = random_index(random_bits(seed, "draw", label, "draw_no"), col("size")) + 1
    draws = with_class_values(
        class_draws.filter(col("draw_no") <= col("wanted")),
        label,
        salts=n_salts,
        size=sizes,
    ).select(
        label,
        "draw_no",
        rank.alias("place"),
        (col("draw_no") % col("salts")).alias("salt"),
    )
    salted = with_class_values(ranked, label, salts=n_salts).withColumn(
        "salt", explode_range(col("salts"))
    )
    return draws.join(salted.hint("merge"), [label, "place", "salt"]).drop(
        "place", "salt", "salts"
    )


def _with_random_class_rank(
    df: DataFrame, key: str, label: str, sizes: ClassSizes, random_value: Column
) -> DataFrame:
    """Add `place`, each row's 1-based rank within its class, ordered by `random_value`."""
    return _with_class_rank(df, key, label, sizes, [random_value, key])


def _with_class_rank(
    df: DataFrame,
    key: str,
    label: str,
    sizes: ClassSizes,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the within-class rank as `place`. Only keys are ranked; other columns are joined back."""
    max_size = max(sizes.values(), default=0)
    ranked = with_row_number(df.select(key, label), [label], order, "place", max_size)
    if len(df.columns) > 2:
        ranked = lookup_join(df, checkpointed(ranked.drop(label)), [key])
    return ranked.select(*df.columns, "place")
