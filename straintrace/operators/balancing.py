"""Class balancing with SMOTE, random oversampling or undersampling."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    struct,
    when,
    zip_with,
)

from straintrace.errors import InputError
from straintrace.execution import (
    checkpointed,
    collect_bounded,
    local_table,
    map_concurrently,
    get_task_count,
)
from straintrace.functions.arrays import has_vectors
from straintrace.functions.numeric import random_bits, random_fraction
from straintrace.functions.sparse import SparseRows, map_vectors
from straintrace.operators.diversity import even_classes_score
from straintrace.operators.joins import lookup_join, can_broadcast, size_in_bytes
from straintrace.operators.neighbours import (
    N_NEIGHBOURS,
    approx_nearest_in_class,
    nearest_in_parts,
)
from straintrace.operators.ranking import with_row_number
from straintrace.operators.sampling import (
    MAX_CLASSES,
    ClassSizes,
    class_sizes,
    sample_with_replacement,
    oversample,
    undersample,
    with_class_values,
)
from straintrace.operators.tiles import hash_bucket
from straintrace.rules import SEED

logger = logging.getLogger(__name__)

# In order of preference.
STRATEGIES = ("smote", "oversample", "undersample")
# Approximate cap on the recipes collected into one row, however often a sample is drawn.
RECIPES_PER_BUNDLE = 1000

_COMPARISON = (
    "strategy string, feasible boolean, n_rows bigint, score double, chosen boolean"
)


def smote(
    samples: DataFrame,
    label: str,
    k: int = N_NEIGHBOURS,
    seed: int = SEED,
    exact_neighbours: bool = True,
) -> DataFrame:
    """Generate synthetic rows to bring each class up to the majority size (Chawla et al., 2002).

    Each row is interpolated by a random fraction `gap` from a random sample, `base_id`, to one of
    its `k` nearest neighbours, `neighbour_id`. Classes of `k` samples or fewer are logged and
    skipped.
    """
    sizes = class_sizes(samples, label)
    max_size = max(sizes.values(), default=0)
    if too_small := {
        name: size for name, size in sizes.items() if size <= k and size < max_size
    }:
        logger.warning("classes of %s too small to grow: %s", label, too_small)
    single_subset = samples.withColumn("parts", lit(1))
    graph = find_oversampling_neighbours(
        single_subset, label, {0: sizes}, k, exact_neighbours
    )
    vectors = samples.filter(col(label).isin(list(_compute_class_deficits(sizes, k))))
    vectors = vectors.select("sample_id", "features")
    pairs = _sample_synthetic_pairs(graph, label, sizes, k, seed)
    # A pair takes a few bytes but its vector takes thousands, so Spark would use too few tasks.
    pairs = pairs.repartition(get_task_count(samples.sparkSession), label, "draw_no")
    return _join_interpolated_features(
        pairs, "base_id", "neighbour_id", vectors, size_in_bytes(vectors)
    )


def find_oversampling_neighbours(
    samples: DataFrame,
    label: str,
    sizes_by_subset: dict[int, ClassSizes],
    k: int = N_NEIGHBOURS,
    exact: bool = True,
) -> DataFrame:
    """Find nearest neighbours per subset, only for the classes that SMOTE would oversample."""
    subset_masks, max_sizes = Counter(), Counter()
    for subset, sizes in sizes_by_subset.items():
        for name in _compute_class_deficits(sizes, k):
            subset_masks[name] |= 1 << subset
            max_sizes[name] = max(max_sizes[name], sizes[name])
    members = with_class_values(samples, label, growing=subset_masks)
    members = members.withColumn("parts", col("parts").bitwiseAND(col("growing")))
    if exact or not subset_masks:
        return nearest_in_parts(members.filter(col("parts") != 0), label, max_sizes, k)

    def find_approx_neighbours(subset: int) -> DataFrame:
        neighbours = approx_nearest_in_class(
            members.filter(is_in_subset(subset)), label, k
        )
        return neighbours.withColumn("part", lit(subset))

    return reduce(DataFrame.union, map(find_approx_neighbours, sizes_by_subset))


def is_in_subset(subset: int) -> Column:
    """Return whether the bit for `subset` is set in a row's `parts` bitmask."""
    return col("parts").bitwiseAND(1 << subset) != 0


def class_sizes_by_subset(samples: DataFrame, n_subsets: int) -> dict[int, ClassSizes]:
    """Compute `class_sizes` for each subset of `label, parts` rows."""
    counts = samples.groupBy("label").agg(
        *(count_if(is_in_subset(i)) for i in range(n_subsets))
    )
    classes = {
        name: sizes for name, *sizes in collect_bounded(counts, MAX_CLASSES, "classes")
    }
    if None in classes:
        raise InputError("some rows have no label")
    return {
        subset: {
            name: classes[name][subset]
            for name in sorted(classes)
            if classes[name][subset]
        }
        for subset in range(n_subsets)
    }


def compare_strategies(
    class_counts: DataFrame, group_cols: Sequence[str], k: int = N_NEIGHBOURS
) -> DataFrame:
    """Return `feasible, n_rows, score, chosen` per group and `strategy`, given class sizes `n`.

    The outcome depends only on the class sizes, so no strategy is actually run. All strategies
    equalize the classes and therefore tie on score, so the first feasible one is chosen.
    """
    class_stats = class_counts.groupBy(*group_cols).agg(
        count("*").alias("n_classes"),
        F.min("n").alias("smallest"),
        F.max("n").alias("largest"),
    )
    n_classes, min_size, max_size = map(col, ("n_classes", "smallest", "largest"))

    def is_feasible(name: Column) -> Column:
        lacks_neighbours = (name == "smote") & (min_size < max_size) & (min_size <= k)
        return (n_classes > 1) & ~lacks_neighbours

    strategies = lit(list(STRATEGIES))
    strategy = col("strategy")
    target_size = when(strategy == "undersample", min_size).otherwise(max_size)
    return class_stats.withColumn("strategy", explode(strategies)).select(
        *group_cols,
        strategy,
        is_feasible(strategy).alias("feasible"),
        when(is_feasible(strategy), n_classes * target_size).alias("n_rows"),
        when(is_feasible(strategy), even_classes_score(n_classes)).alias("score"),
        strategy.eqNullSafe(get(F.filter(strategies, is_feasible), 0)).alias("chosen"),
    )


@dataclass(frozen=True)
class BalancedDataset:
    """A balanced dataset stored as compact `recipes`, with feature vectors built on demand.

    A recipe is `sample_id, label, source_id, partner_id, gap`. Added rows get new ids, and
    `source_id` identifies the sample a row derives from. Synthetic rows are interpolated by the
    fraction `gap` from that sample to `partner_id`. `strategies` is the comparison used to choose
    the strategy, and `sizes_before` holds the class sizes before balancing.
    """

    recipes: DataFrame
    sizes: ClassSizes
    strategies: DataFrame
    vectors: DataFrame
    vector_bytes: int
    sizes_before: ClassSizes

    @property
    def n_rows(self) -> int:
        """The total row count across all classes."""
        return sum(self.sizes.values())

    def rows(self) -> DataFrame:
        """Return all rows with their feature vectors; see `built`."""
        return self.built(self.recipes)

    def built(self, recipes: DataFrame) -> DataFrame:
        """Build `sample_id, label, features, source_id, partner_id` for the given `recipes`."""
        if can_broadcast(self.vector_bytes):
            pairs = recipes.withColumn("end_id", coalesce("partner_id", "source_id"))
            rows = _join_interpolated_features(
                pairs, "source_id", "end_id", self.vectors, self.vector_bytes
            )
        else:
            rows = _with_interpolated_features(explode_bundles(self.bundled(recipes)))
        return rows.select("sample_id", "label", "features", "source_id", "partner_id")

    def bundled(self, recipes: DataFrame) -> DataFrame:
        """Group `recipes` by source and partner, and join their vectors as `start` and `end`.

        This shuffles a vector once per neighbour rather than once per derived row. `end` is null
        for recipes without a partner.
        """
        n_bundles = {
            name: ceil(size / self.sizes_before[name] / RECIPES_PER_BUNDLE)
            for name, size in self.sizes.items()
        }
        bundles = checkpointed(
            with_class_values(recipes, "label", n_bundles=n_bundles)
            .groupBy(
                "source_id", "partner_id", hash_bucket("sample_id", col("n_bundles"))
            )
            .agg(collect_list(struct(*recipes.columns)).alias("recipes"))
            .select("source_id", "partner_id", "recipes")
        )

        def with_vector(rows: DataFrame, key: str, name: str) -> DataFrame:
            return lookup_join(
                rows, self.vectors.toDF(key, name), [key], n_bytes=self.vector_bytes
            )

        has_partner = col("partner_id").isNotNull()
        joined = with_vector(bundles.filter(has_partner), "partner_id", "end")
        joined = joined.unionByName(
            bundles.filter(~has_partner), allowMissingColumns=True
        )
        return with_vector(joined, "source_id", "start").select(
            "recipes", "start", "end"
        )

    def few_built(self, recipes: DataFrame) -> DataFrame:
        """Run `built` on a bounded sample, filtering out unused vectors to avoid shuffling them."""
        if can_broadcast(self.vector_bytes):
            return self.built(recipes)
        recipes = checkpointed(recipes)
        parent_ids = recipes.select(
            explode(array("source_id", "partner_id")).alias("sample_id")
        )
        vectors = checkpointed(
            lookup_join(self.vectors, parent_ids, ["sample_id"], "left_semi")
        )
        return replace(
            self, vectors=vectors, vector_bytes=size_in_bytes(vectors)
        ).built(recipes)


@dataclass(frozen=True)
class Balancer:
    """Balances classes using `strategy`, defaulting to the best feasible one.

    Rows are left unchanged if no strategy is given and none is feasible.
    """

    strategy: str | None = None
    seed: int = SEED
    exact_neighbours: bool = True

    def __post_init__(self):
        if self.strategy not in (None, *STRATEGIES):
            raise ValueError(
                f"unknown strategy {self.strategy!r}; choose from {STRATEGIES}"
            )

    def balance_parts(
        self, examples: DataFrame, n_subsets: int
    ) -> list[BalancedDataset]:
        """Balance each subset of `sample_id, label, features, parts` rows independently.

        `parts` is a bitmask of subset membership. All subsets share one neighbour search.
        """
        spark = examples.sparkSession
        sizes = class_sizes_by_subset(examples, n_subsets)
        counts = [
            (subset, n)
            for subset, subset_sizes in sizes.items()
            for n in subset_sizes.values()
        ]
        counts = local_table(spark, counts, "part int, n bigint").coalesce(1)
        comparison = compare_strategies(counts, ["part"]).collect()
        best = {row.part: row.strategy for row in comparison if row.chosen}
        chosen = {subset: self.strategy or best.get(subset) for subset in sizes}
        smote_sizes = {
            subset: subset_sizes
            for subset, subset_sizes in sizes.items()
            if chosen[subset] == "smote"
        }
        graph = smote_sizes and checkpointed(
            find_oversampling_neighbours(
                examples, "label", smote_sizes, exact=self.exact_neighbours
            )
        )
        vectors = examples.select("sample_id", "features")
        vector_bytes = size_in_bytes(vectors)

        def balance_subset(subset: int) -> BalancedDataset:
            recipes = _build_identity_recipes(examples.filter(is_in_subset(subset)))
            if chosen[subset] == "smote":
                edges = graph.filter(col("part") == subset)
                recipes = recipes.union(self._synthetic_recipes(edges, sizes[subset]))
            elif chosen[subset]:
                recipes = self._resampled(recipes, chosen[subset])
            strategies = (row[1:] for row in comparison if row.part == subset)
            return BalancedDataset(
                checkpointed(recipes),
                _resampled_class_sizes(chosen[subset], sizes[subset]),
                local_table(spark, strategies, _COMPARISON),
                vectors,
                vector_bytes,
                sizes[subset],
            )

        return map_concurrently(spark, balance_subset, sizes)

    def _synthetic_recipes(self, graph: DataFrame, sizes: ClassSizes) -> DataFrame:
        pairs = _sample_synthetic_pairs(graph, "label", sizes, N_NEIGHBOURS, self.seed)
        return pairs.select(
            _synthetic_sample_id(), "label", "base_id", "neighbour_id", "gap"
        )

    def _resampled(self, recipes: DataFrame, strategy: str) -> DataFrame:
        if strategy == "undersample":
            return undersample(recipes, "sample_id", "label", self.seed).select(
                *recipes.columns
            )
        sample_id = when(col("is_copy"), _synthetic_sample_id()).otherwise(
            col("sample_id")
        )
        oversampled = oversample(recipes, "sample_id", "label", self.seed)
        return oversampled.withColumn("sample_id", sample_id).select(*recipes.columns)


def rebalance(
    examples: DataFrame,
    strategy: str | None = None,
    seed: int = SEED,
    exact_neighbours: bool = True,
) -> DataFrame:
    """Balance `sample_id, label, features` rows and return the resulting `BalancedDataset.rows`."""
    single_subset = examples.withColumn("parts", lit(1))
    return (
        Balancer(strategy, seed, exact_neighbours)
        .balance_parts(single_subset, 1)[0]
        .rows()
    )


def explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode `BalancedDataset.bundled` into one row per recipe, with `start` and `end` vectors."""
    return bundles.select(
        inline("recipes"), "start", coalesce("end", "start").alias("end")
    )


def dense_features(rows: pa.RecordBatch, columns: np.ndarray) -> np.ndarray:
    """Return the given feature `columns` as a dense matrix. Runs on executors.

    `rows` must either have a `features` column or come from `explode_bundles`.
    """
    if "features" in rows.column_names:
        return SparseRows.of_vectors(rows["features"]).dense(columns)
    start, delta = (
        SparseRows.of_vectors(rows[name]).dense(columns) for name in ("start", "end")
    )
    delta -= start
    delta *= rows["gap"].to_numpy()[:, None]
    return np.add(start, delta, out=delta)


def _compute_class_deficits(sizes: ClassSizes, k: int) -> dict[str, int]:
    """Count the rows each minority class needs to match the majority, if it has `k` neighbours."""
    max_size = max(sizes.values(), default=0)
    return {
        name: max_size - size for name, size in sizes.items() if k < size < max_size
    }


def _resampled_class_sizes(strategy: str | None, sizes: ClassSizes) -> ClassSizes:
    if strategy == "smote":
        deficits = _compute_class_deficits(sizes, N_NEIGHBOURS)
        return {name: size + deficits.get(name, 0) for name, size in sizes.items()}
    size_fn = {"oversample": max, "undersample": min}.get(strategy)
    return (
        dict.fromkeys(sizes, size_fn(sizes.values(), default=0)) if size_fn else sizes
    )


def _build_identity_recipes(examples: DataFrame) -> DataFrame:
    return examples.select(
        "sample_id",
        "label",
        col("sample_id").alias("source_id"),
        lit(None).cast("string").alias("partner_id"),
        lit(0.0).alias("gap"),
    )


def _synthetic_sample_id() -> Column:
    """Build an added row's id. Real ids are lowercased, so the uppercase prefix cannot collide."""
    return concat_ws(":", lit("DRAW"), "draw_no", "label")


def _sample_synthetic_pairs(
    graph: DataFrame, label: str, sizes: ClassSizes, k: int, seed: int
) -> DataFrame:
    """Sample neighbour graph edges as `<label>, draw_no, base_id, neighbour_id, gap` rows."""
    deficits = _compute_class_deficits(sizes, k)
    n_edges = {name: sizes[name] * k for name in deficits}
    order_by = ["sample_id", "neighbour_rank"]
    max_edges = max(n_edges.values(), default=0)
    edges = with_row_number(graph, [label], order_by, "place", max_edges).select(
        label, "place", col("sample_id").alias("base_id"), "neighbour_id"
    )
    gap = random_fraction(random_bits(seed, "gap", label, "draw_no"))
    pairs = sample_with_replacement(edges, label, n_edges, deficits, seed)
    return pairs.select(label, "draw_no", "base_id", "neighbour_id", gap.alias("gap"))


def _join_interpolated_features(
    rows: DataFrame, start_id: str, end_id: str, vectors: DataFrame, vector_bytes: int
) -> DataFrame:
    """Join `vectors` on `start_id` and `end_id`, and add `features` interpolated by `gap`."""
    joined = rows
    for key, vector_col in ((start_id, "start"), (end_id, "end")):
        joined = lookup_join(
            joined, vectors.toDF(key, vector_col), [key], n_bytes=vector_bytes
        )
    return _with_interpolated_features(joined.select(*rows.columns, "start", "end"))


def _with_interpolated_features(rows: DataFrame) -> DataFrame:
    """Replace `start` and `end` with `features`, linearly interpolated between them by `gap`."""
    if has_vectors(rows.select(col("start").alias("features"))):
        return map_vectors(rows, ["start", "end"], _interpolate_vectors)
    interpolated = zip_with("start", "end", lambda a, b: a + col("gap") * (b - a))
    return rows.withColumn("features", interpolated).drop("start", "end")


def _interpolate_vectors(rows: pa.RecordBatch) -> SparseRows:
    start, end = (SparseRows.of_vectors(rows[name]) for name in ("start", "end"))
    return start.towards(end, rows["gap"].to_numpy())
