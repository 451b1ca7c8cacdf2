"""Deterministic training of class-weighted random forests."""

import hashlib
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from math import ceil
from threading import BoundedSemaphore

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    count,
    lit,
    unwrap_udt,
    xxhash64,
)

from straintrace.errors import InputError
from straintrace.execution import checkpointed, get_heap_mb_per_core, map_concurrently
from straintrace.models.binning import Levels
from straintrace.models.blocks import TreeBlock, plan_tree_blocks
from straintrace.models.forest import Forest, ForestSettings
from straintrace.models.ledger import FitResult, FitLedger
from straintrace.models.mllib import ForestLearner
from straintrace.models.sparse_forest import BinnedRows
from straintrace.operators.balancing import BalancedDataset
from straintrace.operators.sampling import (
    ClassSizes,
    class_sizes,
    stratified_sample,
    even_quotas,
    with_class_values,
)

# Above this many examples (before downsampling), the sparse trainer is used instead of MLlib.
MLLIB_EXAMPLES = 20_000
# Each running fit holds a thread and its partially built trees on the driver.
MAX_CONCURRENT_FITS = 128
TASKS_PER_FOREST = 8
MIN_TREES_PER_FIT = 25
ROWS_PER_PARTITION = 10_000
CELLS_PER_PARTITION = 32_000_000
# Per-task memory budget for the node statistics of one pass. It affects the order in which nodes
# sample features, so it must not depend on cluster memory; fit concurrency is scaled instead.
STATISTICS_MB = 64
HEAP_SHARE_FOR_STATISTICS = 0.375

_FEW_PARTITIONS = 32
# Per-row overhead: MLlib also stores a bootstrap count and the current node ID for every tree.
_CELLS_FOR_TREES = 400
# MLlib adds the partition index to its seed, so the seeds of different fits must be far apart.
_SEED_STRIDE = 1 << 32
# Weights are multiples of this, which makes their sums exact in any order.
_WEIGHT_UNIT = 2.0**-16
# Number of passes after which MLlib checkpoints its node ID cache to truncate the lineage.
_CHECKPOINT_INTERVAL = 50

_get_fit_semaphore = cache(BoundedSemaphore)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows that are sampled, weighted, binned and partitioned once, then reused.

    MLlib's bootstrap sampling depends on row position, so rows are ordered deterministically by ID.
    Each class has the same total weight, regardless of its sample size. For large cohorts,
    `binned` also holds the rows in sparse binned form.
    """

    rows: DataFrame
    labels: list[str]
    n_examples: int
    n_partitions: int
    binned: BinnedRows | None = None

    @classmethod
    def of(cls, examples: DataFrame, settings: ForestSettings) -> "TrainingSet":
        """Build from at most `settings.max_rows` of `examples`. Scans the input several times."""
        sizes = class_sizes(examples, "label")
        sampled, quotas = _downsample_rows(examples, sizes, settings)
        sampled = sampled if quotas == sizes else checkpointed(sampled)
        return cls._laid_out(
            sampled,
            quotas,
            _compute_bin_levels(sampled, quotas, settings),
            sum(sizes.values()),
        )

    @classmethod
    def of_balanced(
        cls, balanced: BalancedDataset, settings: ForestSettings
    ) -> "TrainingSet":
        """Like `of` on the balanced dataset, but build vectors only for the sampled rows."""
        return cls.of_unbuilt(
            balanced.recipes, balanced.sizes, balanced.few_built, settings
        )

    @classmethod
    def of_unbuilt(
        cls,
        rows: DataFrame,
        sizes: ClassSizes,
        build_examples: Callable[[DataFrame], DataFrame],
        settings: ForestSettings,
    ) -> "TrainingSet":
        """Like `of` on `build_examples(rows)`, but downsample before building the examples."""
        sampled, quotas = _downsample_rows(rows, sizes, settings)
        examples = checkpointed(build_examples(sampled))
        return cls._laid_out(
            examples,
            quotas,
            _compute_bin_levels(examples, quotas, settings),
            sum(sizes.values()),
        )

    @classmethod
    def of_all(cls, examples: DataFrame, settings: ForestSettings) -> "TrainingSet":
        """Build from all `examples`; `settings.max_rows` caps only the sample for bin edges."""
        sizes = class_sizes(examples, "label")
        levels = _compute_bin_levels(
            *_downsample_rows(examples, sizes, settings), settings
        )
        return cls._laid_out(examples, sizes, levels, sum(sizes.values()))

    @cached_property
    def digest(self) -> str:
        """A content hash of the rows and their partition layout.

        Features are hashed in single precision because their low bits depend on summation order.
        """
        vector = unwrap_udt("features")
        other_cols = self.rows.drop("features").columns
        row_hash = xxhash64(
            *other_cols, vector["indices"], vector["values"].cast("array<float>")
        )
        summary = self.rows.agg(
            count("*"), F.max(vector["size"]), bit_xor(row_hash)
        ).first()
        # Only MLlib's sampling depends on partitioning, and the two trainers must not share digests.
        layout = "binned" if self.binned else self.n_partitions
        return hashlib.sha256(repr((*summary, layout)).encode()).hexdigest()[:16]

    @classmethod
    def _laid_out(
        cls, rows: DataFrame, sizes: ClassSizes, levels: Levels, n_examples: int
    ) -> "TrainingSet":
        width = len(rows.select("features").first()[0])
        if not width:
            raise InputError("there is no k-mer to learn from")
        label_index = array_position(lit(list(sizes)), col("label")) - 1.0
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(sizes), 2)}
        }
        # Similar rows reach the same nodes, so sorting them together improves CPU cache locality.
        sort_cols = [
            name
            for name in ("label", "source_id", "partner_id")
            if name in rows.columns
        ]
        n_partitions = _choose_partition_count(sum(sizes.values()), width)
        prepared = (
            levels.round(
                with_class_values(rows, "label", units=_class_weight_units(sizes))
            )
            .repartition(n_partitions, "sample_id")
            .sortWithinPartitions(*sort_cols, "sample_id")
            .select(
                "sample_id",
                *sort_cols,
                "features",
                label_index.alias("label_no", metadata=label_metadata),
                (col("units") * _WEIGHT_UNIT).alias("weight"),
            )
        )
        prepared, binned = checkpointed(prepared), None
        if n_examples > MLLIB_EXAMPLES:
            weights = [
                units * _WEIGHT_UNIT for units in _class_weight_units(sizes).values()
            ]
            binned = BinnedRows.of(prepared, levels, weights, width)
        return cls(prepared, list(sizes), n_examples, n_partitions, binned)


def fit_forest(
    training: TrainingSet,
    settings: ForestSettings,
    n_tasks: int = TASKS_PER_FOREST,
    ledger: FitLedger | None = None,
) -> Forest:
    """Fit a random forest with an independent bootstrap sample for each tree.

    A fit runs one task per partition. With fewer partitions than `n_tasks`, the trees are split
    across several fits.
    """
    n_fits = ceil(n_tasks / training.n_partitions)
    trees_per_fit = max(ceil(settings.n_estimators / n_fits), MIN_TREES_PER_FIT)
    fits = fit_blocks(training, plan_tree_blocks(settings, trees_per_fit), ledger)
    return merge_fits(fits, training.labels, settings)


def merge_fits(
    fits: Sequence[FitResult], labels: list[str], settings: ForestSettings
) -> Forest:
    """Combine the trees of all `fits` into one forest."""
    folders = [fit.folder for fit in fits if fit.folder]
    return Forest([fit.model for fit in fits], labels, settings, folders)


def fit_blocks(
    training: TrainingSet,
    blocks: Sequence[TreeBlock],
    ledger: FitLedger | None = None,
    get_block_rows: Callable[[TreeBlock], DataFrame] | None = None,
) -> list[FitResult]:
    """Fit `blocks` concurrently, reusing any fits cached in `ledger`.

    `get_block_rows` can supply the sample for a block that does not bootstrap itself. At most
    `max_concurrent_fits` run at once, even across nested calls. Fit times exclude time spent queued.
    """
    spark = training.rows.sparkSession
    n_slots = max_concurrent_fits(spark)
    digest = ledger and training.digest

    def fit_block(block: TreeBlock) -> FitResult:
        rows = get_block_rows(block) if get_block_rows else training.rows
        estimator = _build_estimator(block)
        with _get_fit_semaphore(n_slots):
            start_time = time.perf_counter()
            is_sparse = training.binned and not get_block_rows
            model = training.binned.grow(block) if is_sparse else estimator.fit(rows)
            return FitResult(model, time.perf_counter() - start_time)

    def load_or_fit(block: TreeBlock) -> FitResult:
        return ledger.fit(digest, block, lambda: fit_block(block))

    return map_concurrently(
        spark, load_or_fit if ledger else fit_block, blocks, n_slots
    )


def max_concurrent_fits(spark: SparkSession) -> int:
    """Return the number of concurrent fits that the cluster's cores and memory can support.

    Allows two per core, so that one runs while the other is between passes. The limit is lower if
    the node statistics of one task per core would exceed their share of the heap.
    """
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = (
        HEAP_SHARE_FOR_STATISTICS * get_heap_mb_per_core(spark) / STATISTICS_MB
    )
    capacity = 2 * cores if tasks_per_core >= 1 else int(cores * tasks_per_core)
    return min(max(capacity, 1), MAX_CONCURRENT_FITS)


def _build_estimator(block: TreeBlock) -> ForestLearner:
    return ForestLearner(
        labelCol="label_no",
        weightCol="weight",
        numTrees=block.n_trees,
        maxDepth=block.max_depth,
        featureSubsetStrategy=block.max_features,
        minInstancesPerNode=block.min_samples_leaf,
        maxBins=block.max_bins,
        bootstrap=block.bootstrap,
        seed=block.seed + block.first_tree * _SEED_STRIDE,
        cacheNodeIds=block.n_trees > 1,
        maxMemoryInMB=STATISTICS_MB,
        checkpointInterval=_CHECKPOINT_INTERVAL,
    )


def _downsample_rows(
    rows: DataFrame, sizes: ClassSizes, settings: ForestSettings
) -> tuple[DataFrame, ClassSizes]:
    """Return a stratified sample of at most `settings.max_rows` rows and its class sizes."""
    if not sizes:
        raise InputError("there is no sample to learn from")
    quotas = even_quotas(sizes, settings.max_rows)
    return (
        stratified_sample(rows, "sample_id", "label", sizes, quotas, settings.seed),
        quotas,
    )


def _class_weight_units(sizes: ClassSizes) -> dict[str, int]:
    mean_size = sum(sizes.values()) / len(sizes)
    return {
        label: ceil(mean_size / size / _WEIGHT_UNIT) for label, size in sizes.items()
    }


def _compute_bin_levels(
    rows: DataFrame, sizes: ClassSizes, settings: ForestSettings
) -> Levels:
    units = _class_weight_units(sizes)
    total_units = sum(units[label] * size for label, size in sizes.items())
    return Levels.of(
        with_class_values(rows, "label", units=units), total_units, settings.max_bins
    )


def _choose_partition_count(n_rows: int, width: int) -> int:
    """Prefer few partitions, as each shuffles statistics for every node, but cap their size."""
    preferred = min(ceil(n_rows / ROWS_PER_PARTITION), _FEW_PARTITIONS)
    return max(
        preferred, ceil(n_rows * (width + _CELLS_FOR_TREES) / CELLS_PER_PARTITION)
    )
