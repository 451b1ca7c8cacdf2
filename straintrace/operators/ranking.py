"""Ranks and running sums within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from straintrace.execution import checkpointed, get_task_count

WINDOW_ROWS = 100_000


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the lowest `order` in each group, with the group size as `n_rows`.

    Partial aggregation reduces a skewed group to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in group_cols]
    return (
        df.groupBy(*group_cols)
        .agg(
            min_by(struct(*value_cols), order).alias("_first"),
            count("*").alias("n_rows"),
        )
        .select(*group_cols, "_first.*", "n_rows")
        .select(*df.columns, "n_rows")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in `rank_col`.

    For `k` under 1,000, Spark limits each group to `k` rows per task before the shuffle.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order`; see `with_running_sums`."""
    return with_running_sums(
        df, group_cols, order, {output_col: lit(1)}, max_group_size
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a running sum, including the current row, for each of the non-negative `values`.

    A window processes a whole group in one task, so it is used directly only if `max_group_size`
    (computed here unless provided) is small. Otherwise groups are range-partitioned into slices.
    """
    if max_group_size is None:
        max_group_size = (
            df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
        )
    if max_group_size <= WINDOW_ROWS:
        return _running_sums_by_window(df, group_cols, order, values)
    return _running_sums_by_slice(df, group_cols, order, values)


def _running_sums_by_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(value).over(window) for name, value in values.items()}
    )


def _running_sums_by_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both sides of the join the same slices.
    sliced = checkpointed(
        df.repartitionByRange(
            get_task_count(df.sparkSession), *group_cols, *order
        ).withColumn("_slice", struct(*group_cols, spark_partition_id().alias("_no")))
    )
    slice_sums = _running_sums_by_window(sliced, ["_slice"], order, values)
    preceding_window = (
        Window.partitionBy(*(col("_slice")[name] for name in group_cols))
        .orderBy("_slice._no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        slice_sums.groupBy("_slice")
        .agg(*(F.max(name).alias(name) for name in values))
        .select(
            "_slice",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in values
            ),
        )
    )
    return slice_sums.join(offsets, "_slice").select(
        *df.columns,
        *(
            (coalesce(f"_before_{name}", lit(0)) + col(name)).alias(name)
            for name in values
        ),
    )
