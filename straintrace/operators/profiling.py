"""Frequency tables and data quality checks for categorical columns.

Multiple columns are profiled in one scan by unpivoting them into `field_name, field_value` rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from straintrace.execution import checkpointed
from straintrace.functions.text import strip
from straintrace.operators.joins import join_group_values
from straintrace.rules import TEST, TRAIN


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `columns` into `field_name, field_value` rows, casting the values to strings."""
    string_df = df.select(*keep, *(col(name).cast("string") for name in columns))
    return string_df.unpivot(list(keep), list(columns), "field_name", "field_value")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`n`) per value of each column, grouped by `by`. Null counts as a value."""
    return (
        melt(df, columns, by)
        .groupBy(*by, "field_name", "field_value")
        .agg(count("*").alias("n"))
    )


def with_shares(
    counts: DataFrame, group_cols: Sequence[str], value_col: str = "field_value"
) -> DataFrame:
    """Add each value's `share` of the non-null rows in its group. Null values get a null share."""
    counts = checkpointed(counts)
    non_null_count = when(col(value_col).isNotNull(), col("n"))
    totals = counts.groupBy(*group_cols).agg(F.sum(non_null_count).alias("_total"))
    return join_group_values(counts, totals, group_cols).select(
        *counts.columns, try_divide(non_null_count, col("_total")).alias("share")
    )


def with_count_ranks(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `n_rank`, the rank by descending `n` within each group, with gaps after ties.

    The window runs over distinct counts rather than values to keep it small: N rows can have N
    distinct values, but fewer than sqrt(2N) distinct counts.
    """
    counts = checkpointed(counts)
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    tie_counts = counts.groupBy(*group_cols, "n").count()
    ranks = tie_counts.select(*group_cols, "n", rank.cast("int").alias("n_rank"))
    return join_group_values(counts, checkpointed(ranks), [*group_cols, "n"])


def count_where(
    df: DataFrame, conditions: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Count matching (`n`) and total (`n_rows`) rows per `(field_name, field_value)` condition."""
    count_structs = (
        struct(
            lit(name).alias("field_name"),
            lit(value).alias("field_value"),
            count_if(condition).alias("n"),
            count("*").alias("n_rows"),
        )
        for (name, value), condition in conditions.items()
    )
    return df.agg(array(*count_structs).alias("tallies")).select(inline("tallies"))


def value_percentages(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Compute the percentage (`pct`) of all rows, nulls included, matching each column's value."""
    counts = count_where(df, {pair: col(pair[0]) == pair[1] for pair in values.items()})
    return counts.withColumn("pct", try_divide(100 * col("n"), col("n_rows")))


def column_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return row, null, blank and exact distinct counts for each column."""

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        value_counts(df, columns, by)
        .groupBy(*by, "field_name")
        .agg(
            F.sum("n").alias("n_rows"),
            sum_counts_where(col("field_value").isNull()).alias("n_null"),
            sum_counts_where(strip("field_value") == "").alias("n_blank"),
            count("field_value").alias("n_distinct"),
        )
    )


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), rsd: float = 0.01
) -> DataFrame:
    """Return non-null and approximate distinct counts for each column.

    `rsd` is the maximum relative standard deviation of the estimate.
    """
    return (
        melt(df, columns, by)
        .groupBy(*by, "field_name")
        .agg(
            count("field_value").alias("n_values"),
            approx_count_distinct("field_value", rsd).alias("approx_distinct"),
        )
    )


def region_conflicts(metadata: DataFrame) -> DataFrame:
    """Return the countries that map to more than one region."""
    return (
        metadata.groupBy("country", "region")
        .count()
        .groupBy("country")
        .agg(
            count("region").alias("n_regions"),
            sort_array(collect_list("region")).alias("regions"),
            F.sum("count").alias("n_rows"),
        )
        .filter(col("n_regions") > 1)
    )


def unseen_classes(metadata: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return test cohort labels missing from the training cohort, with their test row counts."""
    return (
        melt(metadata, columns, keep=["cohort"])
        .groupBy("field_name", col("field_value").alias("class_label"))
        .agg(
            count_if(col("cohort") == TEST).alias("n_test"),
            count_if(col("cohort") == TRAIN).alias("n_train"),
        )
        .filter((col("n_test") > 0) & (col("n_train") == 0))
        .drop("n_train")
    )
