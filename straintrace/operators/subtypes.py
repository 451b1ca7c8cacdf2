"""Subtype indicators and co-occurrence counts for toxin profiles and phage types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if

from straintrace import rules
from straintrace.functions.text import tokens


def filter_typed(
    df: DataFrame, untyped: Mapping[str, Sequence[str]] = rules.UNTYPED
) -> DataFrame:
    """Drop rows where any typing column is null or exactly matches one of its `untyped` values."""
    for name, values in untyped.items():
        df = df.filter(~col(name).isin(*values))
    return df


def with_indicators(
    df: DataFrame, column: str = "stx", subtypes: Sequence[str] = rules.STX_SUBTYPES
) -> DataFrame:
    """Add an indicator per subtype: 1 if it is a token in `column`, else 0. Nulls propagate."""
    flags = {name: array_contains("_words", name).cast("int") for name in subtypes}
    return df.withColumn("_words", tokens(column)).withColumns(flags).drop("_words")


def pair_counts(df: DataFrame) -> DataFrame:
    """Count rows and non-null `stx` and `pt` values per toxin profile and phage type."""
    return df.groupBy("stx", "pt").agg(
        count("*").alias("n"),
        count("stx").alias("stx_count"),
        count("pt").alias("pt_count"),
    )


def indicator_profile(
    df: DataFrame, subtypes: Sequence[str] = rules.STX_SUBTYPES
) -> DataFrame:
    """Sum `pair_counts` by subtype combination and phage type.

    Aggregating first avoids tokenizing `stx` for every input row.
    """
    return (
        with_indicators(pair_counts(df), "stx", subtypes)
        .groupBy(*subtypes, "pt")
        .agg(*(F.sum(name).alias(name) for name in ("n", "stx_count", "pt_count")))
    )


def count_domestic_and_foreign_pairs(
    df: DataFrame, domestic_region: str = rules.DOMESTIC_VALUES["region"]
) -> DataFrame:
    """Count rows inside and outside `domestic_region` per toxin profile and phage type."""
    return (
        df.filter(col("region").isNotNull())
        .groupBy("stx", "pt")
        .agg(
            count_if(col("region") == domestic_region).alias("n_home"),
            count_if(col("region") != domestic_region).alias("n_abroad"),
        )
    )
