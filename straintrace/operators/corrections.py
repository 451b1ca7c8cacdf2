"""Analyst-defined corrections for known misspellings, with before-and-after checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, lit, when

from straintrace import rules
from straintrace.functions.text import strip
from straintrace.operators.profiling import count_where
from straintrace.rules import Update


def find_suspect_rows(
    df: DataFrame, misspellings: Mapping[str, Sequence[str]] = rules.MISSPELLINGS
) -> DataFrame:
    """Return rows with a misspelling, uncorrected, with a `bad_<column>` flag per checked column."""
    flags = {
        f"bad_{name}": coalesce(strip(name).isin(*bad_values), lit(False))
        for name, bad_values in misspellings.items()
    }
    return df.withColumns(flags).filter(array_contains(array(*flags), True))


def apply_updates(
    df: DataFrame, updates: Sequence[Update] = rules.CORRECTIONS
) -> DataFrame:
    """Apply `updates` in order in a single scan, each to the result of the previous ones.

    `n_updates` counts the updates that matched a row.
    """
    updated = df.withColumn("n_updates", lit(0))
    for column, old, new in updates:
        matches = col(column).eqNullSafe(old)
        updated = updated.withColumns(
            {
                column: when(matches, new).otherwise(col(column)),
                "n_updates": col("n_updates") + matches.cast("int"),
            }
        )
    return updated


def get_replaced_values(
    updates: Sequence[Update] = rules.CORRECTIONS,
) -> set[tuple[str, str]]:
    """Return the `(column, value)` pairs that cannot remain after `updates` are applied."""
    replaced = set()
    for column, old, new in updates:
        replaced.add((column, old))
        replaced.discard((column, new))
    return replaced


def compare_update_counts(
    before: DataFrame, after: DataFrame, updates: Sequence[Update] = rules.CORRECTIONS
) -> DataFrame:
    """Return `n_before` and `n_after` row counts for each value in `updates` and for `all` rows."""
    conditions = {
        (column, value): col(column) == value
        for column, old, new in updates
        for value in (old, new)
    }
    conditions["all", ""] = lit(True)
    counts_before = count_where(before, conditions).withColumnRenamed("n", "n_before")
    counts_after = count_where(after, conditions).withColumnRenamed("n", "n_after")
    return counts_before.join(counts_after, ["field_name", "field_value"]).drop(
        "n_rows"
    )
