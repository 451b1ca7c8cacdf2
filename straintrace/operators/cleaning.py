"""Cleaning steps that turn manually entered metadata into training labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from straintrace import rules
from straintrace.execution import checkpointed
from straintrace.functions import text
from straintrace.operators.joins import lookup_join, size_in_bytes
from straintrace.operators.profiling import value_counts
from straintrace.operators.ranking import first_per_group


def strip_columns(
    df: DataFrame, columns: Sequence[str] = rules.TEXT_FIELDS
) -> DataFrame:
    """Strip leading and trailing whitespace from `columns`."""
    return df.withColumns({name: text.strip(name) for name in columns})


def nullify_missing_markers(
    df: DataFrame,
    columns: Sequence[str] = rules.TEXT_FIELDS,
    markers: Sequence[str] = rules.MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value markers such as `#N/A` with nulls."""
    return df.withColumns(
        {name: text.null_if_any(col(name), markers) for name in columns}
    )


def normalize_text(
    df: DataFrame, columns: Sequence[str] = rules.TEXT_FIELDS
) -> DataFrame:
    """Strip and lowercase `columns`, collapse whitespace and drop a trailing period.

    Nulls become empty strings.
    """
    return df.withColumns({name: text.normalize(name) for name in columns})


def recode_values(
    df: DataFrame, aliases: Mapping[str, Mapping[str, str]] = rules.LOCATION_ALIASES
) -> DataFrame:
    """Replace exact alias matches with their canonical values. Replacements do not chain."""
    return df.withColumns(
        {name: text.recode(col(name), mapping) for name, mapping in aliases.items()}
    )


def is_sentinel(column: str, sentinels: Sequence[str] = rules.SENTINELS) -> Column:
    """Return whether `column` is null or a "no result" sentinel, ignoring case and padding."""
    return coalesce(text.fold(column).isin(*sentinels), lit(True))


def drop_sentinels(
    df: DataFrame,
    columns: Sequence[str] = rules.TYPING_FIELDS,
    sentinels: Sequence[str] = rules.SENTINELS,
) -> DataFrame:
    """Strip `columns` and drop rows where any of them is null or a sentinel."""
    for name in columns:
        df = df.filter(~is_sentinel(name, sentinels))
    return strip_columns(df, columns)


def deduplicate_keep_first(
    df: DataFrame,
    keys: Sequence[str] = ("cohort", "accession"),
    order_by: str = "row_no",
) -> DataFrame:
    """Keep the first row per key, including null keys. `n_removed` counts dropped duplicates."""
    return first_per_group(df, keys, order_by).select(
        *df.columns, (col("n_rows") - 1).alias("n_removed")
    )


def merge_rare_classes(
    df: DataFrame,
    columns: Sequence[str] = rules.TARGETS,
    min_count: int = 5,
    min_share: float = 0.01,
    fit_on: str | None = None,
    suffix: str = "",
) -> DataFrame:
    """Relabel classes below `min_count` rows or `min_share` of their cohort as `other_<column>`.

    Frequencies are computed per cohort, unless `fit_on` names one cohort to use for all. The
    output column is `<column><suffix>`. Rows are joined to the common classes rather than the rare
    ones, since a cohort has at most 1 / `min_share` common classes.
    """
    fit_df = df if fit_on is None else df.filter(col("cohort") == fit_on)
    totals = fit_df.groupBy("cohort").agg(count("*").alias("total"))
    common_classes = checkpointed(
        value_counts(fit_df, columns, by=["cohort"])
        .filter(col("n") >= min_count)
        .join(totals, "cohort")
        .filter(col("n") / col("total") >= min_share)
    )
    group_cols = ["cohort"] if fit_on is None else []
    merged = df
    n_bytes = size_in_bytes(common_classes)
    for name in columns:
        classes = common_classes.filter(col("field_name") == name).select(
            *group_cols,
            col("field_value").alias(name),
            col("field_value").alias("_common"),
        )
        merged = (
            lookup_join(merged, classes, [*group_cols, name], "left", n_bytes)
            .withColumn(
                name + suffix, coalesce("_common", lit(f"other_{name.lower()}"))
            )
            .drop("_common")
        )
    return merged.select(*df.columns, *(name + suffix for name in columns if suffix))


def filter_sequenced(metadata: DataFrame, samples: DataFrame) -> DataFrame:
    """Keep rows whose accession exactly matches a `sample_id` in the same cohort."""
    ids = samples.select("cohort", col("sample_id").alias("accession")).distinct()
    return metadata.join(ids, ["cohort", "accession"], "left_semi").select(
        *metadata.columns
    )
