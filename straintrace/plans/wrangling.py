"""Analyst jobs: correct known misspellings, summarize subtyped samples, and report diversity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from straintrace import rules
from straintrace.execution import checkpointed, run_concurrently
from straintrace.operators import corrections, subtypes
from straintrace.operators.cleaning import nullify_missing_markers, strip_columns
from straintrace.operators.diversity import diversity_report
from straintrace.operators.profiling import (
    value_counts,
    value_percentages,
    with_count_ranks,
)
from straintrace.rules import Update
from straintrace.sources.reports import write_reports
from straintrace.sources.store import VersionedFolder, save_table


def corrected(
    metadata: DataFrame, updates: Sequence[Update] = rules.CORRECTIONS
) -> DataFrame:
    """Trim the text fields, apply `updates`, and add a per-row `n_updates` count."""
    return corrections.apply_updates(strip_columns(metadata), updates)


def typed(
    metadata: DataFrame, updates: Sequence[Update] = rules.CORRECTIONS
) -> DataFrame:
    """Return the corrected rows that have both a toxin profile and a phage type."""
    return subtypes.filter_typed(corrected(metadata, updates)).drop("n_updates")


def ranked_counts(samples: DataFrame) -> DataFrame:
    """Return value counts for each text field, ranked by frequency."""
    return with_count_ranks(value_counts(samples, rules.TEXT_FIELDS), ["field_name"])


def yearly_counts(samples: DataFrame) -> DataFrame:
    """Count rows per year and region or country, sorted by field, year and descending count."""
    group_cols = ["field_name", "sample_year"]
    ranked = with_count_ranks(
        value_counts(samples, rules.TARGETS, by=["sample_year"]), group_cols
    )
    return ranked.select(*group_cols, "field_value", "n", "n_rank").orderBy(
        *group_cols, "n_rank", "field_value"
    )


def register_views(metadata: DataFrame) -> None:
    """Register temp views for ad hoc SQL.

    The views are `metadata` (raw), `corrected`, `typed` and `subtypes` (with indicator columns).
    """
    views = {
        "metadata": metadata,
        "corrected": corrected(metadata),
        "typed": typed(metadata),
        "subtypes": subtypes.with_indicators(corrected(metadata)),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def publish_corrected_metadata(
    metadata: DataFrame, output_dir: str, updates: Sequence[Update] = rules.CORRECTIONS
) -> DataFrame:
    """Publish a corrected copy of `metadata` as `table` and return it. The input is unchanged."""
    with VersionedFolder(metadata.sparkSession, output_dir).publish() as folder:
        return save_table(corrected(metadata, updates), f"{folder}/table")


def wrangle(
    metadata: DataFrame, output_dir: str, updates: Sequence[Update] = rules.CORRECTIONS
) -> DataFrame:
    """Publish the corrected table, the subtyped extract and its counts; return the extract."""
    spark = metadata.sparkSession
    with VersionedFolder(spark, output_dir).publish() as folder:
        corrected_df = save_table(corrected(metadata, updates), f"{folder}/table")
        extract = subtypes.filter_typed(corrected_df).drop("n_updates")
        update_counts, totals, yearly_totals = run_concurrently(
            spark,
            lambda: _validate_update_counts(
                strip_columns(metadata), corrected_df, updates
            ),
            lambda: ranked_counts(extract),
            lambda: yearly_counts(extract),
        )
        reports = {
            "extract": extract.orderBy("region", "row_no"),
            "recounts": update_counts,
            "counts": totals.orderBy("field_name", "n_rank", "field_value"),
            "counts_by_year": yearly_totals,
            "pairs": subtypes.pair_counts(extract).orderBy(desc("n"), "stx", "pt"),
            "pairs_home_and_abroad": subtypes.count_domestic_and_foreign_pairs(extract),
        }
        write_reports(spark, reports, folder)
    return extract


def report_diversity(metadata: DataFrame, output_dir: str) -> None:
    """Publish diversity metrics and value counts per raw field, and the domestic percentage."""
    spark = metadata.sparkSession
    df = nullify_missing_markers(metadata)
    reports = {
        "diversity": diversity_report(df, rules.TEXT_FIELDS),
        "value_counts": value_counts(df, rules.TEXT_FIELDS).orderBy(
            "field_name", desc("n")
        ),
        "home_share": value_percentages(df, rules.DOMESTIC_VALUES),
    }
    with VersionedFolder(spark, output_dir).publish() as folder:
        write_reports(spark, reports, folder)


def _validate_update_counts(
    before: DataFrame, after: DataFrame, updates: Sequence[Update]
) -> DataFrame:
    update_counts = checkpointed(
        corrections.compare_update_counts(before, after, updates)
    )
    current_values = update_counts.filter(col("n_after") > 0).select(
        "field_name", "field_value"
    )
    uncorrected = corrections.get_replaced_values(updates) & set(
        current_values.take(2 * len(updates) + 1)
    )
    if uncorrected:
        raise RuntimeError(
            f"old spellings remain in the stored table: {sorted(uncorrected)}"
        )
    return update_counts
