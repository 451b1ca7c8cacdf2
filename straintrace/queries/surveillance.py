"""Surveillance queries on the metadata: corrections, frequencies, typing tables and diversity."""

from pyspark.sql import DataFrame, SparkSession

from straintrace import rules
from straintrace.functions.text import canonicalize_tokens
from straintrace.operators import corrections, diversity, profiling, subtypes
from straintrace.operators.cleaning import nullify_missing_markers, strip_columns
from straintrace.plans import wrangling
from straintrace.queries import inputs


def find_suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that contain a known misspelling, for review before correction."""
    metadata = inputs.metadata(spark, data_dir).select(
        "row_no", "accession", "country", "stx", "pt"
    )
    return corrections.find_suspect_rows(metadata)


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the corrected metadata, with the number of updates applied to each row."""
    output_dir = inputs.output_dir(spark, "corrected_metadata")
    return wrangling.publish_corrected_metadata(
        inputs.metadata(spark, data_dir), output_dir
    )


def update_recounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per affected value before and after correction, to verify the updates."""
    metadata = inputs.metadata(spark, data_dir)
    return corrections.compare_update_counts(
        strip_columns(metadata), wrangling.corrected(metadata)
    )


def wrangle_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wrangling job and return the corrected rows that have valid typing results."""
    output_dir = inputs.output_dir(spark, "surveillance_tables")
    return wrangling.wrangle(inputs.metadata(spark, data_dir), output_dir)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each raw field value per cohort, to help spot typos."""
    metadata = inputs.metadata(spark, data_dir)
    counts = profiling.value_counts(metadata, rules.DESCRIPTION_FIELDS, by=["cohort"])
    return profiling.with_shares(counts, ["cohort", "field_name"])


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct samples and classes per cohort in a single pass."""
    fields = ["accession", *rules.TEXT_FIELDS]
    return profiling.approx_distinct_counts(
        inputs.metadata(spark, data_dir), fields, ["cohort"]
    )


def typed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations, toxin profiles and phage types by number of successfully typed samples."""
    return wrangling.ranked_counts(wrangling.typed(inputs.metadata(spark, data_dir)))


def counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successfully typed samples per year for each region and country."""
    return wrangling.yearly_counts(wrangling.typed(inputs.metadata(spark, data_dir)))


def stx_pt_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of each corrected toxin profile and phage type."""
    return subtypes.pair_counts(wrangling.corrected(inputs.metadata(spark, data_dir)))


def home_and_abroad_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count domestic (UK) and foreign typed samples per toxin profile and phage type pair."""
    return subtypes.count_domestic_and_foreign_pairs(
        wrangling.typed(inputs.metadata(spark, data_dir))
    )


def canonicalize_stx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's toxin profile with its subtypes in canonical order."""
    canonical = canonicalize_tokens("stx", rules.PREFERRED_STX).alias("stx_canonical")
    return inputs.metadata(spark, data_dir).select("row_no", "stx", canonical)


def stx_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's toxin subtypes as five 0/1 indicator columns, with its phage type."""
    metadata = strip_columns(inputs.metadata(spark, data_dir), ["pt"])
    return subtypes.with_indicators(metadata).select(
        "row_no", *rules.STX_SUBTYPES, "pt"
    )


def indicator_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of toxin subtypes and phage type, for use in a heatmap."""
    return subtypes.indicator_profile(
        strip_columns(inputs.metadata(spark, data_dir), ["pt"])
    )


def home_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all raw rows that are domestic, by region and by country code."""
    return profiling.value_percentages(
        inputs.metadata(spark, data_dir), rules.DOMESTIC_VALUES
    )


def diversity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Gini impurity, entropy, class imbalance and the rarest class per raw text field."""
    metadata = nullify_missing_markers(inputs.metadata(spark, data_dir))
    return diversity.diversity_report(metadata, rules.TEXT_FIELDS)
