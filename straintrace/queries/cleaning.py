"""Metadata cleaning queries: individual steps, the full pipeline and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from straintrace.operators import cleaning, identity
from straintrace.plans.cleaning import clean_tables, standardize
from straintrace.queries import inputs


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise free-text fields: lowercase, collapse whitespace and remove a trailing dot."""
    return cleaning.normalize_text(inputs.metadata(spark, data_dir))


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map location aliases and misspellings in the normalised metadata to canonical names."""
    return cleaning.recode_values(normalize_text(spark, data_dir))


def drop_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise metadata and drop rows where either typing result is none, unknown or nan."""
    return cleaning.drop_sentinels(standardize(inputs.metadata(spark, data_dir)))


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first raw record per cohort and accession, and count the duplicates removed."""
    return cleaning.deduplicate_keep_first(inputs.metadata(spark, data_dir))


def merge_rare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's recoded locations and class labels, merging rare classes into "other"."""
    locations = recode_values(spark, data_dir).select(
        "row_no", "cohort", "country", "region"
    )
    return cleaning.merge_rare_classes(
        locations, ["country", "region"], suffix="_class"
    )


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job to build the model input: one labelled row per sequenced sample."""
    return clean_tables(
        inputs.metadata(spark, data_dir),
        inputs.counts(spark, data_dir),
        inputs.output_dir(spark, "clean_metadata"),
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and retained at each cleaning stage, per cohort."""
    return inputs.cleaning(spark, data_dir).audit()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values per field and cohort, before and after cleaning."""
    return inputs.cleaning(spark, data_dir).profile()


def country_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training countries with multiple regions, before and after merging rare classes."""
    return inputs.cleaning(spark, data_dir).conflicts()


def unseen_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test countries and regions that are absent from training and so cannot be predicted."""
    return inputs.cleaning(spark, data_dir).unseen_classes()


def preview_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five accessions per cohort after cleaning."""
    return inputs.cleaning(spark, data_dir).first_accessions()


def id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched raw IDs between metadata and counts, with examples of each."""
    return identity.id_overlap(
        inputs.metadata(spark, data_dir), inputs.counts(spark, data_dir)
    )


def align_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples present in both metadata and counts, joined on trimmed, lowercased IDs."""
    return identity.align_samples(
        inputs.metadata(spark, data_dir), inputs.counts(spark, data_dir)
    )
