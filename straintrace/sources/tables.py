"""Schemas and readers for the Parquet tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from straintrace.sources import files

_LINES = "file_name string, cohort string, line_no bigint, line_text string"

SCHEMAS = {
    "sample_metadata": (
        "row_no bigint, cohort string, accession string, country string, region string, "
        "sample_year int, stx string, pt string"
    ),
    "kmer_counts": "sample_id string, cohort string, batch_id bigint, kmer_id bigint, n bigint",
    "kmers": "kmer_id bigint, kmer string",
    "metadata_lines": _LINES,
    "matrix_lines": _LINES,
    "subject_sequences": "subject_id string, bases string",
    "kmer_scores": "run_id bigint, kmer_id bigint, importance double",
    "hit_lines": "run_id bigint, line_no bigint, line_text string",
    "logged_predictions": (
        "run_id bigint, target_name string, sample_id string, true_label string, "
        "predicted_label string"
    ),
    "search_trials": (
        "run_id bigint, candidate_no int, fold_no int, n_estimators int, max_depth int, "
        "max_features string, min_samples_split int, min_samples_leaf int, score double, "
        "fit_seconds double, score_seconds double"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name`, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` with its declared schema."""
    path = files.require_path(spark, get_table_path(data_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read table `name` as a file stream with its declared schema."""
    files.require_path(spark, get_table_path(data_dir, name))
    # A streaming file source needs a directory or a glob; the braces turn a single file into a glob.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(get_table_path(data_dir, f"{{{name}}}"))
    )
