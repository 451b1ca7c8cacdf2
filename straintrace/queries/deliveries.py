"""Queries that ingest, validate, clean and merge delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from straintrace.execution import run_concurrently
from straintrace.plans.cleaning import clean_delivery
from straintrace.plans.merging import CountStore, SampleStore
from straintrace.queries import inputs
from straintrace.sources.delivery import LandingTableSource
from straintrace.sources.reports import write_csv
from straintrace.sources.store import write_tables
from straintrace.sources.tables import read_table


def read_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid metadata lines into typed rows and write the rejected lines to CSV."""
    parsed = LandingTableSource(spark, data_dir).metadata
    with inputs.publish_output(spark, "metadata_files") as output_dir:
        write_csv(parsed.rejected, f"{output_dir}/rejected_lines")
    return parsed.rows


def read_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix's positive cells and write its samples, k-mers and rejected lines."""
    matrices = LandingTableSource(spark, data_dir).matrices
    tables = {
        "samples": matrices.samples(),
        "kmers": matrices.kmers(),
        "rejected_lines": matrices.rejected(),
    }
    with inputs.publish_output(spark, "count_matrices") as output_dir:
        write_tables(spark, tables, output_dir)
    return matrices.cells()


def read_matrix_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix's raw sample IDs, numbered in file order, for either orientation."""
    return LandingTableSource(spark, data_dir).matrices.numbered_samples()


def check_matrix_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each matrix's orientation, shape, rejected lines and invalid counts."""
    return LandingTableSource(spark, data_dir).matrices.summary()


def clean_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered metadata, keeping only samples present in the delivered matrices."""
    output_dir = inputs.output_dir(spark, "clean_metadata_files")
    return clean_delivery(LandingTableSource(spark, data_dir), output_dir)


def clean_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job with all columns and return one row per sample and extra column."""
    output_dir = inputs.output_dir(spark, "clean_extra_columns")
    clean_df = clean_delivery(
        LandingTableSource(spark, data_dir), output_dir, keep_extra=True
    )
    extra_fields = explode("extras").alias("field_name", "field_value")
    return clean_df.select("cohort", "accession", extra_fields)


def merge_metadata_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert delivered metadata for new samples into the sample store and return its table."""
    store = SampleStore(spark, inputs.output_dir(spark, "sample_store"))
    incoming_metadata, _ = run_concurrently(
        spark,
        lambda: LandingTableSource(spark, data_dir).metadata,
        lambda: store.initialize(inputs.metadata(spark, data_dir)),
    )
    store.merge(incoming_metadata)
    return store.table.read()


def merge_count_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered matrices into the count store and return per-sample totals."""
    store = CountStore(spark, inputs.output_dir(spark, "count_store"))
    store.initialize(inputs.counts(spark, data_dir))
    store.merge(
        read_table(spark, data_dir, "matrix_lines"),
        read_table(spark, data_dir, "kmers"),
    )
    return store.sample_totals()
