"""Load input count matrices into tables, replacing k-mer sequences with numeric ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit

from straintrace.execution import checkpointed, run_concurrently
from straintrace.operators.ranking import with_row_number
from straintrace.plans.features import Cohorts
from straintrace.rules import TRAIN
from straintrace.sources.count_matrix import MatrixFiles
from straintrace.sources.reports import write_reports
from straintrace.sources.store import save_table

# Sentinel id for k-mers missing from the catalogue, so they still count towards sample totals.
OTHER_KMERS = -(2**63)


def build_count_rows(matrices: MatrixFiles, catalogue: DataFrame) -> DataFrame:
    """Return `cohort, sample_id, kmer_id, n` for every positive matrix cell.

    Every listed sample also gets a zero-count row, so samples with no counts are preserved.
    """
    positive_cells = matrices.identified_cells(catalogue)
    rows = positive_cells.unionByName(matrices.samples(), allowMissingColumns=True)
    return rows.select(
        "cohort",
        "sample_id",
        coalesce("kmer_id", lit(OTHER_KMERS)).alias("kmer_id"),
        coalesce("n", lit(0)).alias("n"),
    )


def write_counts(matrices: MatrixFiles, folder: str) -> None:
    """Write the `kmers` catalogue (ids in lexicographic order), count `cells` and `reports`."""
    spark = matrices.lines.sparkSession
    in_training = bool_or(col("cohort") == TRAIN).alias("in_training")
    distinct_kmers = checkpointed(matrices.kmers().groupBy("kmer").agg(in_training))
    catalogue = save_table(
        with_row_number(distinct_kmers, [], ["kmer"], "kmer_id"), f"{folder}/kmers"
    )
    reports = {"files": matrices.summary(), "rejected_lines": matrices.rejected()}
    run_concurrently(
        spark,
        lambda: build_count_rows(matrices, catalogue).write.parquet(f"{folder}/cells"),
        lambda: write_reports(spark, reports, f"{folder}/reports"),
    )


def read_cohorts(metadata: DataFrame, folder: str, targets: Sequence[str]) -> Cohorts:
    """Build `Cohorts` from clean `metadata` and the `write_counts` output in `folder`."""
    spark = metadata.sparkSession
    catalogue = spark.read.parquet(f"{folder}/kmers")
    vocabulary = catalogue.filter("in_training").select("kmer_id")
    return Cohorts(
        metadata, spark.read.parquet(f"{folder}/cells"), targets, vocabulary, catalogue
    )
