"""Annotation job: map a model's most important k-mers to reference sequences.

The input is a top k-mer table, `<run_col>, top_rank, kmer, importance`. The summary is headerless
TSV partitioned by run, containing the cleaned k-mer, its importance and its hit fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from straintrace.errors import InputError
from straintrace.execution import checkpointed, run_concurrently
from straintrace.operators.alignment import best_alignments
from straintrace.operators.hits import attach_first_hits
from straintrace.operators.ranking import with_row_number
from straintrace.operators.sequence_search import (
    best_matches,
    clean_kmers,
    skipped_kmers,
)
from straintrace.sources.fasta import write_fasta
from straintrace.sources.hits import get_invalid_hit_lines, parse_hits
from straintrace.sources.reports import partition_by_rank, read_csv, write_csv
from straintrace.sources.store import VersionedFolder


def read_top_kmers(
    spark: SparkSession, path: str, run_col: str = "run_id"
) -> DataFrame:
    """Read a top k-mer table from a CSV with a header.

    Columns are resolved by name. If `kmer` or `importance` is missing, the first two columns are
    used instead. `run_col` defaults to "all" and `top_rank` to the rank by descending importance
    when those columns are missing.
    """
    top_kmers = read_csv(spark, path)
    column_names = {name.lower() for name in top_kmers.columns}
    if not {"kmer", "importance"} <= column_names:
        if len(column_names) < 2:
            raise InputError(f"{path} needs a k-mer column and an importance column")
        top_kmers = top_kmers.toDF("kmer", "importance", *top_kmers.columns[2:])
    top_kmers = top_kmers.withColumn("importance", col("importance").try_cast("double"))
    if run_col.lower() not in column_names:
        top_kmers = top_kmers.withColumn(run_col, lit("all"))
    if "top_rank" not in column_names:
        top_kmers = with_row_number(
            top_kmers, [run_col], [desc("importance"), "kmer"], "top_rank"
        )
    return top_kmers.select(run_col, col("top_rank").cast("int"), "kmer", "importance")


def find_hits(top_kmers: DataFrame, subjects: DataFrame, gapped: bool) -> DataFrame:
    """Return `exact_hits`, or the best local alignments if `gapped` is set.

    Alignments include identity, e-value and bit score.
    """
    return (
        best_alignments(clean_kmers(top_kmers), subjects)
        if gapped
        else exact_hits(top_kmers, subjects)
    )


def exact_hits(top_kmers: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return the cleaned top k-mers with the coordinates of their best exact match, if any."""
    matches = best_matches(clean_kmers(top_kmers), subjects)
    return matches.select(*top_kmers.columns, "subject_id", "hit_start", "hit_end")


def annotate(
    top_kmers: DataFrame,
    subjects: DataFrame,
    output_dir: str,
    run_col: str = "run_id",
    gapped: bool = False,
) -> DataFrame:
    """Find the k-mers in `subjects` by exact match or local alignment and publish the summary."""
    top_kmers = checkpointed(top_kmers)
    hits = find_hits(top_kmers, subjects, gapped)
    with VersionedFolder(top_kmers.sparkSession, output_dir).publish() as folder:
        return write_summary(top_kmers, hits, folder, run_col)


def annotate_from_hits(
    top_kmers: DataFrame, hit_lines: DataFrame, output_dir: str, run_col: str = "run_id"
) -> DataFrame:
    """Publish the k-mers as FASTA, along with a summary of their hits from an external aligner.

    If `run_col` is missing from `hit_lines`, the hits apply to every run.
    """
    spark, top_kmers = top_kmers.sparkSession, checkpointed(top_kmers)
    queries = clean_kmers(top_kmers)
    group_cols = [run_col] if run_col in hit_lines.columns else []
    hits = attach_first_hits(queries, parse_hits(hit_lines), group_cols)
    with VersionedFolder(spark, output_dir).publish() as folder:
        summary, *_ = run_concurrently(
            spark,
            lambda: write_summary(top_kmers, hits, folder, run_col),
            lambda: write_fasta(queries, f"{folder}/queries"),
            lambda: write_csv(
                get_invalid_hit_lines(hit_lines), f"{folder}/unreadable_answers"
            ),
        )
    return summary


def export_queries(kmers: DataFrame, output_dir: str) -> str:
    """Publish `kmers` as FASTA with a report of skipped k-mers, and return the FASTA folder."""
    with VersionedFolder(kmers.sparkSession, output_dir).publish() as folder:
        run_concurrently(
            kmers.sparkSession,
            lambda: write_fasta(clean_kmers(kmers), f"{folder}/queries"),
            lambda: write_csv(skipped_kmers(kmers), f"{folder}/skipped_kmers"),
        )
    return f"{folder}/queries"


def write_summary(
    top_kmers: DataFrame, hits: DataFrame, folder: str, run_col: str = "run_id"
) -> DataFrame:
    """Write the `summary` and `skipped_kmers` reports and return the checkpointed hits."""
    hits = checkpointed(hits)
    sorted_hits = partition_by_rank(hits, run_col).drop("top_rank")
    run_concurrently(
        top_kmers.sparkSession,
        lambda: write_csv(
            sorted_hits, f"{folder}/summary", [run_col], sep="\t", header=False
        ),
        lambda: write_csv(skipped_kmers(top_kmers), f"{folder}/skipped_kmers"),
    )
    return hits
