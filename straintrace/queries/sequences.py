"""Queries that search the subject sequences for k-mers, in Spark or with an external aligner."""

from pyspark.sql import DataFrame, SparkSession

from straintrace.functions.dna import clean_bases
from straintrace.operators import hits, sequence_search
from straintrace.operators.alignment import best_alignments
from straintrace.plans import annotation
from straintrace.queries import inputs
from straintrace.sources.fasta import read_fasta
from straintrace.sources.hits import get_invalid_hit_lines, parse_hits
from straintrace.sources.reports import write_csv
from straintrace.sources.tables import read_table

_HIT_LOCATION_COLUMNS = ("subject_id", "strand", "hit_start", "hit_end")


def sanitize_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's raw top k-mers and the cleaned `bases` to search for (null if empty)."""
    top_kmers = inputs.top_kmers(spark, data_dir)
    return top_kmers.select(
        "run_id", "top_rank", "kmer", clean_bases("kmer").alias("bases")
    )


def write_fasta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as FASTA, and return the records as read back from the files."""
    catalogue = read_table(spark, data_dir, "kmers")
    fasta_path = annotation.export_queries(catalogue, inputs.output_dir(spark, "fasta"))
    return read_fasta(spark, fasta_path)


def search_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all exact matches of each catalogue k-mer on both strands."""
    kmers = _read_clean_catalogue(spark, data_dir)
    matches = sequence_search.find_matches(kmers, _read_subjects(spark, data_dir))
    return matches.select("kmer_id", *_HIT_LOCATION_COLUMNS)


def search_with_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and best match per matched catalogue k-mer, allowing one mismatch."""
    kmers = _read_clean_catalogue(spark, data_dir)
    best_matches = sequence_search.best_matches(
        kmers, _read_subjects(spark, data_dir), max_mismatches=1
    )
    return best_matches.dropna(subset="n_matches").select(
        "kmer_id", "n_matches", *_HIT_LOCATION_COLUMNS, "mismatches"
    )


def align_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best local alignment of each run's top k-mers.

    Each alignment includes its identity, gaps, bit score and e-value.
    """
    kmers = sequence_search.clean_kmers(_load_top_kmers(spark, data_dir))
    return best_alignments(kmers, _read_subjects(spark, data_dir))


def annotate_top_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the annotation job and return each run's top k-mers with their best exact hit."""
    output_dir = inputs.output_dir(spark, "annotations")
    return annotation.annotate(
        _load_top_kmers(spark, data_dir), _read_subjects(spark, data_dir), output_dir
    )


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid aligner output lines into typed rows and quarantine invalid lines as CSV."""
    lines = read_table(spark, data_dir, "hit_lines")
    with inputs.publish_output(spark, "aligner_answers") as output_dir:
        write_csv(get_invalid_hit_lines(lines), f"{output_dir}/unreadable_answers")
    return parse_hits(lines)


def best_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best reported alignment for each k-mer across all runs."""
    return hits.best_hits(parse_hits(read_table(spark, data_dir, "hit_lines")))


def annotate_from_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the annotation job on external aligner output and return each top k-mer's first hit."""
    return annotation.annotate_from_hits(
        _load_top_kmers(spark, data_dir),
        read_table(spark, data_dir, "hit_lines"),
        inputs.output_dir(spark, "annotations"),
    )


def _read_clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_search.clean_kmers(read_table(spark, data_dir, "kmers"))


def _read_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subject_sequences")


def _load_top_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.top_kmers(spark, data_dir).select(
        "run_id", "top_rank", "kmer", "importance"
    )
