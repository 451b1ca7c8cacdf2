"""Read FASTA files and write k-mers as two-line FASTA records for a sequence aligner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
)

from straintrace.functions.dna import kmer_query_name
from straintrace.functions.text import strip_carriage_return
from straintrace.sources import files


def write_fasta(kmers: DataFrame, path: str) -> None:
    """Write one record per distinct cleaned `kmer`. Each is one row, so it never spans files."""
    record = concat(lit(">"), kmer_query_name("kmer"), lit("\n"), "kmer")
    kmers.select("kmer").distinct().select(record).write.text(path)


def read_fasta(spark: SparkSession, location: str) -> DataFrame:
    """Read FASTA records as `bases, header`, concatenating wrapped sequence lines.

    Large files are split on record boundaries.
    """
    records = spark.read.text(files.require_path(spark, location), lineSep="\n>")
    parts = split(regexp_replace("value", r"\A>", ""), "\n", 2)
    return records.filter(col("value").rlike(r"\S")).select(
        regexp_replace(coalesce(get(parts, 1), lit("")), r"\s+", "").alias("bases"),
        concat(lit(">"), strip_carriage_return(get(parts, 0))).alias("header"),
    )


def read_subjects(spark: SparkSession, location: str) -> DataFrame:
    """Read subject sequences as `subject_id, bases` from a `.parquet` table or FASTA files."""
    if files.is_parquet(location):
        return spark.read.parquet(files.require_path(spark, location)).select(
            "subject_id", "bases"
        )
    return read_fasta(spark, location).select(
        regexp_extract("header", r"\A>(\S*)", 1).alias("subject_id"), "bases"
    )
