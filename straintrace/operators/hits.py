"""Select alignment hits from the output of an external aligner."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from straintrace.functions.dna import kmer_query_name
from straintrace.operators.ranking import first_per_group


def attach_first_hits(
    kmers: DataFrame, hits: DataFrame, run_cols: Sequence[str]
) -> DataFrame:
    """Left join each cleaned k-mer to its first reported hit in the same run."""
    join_keys = [*run_cols, "query_id"]
    first_hits = first_per_group(hits, join_keys, "line_no").drop("line_no", "n_rows")
    queries = kmers.withColumn("query_id", kmer_query_name("kmer"))
    return queries.join(first_hits, join_keys, "left").drop("query_id")


def best_hits(hits: DataFrame) -> DataFrame:
    """Return each query's best hit by bit score and its hit and subject counts across all runs."""
    sort_key = struct(-col("bit_score"), "subject_id", "hit_start", "run_id", "line_no")
    hit = struct(
        "run_id",
        "subject_id",
        "pct_identity",
        "hit_start",
        "hit_end",
        "evalue",
        "bit_score",
    )
    ranked_hit = struct(sort_key.alias("order"), hit.alias("hit"))
    return (
        hits.groupBy("query_id", "subject_id")
        .agg(count("*").alias("n_hits"), F.min(ranked_hit).alias("best"))
        .groupBy("query_id")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            count("*").alias("n_subjects"),
            F.min("best").alias("best"),
        )
        .select("query_id", "n_hits", "n_subjects", "best.hit.*")
    )
