"""Rank k-mers by feature importance, then select and annotate the top features.

Scores are `kmer_id, importance` rows. `run_cols` identifies the model run that each belongs to.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit

from straintrace.execution import checkpointed
from straintrace.functions.numeric import finite_or_null
from straintrace.operators.counts import explode_profiles
from straintrace.operators.joins import lookup_join
from straintrace.operators.matrix import TrainingMatrix
from straintrace.operators.ranking import with_running_sums, top_per_group
from straintrace.operators.sampling import class_sizes, explode_class_values

MAX_CUMULATIVE = 0.98
MAX_SELECTED = 2000
TOP_N = 10

_RUN = ("run_id",)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate logged scores and drop null, NaN, infinite or negative importances."""
    return scores.filter(_is_valid_importance()).distinct()


def rank_importances(scores: DataFrame, run_cols: Sequence[str] = _RUN) -> DataFrame:
    """Add a 1-based `top_rank` by descending importance and a `cumulative` running total."""
    sum_exprs = {"top_rank": lit(1), "cumulative": col("importance")}
    ranked = with_running_sums(
        checkpointed(scores), run_cols, _importance_order(), sum_exprs
    )
    return ranked.withColumn("top_rank", col("top_rank").cast("int"))


def is_selected(
    max_cumulative: float = MAX_CUMULATIVE, max_kmers: int = MAX_SELECTED
) -> Column:
    """Return whether a ranked k-mer is within the cumulative importance and rank limits.

    The k-mer that takes the running total above `max_cumulative` is excluded.
    """
    return (col("cumulative") <= max_cumulative) & (col("top_rank") <= max_kmers)


def get_latest_selection(
    scores: DataFrame,
    max_cumulative: float = MAX_CUMULATIVE,
    max_kmers: int = MAX_SELECTED,
) -> DataFrame:
    """Return the selected k-mers of the latest logged run that has any. Only that run is ranked."""
    max_scores = (
        scores.filter(_is_valid_importance())
        .groupBy("run_id")
        .agg(F.max("importance").alias("first"))
    )
    latest_run_id = (
        max_scores.filter(col("first") <= max_cumulative)
        .agg(F.max("run_id"))
        .first()[0]
    )
    ranking = rank_importances(
        filter_valid_scores(scores.filter(col("run_id") == lit(latest_run_id)))
    )
    return ranking.filter(is_selected(max_cumulative, max_kmers))


def top_kmers(
    scores: DataFrame, run_cols: Sequence[str] = _RUN, n: int = TOP_N
) -> DataFrame:
    """Return each run's `n` most important k-mers with their `top_rank`."""
    return top_per_group(scores, run_cols, _importance_order(), n, "top_rank")


def attach_sequences(ranked: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add each id's `kmer` sequence as stored in the catalogue, or null if there is no match."""
    return lookup_join(ranked, catalogue, ["kmer_id"], "left").select(
        *ranked.columns, "kmer"
    )


def carriers_by_class(
    matrix: TrainingMatrix, kmers: DataFrame, label: str
) -> DataFrame:
    """Return the carrier count and mean abundance of each of `kmers` in every class.

    K-mers outside the matrix's vocabulary are omitted.
    """
    known_kmers = checkpointed(kmers.join(matrix.vocabulary, "kmer_id", "left_semi"))
    carrier_stats = (
        lookup_join(
            explode_profiles(matrix.samples, label),
            known_kmers,
            ["kmer_id"],
            "left_semi",
        )
        .groupBy("kmer_id", label)
        .agg(count("*").alias("n_carriers"), F.sum("abundance").alias("abundance"))
    )
    sizes = class_sizes(matrix.samples, label)
    return (
        known_kmers.select("*", explode_class_values(sizes).alias(label, "n_samples"))
        .join(carrier_stats, ["kmer_id", label], "left")
        .fillna(0, ["n_carriers", "abundance"])
        .withColumn("mean_abundance", col("abundance") / col("n_samples"))
        .drop("abundance")
    )


def _is_valid_importance() -> Column:
    return finite_or_null(col("importance")) >= 0


def _importance_order() -> list[Column]:
    return [desc("importance"), asc("kmer_id")]
