"""Queries that rank k-mers by feature importance in logged model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from straintrace.execution import checkpointed
from straintrace.operators import importance
from straintrace.queries import inputs
from straintrace.sources.reports import partition_by_rank, write_csv
from straintrace.sources.tables import read_table


def cumulative_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's full k-mer ranking with cumulative importance."""
    ranking = _load_ranking(spark, data_dir)
    _publish_per_run(ranking, "kmer_ranking")
    return ranking


def select_by_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's top k-mers up to 98% cumulative importance, capped at 2,000 k-mers."""
    selected = (
        _load_ranking(spark, data_dir)
        .filter(importance.is_selected())
        .drop("importance")
    )
    runs = read_table(spark, data_dir, "kmer_scores").select("run_id").distinct()
    sizes = selected.groupBy("run_id").agg(count("*").alias("n_selected"))
    with inputs.publish_output(spark, "kmer_selections") as output_dir:
        write_csv(
            runs.join(sizes, "run_id", "left").fillna(0),
            f"{output_dir}/selection_sizes",
        )
    return selected


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's ten most important k-mers with their sequences."""
    top_df = checkpointed(inputs.top_kmers(spark, data_dir))
    _publish_per_run(top_df, "top_kmers")
    return top_df


def top_kmers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training-set prevalence and mean abundance of all runs' top k-mers, per region."""
    top_df = importance.top_kmers(inputs.load_logged_scores(spark, data_dir))
    kmers = top_df.groupBy("kmer_id").agg(count("*").alias("n_runs"))
    return importance.carriers_by_class(
        inputs.cohorts(spark, data_dir).matrix, kmers, "region"
    )


def _publish_per_run(ranking: DataFrame, name: str) -> None:
    with inputs.publish_output(ranking.sparkSession, name) as output_dir:
        write_csv(
            partition_by_rank(ranking, "run_id"), f"{output_dir}/{name}", ["run_id"]
        )


def _load_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    ranking = importance.rank_importances(inputs.load_logged_scores(spark, data_dir))
    return checkpointed(
        ranking.select("run_id", "kmer_id", "top_rank", "importance", "cumulative")
    )
