"""Tests for repartitioning a small corpus across all cores."""

import pytest
from pyspark.sql.functions import spark_partition_id

from straintrace.llm import corpus


@pytest.mark.parametrize("n_files", [1, 8])
def test_repartitions_only_with_few_files_and_leaves_no_empty_partitions(
    spark, tmp_path, n_files
):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.openCostInBytes", 1000)
    session.range(80_000, numPartitions=n_files).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs = corpus.read_table(session, str(tmp_path), "documents")
    assert docs.rdd.getNumPartitions() == n_cores
    assert (corpus.spread(docs) is docs) == (n_files == n_cores)
    assert (
        corpus.spread(docs).select(spark_partition_id()).distinct().count() == n_cores
    )
