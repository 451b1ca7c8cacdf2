"""Tests for checkpoint directory resolution and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from straintrace import execution
from straintrace.errors import InputError


def make_session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_checkpoints_use_shared_dir(spark):
    assert execution.checkpointed(spark.range(5)).count() == 5
    assert execution.get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert execution.new_scratch_path(spark, "a") != execution.new_scratch_path(
        spark, "a"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(make_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    spark = make_session_without_checkpoint_dir("local[8]")
    shared_dir = execution.get_shared_dir(spark)
    assert Path(shared_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    sizes = list(range(12, 0, -1))
    assert (
        execution.map_concurrently(spark, lambda n: spark.range(n).count(), sizes)
        == sizes
    )
    with pytest.raises(ZeroDivisionError):
        execution.map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
