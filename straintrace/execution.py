"""Cluster execution helpers: reliable checkpoints, bounded collects and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from straintrace.errors import InputError, SizeLimitError

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset and get a temporary folder instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_single_machine(spark):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="straintrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/straintrace/{name}-{uuid.uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a shared scratch directory and delete it when the context exits."""
    temp_dir = new_scratch_path(spark, name)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df`, raising a `SizeLimitError` naming `description` if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"found more than {limit:,} {description}")
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which needs no Spark job and has known size statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for CPU-bound work, regardless of input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_heap_mb_per_core(spark: SparkSession) -> float:
    """Return the JVM heap available per core, in megabytes."""
    sc = spark.sparkContext
    if _is_single_machine(spark):
        heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
        return heap_bytes / 2**20 / sc.defaultParallelism
    executor_memory = sc.getConf().get("spark.executor.memory", "1g").lower()
    amount, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", executor_memory).groups()
    cores = int(sc.getConf().get("spark.executor.cores", "1"))
    return int(amount) * 1024.0 ** ("kmgt".index(unit or "m") - 1) / cores


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run an independent Spark action per item concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def _is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
