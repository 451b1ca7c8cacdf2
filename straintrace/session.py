"""SparkSession factories for CLI jobs and local runs."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Acts as the minimum file split size. A stored count takes about two bytes, so the 4 MB default
    # puts two million rows in one task while other cores sit idle.
    "spark.sql.files.openCostInBytes": "512k",
    # Let Spark clean up this application's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training reuses a few hundred plans, so the default of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column takes longer than most small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Streaming state grows with the sample count, so jobs keep it on disk in RocksDB and use
# changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_job_session(app_name: str) -> SparkSession:
    """Create a session that leaves the master, memory and partition count to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SETTINGS | _STATE_STORE_SETTINGS)
        .getOrCreate()
    )


def create_local_session(cores: int = 8, memory: str = "12g") -> SparkSession:
    """Create a local session with one shuffle partition per core and error-only logging."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("straintrace")
        .config(map=_SETTINGS)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
