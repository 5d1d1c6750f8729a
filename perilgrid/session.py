"""Default Spark configuration and concurrent execution of independent steps."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# A sort or shuffle task buffers all its rows, and feed rows are over ten times larger in memory
# than in Parquet. Cap the input split size so that larger inputs produce more tasks.
SPLIT_BYTES = 16 << 20

# Parquet files can only be split at row group boundaries, so write small row groups.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": str(SPLIT_BYTES // 2)}

DEFAULT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
    # Shuffle data is less compact than Parquet, so a task can handle more bytes of it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * SPLIT_BYTES),
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete a step's shuffle files once its result is written, not at the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Small Arrow batches limit Python worker memory when rows contain long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # The JVM doesn't JIT-compile larger methods, so skip whole-stage codegen for those stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A JSON response with duplicate keys is still usable.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Keep streaming state on executor disks, and upload only the changelog for each micro-batch.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    # In local mode, listing partitions on the driver is faster than scheduling a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Local tasks are cheap, so even a small write to many partitions should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}

_MIN_CLUSTER_PARTITIONS = 4_000
_DEFAULTS_APPLIED_KEY = "perilgrid.defaultsApplied"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def default_settings(local: bool, cores: int) -> dict[str, str]:
    """Return the default settings for local mode or a cluster, given the current core count."""
    if local:
        return (
            DEFAULT_SETTINGS
            | LOCAL_SETTINGS
            | {"spark.sql.shuffle.partitions": str(cores)}
        )
    # AQE coalesces small shuffle partitions but rarely splits large ones, and the cluster may
    # scale up. Start with a high partition count and let AQE reduce it to fit the data.
    partitions = max(_MIN_CLUSTER_PARTITIONS, 4 * cores)
    return (
        DEFAULT_SETTINGS
        | CLUSTER_SETTINGS
        | {"spark.sql.shuffle.partitions": str(partitions)}
    )


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings without overriding any already set on the session."""
    if spark.conf.get(_DEFAULTS_APPLIED_KEY, None):
        return spark
    settings = default_settings(is_local(spark), spark.sparkContext.defaultParallelism)
    settings[_DEFAULTS_APPLIED_KEY] = "true"
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one on the master set by ``spark-submit``."""
    # Recording a call site for every column operator makes building a plan several times slower.
    base = {
        "spark.app.name": "perilgrid",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.config(map=base | dict(settings or {}))
    return apply_defaults(SparkSession.getActiveSession() or builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that a large feed doesn't block a small one.

    Waits for all steps to finish, then raises the first failure in submission order, if any.
    """
    steps = list(steps)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
