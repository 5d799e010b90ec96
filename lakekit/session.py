"""Spark session setup, configuration, and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Split a skewed join key once it exceeds one task's worth of data, even if that adds a shuffle.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Preserve write parallelism when many table partitions receive only a few rows each.
PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# Let a task write to a few table partitions concurrently instead of sorting rows by partition.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# Must be set at startup. The last two let micro-batches and merges reuse the codegen cache.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Applied only if not already set by the cluster or the caller.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    **SKEW_JOIN_SETTINGS,
}

# An autoscaling cluster may still have very few cores when its parallelism is read.
_MIN_LISTING_TASKS = 16


def build_session(
    name: str = "lakekit", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for the jobs; `settings` overrides them."""
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    apply_missing_settings(spark, {**_SQL_DEFAULTS, **get_listing_config(spark)})
    return spark


def get_listing_config(spark: SparkSession) -> dict[str, str]:
    """Return the config to list files with one task per core instead of Spark's one per path."""
    num_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session."""
    applied_keys = apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    Also sets it as Spark's checkpoint directory if there is none yet. Only a local session may
    omit the setting, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lakekit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/lakekit-{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that executor loss cannot change the result."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block; lost partitions are recomputed."""
    # Let AQE size the cached partitions as it does for any other shuffle output.
    cache_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_settings(rows.sparkSession, cache_settings):
        rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def rebalance_if_needed(rows: DataFrame) -> DataFrame:
    """Rebalance `rows` before expensive per-row work if too few partitions could leave cores idle.

    An input with more partitions than cores is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() > num_cores else rows.hint("rebalance")


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Run `job(item)` for each item in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
