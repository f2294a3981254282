"""SparkSession setup for the CLI and tests, plus parallelism helpers."""

import statistics
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
DEFAULT_PARALLELISM = "spark.default.parallelism"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# RocksDB keeps state on disk, off the heap; changelog checkpoints upload only each batch's changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

_partition_override_lock = threading.Lock()
_active_partition_overrides: set[object] = set()


def build_session(
    app_name: str = "quadrant",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for stages that Spark does not coalesce automatically.

    In local mode, Spark's default of 200 would only produce many small tasks and files.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if _is_untuned_local(spark):
        return num_cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), num_cores)


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total storage memory of the current executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # The driver is also listed, but it caches data only when there are no separate executors.
    return max(
        statistics.median_low(storage_bytes or [0]) * max(len(storage_bytes) - 1, 1), 1
    )


@contextmanager
def streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store and shuffle partition defaults while starting a stream.

    Both are fixed once a query first starts. Values already set on the session take precedence.
    """
    defaults = _STATE_SETTINGS | {SHUFFLE_PARTITIONS: str(task_count(spark))}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def narrow_shuffles(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Cap Spark ML shuffles over ``tasks`` input partitions at one reduce task per core.

    By default there is one reduce task per map task, so the shuffle block count is quadratic.
    The override is application-wide and lasts until the last overlapping ``with`` block exits.
    An explicitly configured ``spark.default.parallelism`` is left unchanged.
    """
    conf = spark.sparkContext._jsc.sc().conf()
    token = object()
    with _partition_override_lock:
        num_cores = spark.sparkContext.defaultParallelism
        if tasks > num_cores and (
            _active_partition_overrides or not conf.contains(DEFAULT_PARALLELISM)
        ):
            conf.set(DEFAULT_PARALLELISM, str(num_cores))
            _active_partition_overrides.add(token)
    try:
        yield
    finally:
        with _partition_override_lock:
            if _active_partition_overrides == {token}:
                conf.remove(DEFAULT_PARALLELISM)
            _active_partition_overrides.discard(token)


def _is_untuned_local(spark: SparkSession) -> bool:
    is_local = spark.sparkContext.master.startswith("local")
    return is_local and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
