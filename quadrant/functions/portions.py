"""Batching helpers that bound Python worker memory regardless of partition size."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default 10,000-row batches are copied several times, all outside the executor's heap.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return slices whose ``sizes`` sum to about ``target_size``. Oversized items are not split."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*slice_starts, len(sizes)])]


def release_memory() -> None:
    """Release unused Arrow memory so reused Python workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
