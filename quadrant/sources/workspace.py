"""Store intermediate results on shared storage so they survive executor loss.

Each application creates its own scratch folder and deletes it on exit. Persistent outputs of
named queries go to a separate output folder.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from quadrant.functions.sql import quoted
from quadrant.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.quadrant.outputDir"

_scratch_folder_lock = threading.Lock()
_scratch_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, creating it if needed."""
    sc = spark.sparkContext
    with _scratch_folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(checkpoint_dir or _local_folder(sc.master))
    return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="quadrant-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique persistent path under ``OUTPUT_SETTING`` or ``<shared folder>/outputs``."""
    root = spark.conf.get(OUTPUT_SETTING, None) or f"{shared_folder(spark)}/outputs"
    return f"{root}/{unique_name(purpose)}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder that is deleted when the application exits."""
    root = shared_folder(spark)
    with _scratch_folder_lock:
        if root not in _scratch_folders:
            _scratch_folders[root] = f"{root}/{unique_name('scratch')}"
            scratch_folder = Location(spark, _scratch_folders[root])
            scratch_folder.make_folder()
            atexit.register(_remove_if_reachable, scratch_folder)
    return f"{_scratch_folders[root]}/{unique_name(purpose)}"


def _remove_if_reachable(folder: Location) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new ``scratch_path`` and delete it when the ``with`` block exits."""
    path = scratch_path(spark, purpose)
    try:
        yield path
    finally:
        Location(spark, path).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a reliable checkpoint and return the result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back.

    Unlike a checkpoint, this allows column pruning downstream. Fails if ``path`` already exists,
    and uses a scratch path if it is omitted.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(quoted, rows.columns)) if partition_by else stored_df
