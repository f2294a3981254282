"""Read input tables (one Parquet file or folder each) and build small local DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrant.schemas import TABLE_SCHEMAS
from quadrant.session import task_count

BATCH_BYTES_SETTING = "spark.quadrant.batchBytes"
BATCH_BYTES_PER_TASK = 64 << 20
# Spark's default maxFileAge skips new files over a week older than the latest file it has seen.
_ANY_FILE_AGE = "365000d"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``, using its declared schema if it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{base_path}/{name}.parquet")


def read_tables(spark: SparkSession, base_path: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_path, name) for name in names]


def stream_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a table as a file stream: existing files first, then new files as they arrive."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return stream_files(spark, f"{base_path}/{{{name}}}.parquet", TABLE_SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in ``folder``, regardless of their age.

    A backlog is processed oldest first, in micro-batches limited by ``files_per_batch`` if set,
    otherwise by ``batch_bytes``.
    """
    if files_per_batch:
        limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        limit = {"maxBytesPerTrigger": batch_bytes(spark)}
    return spark.readStream.load(
        folder, file_format, schema, maxFileAge=_ANY_FILE_AGE, **limit
    )


def batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, in bytes."""
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING, str(BATCH_BYTES_PER_TASK * task_count(spark))
        )
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
