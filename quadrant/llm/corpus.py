"""Helpers for reading corpus tables and building row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.sources.storage import Location

ROW_KEY_COLUMNS = ("row_id", "text_hash")
MAX_ID = 2**63 - 1
SINGLE_SCAN_BYTES = 128 << 20


def read_corpus(
    spark: SparkSession, base_path: str, name: str = "documents"
) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``, treating the first column as the id.

    A single small file is scanned by one task, so it is repartitioned to parallelise later stages.
    """
    path = f"{base_path}/{name}.parquet"
    df = spark.read.parquet(path)
    if len(df.inputFiles()) == 1 and Location(spark, path).size() <= SINGLE_SCAN_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``ROW_KEY_COLUMNS``, which are never null and are equal only for duplicate rows.

    The key orders rows by id (nulls last), then by text hash.
    """
    row_id = F.coalesce(F.col(id_column).cast("bigint"), F.lit(MAX_ID))
    return [row_id.alias("row_id"), F.xxhash64(text_column).alias("text_hash")]
