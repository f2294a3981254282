"""Replay a stored table as a stream of ordered micro-batches, regardless of its file layout."""

import math
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.session import task_count
from quadrant.sources.storage import Location
from quadrant.sources.tables import batch_bytes, stream_files
from quadrant.sources.workspace import unique_name


def replay_in_order(
    spark: SparkSession, table_path: str, schema: str, order_by: str, folder: str
) -> Iterator[DataFrame]:
    """Move a table into an inbox folder batch by batch, yielding the inbox stream after each one.

    The table is first range-partitioned by ``order_by`` into staging files under ``folder``.
    After an interruption, rerunning with the same ``folder`` resumes with the remaining files.
    """
    files_per_batch = task_count(spark)
    marker = Location(spark, f"{folder}/replay.json")
    is_resumed = marker.exists()
    replay_id = marker.read_json() if is_resumed else unique_name("replay")
    staging = f"{folder}/{replay_id}/waiting"
    inbox = f"{folder}/{replay_id}/inbox"
    if is_resumed:
        yield _stream_all_new_files(spark, inbox, schema)
    else:
        n_batches = max(
            1, math.ceil(Location(spark, table_path).size() / batch_bytes(spark))
        )
        df = spark.read.schema(schema).parquet(table_path)
        partitioned_df = df.repartitionByRange(
            n_batches * files_per_batch, order_by, F.hash(*df.columns)
        )
        partitioned_df.write.parquet(staging)
        Location(spark, inbox).make_folder()
        marker.publish_json(replay_id)

    parts = [
        part for part in Location(spark, staging).names() if part.startswith("part-")
    ]
    for _, batch in groupby(
        sorted(parts, key=_parse_part_number),
        lambda p: _parse_part_number(p) // files_per_batch,
    ):
        for part in batch:
            Location(spark, f"{staging}/{part}").move_to(
                Location(spark, f"{inbox}/{part}")
            )
        yield _stream_all_new_files(spark, inbox, schema)
    if not is_resumed:
        Location(spark, f"{folder}/{replay_id}").remove()


def _stream_all_new_files(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Stream all new files in a single micro-batch.

    Spark would otherwise batch them by modification time, which does not match the replay order.
    """
    return stream_files(spark, inbox, schema, files_per_batch=2**31 - 1)


def _parse_part_number(part: str) -> int:
    return int(part.split("-")[1])
