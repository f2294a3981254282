"""Hit counters over ``events``, where every row is one hit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators.hits import number_hits
from quadrant.sources.tables import read_table, stream_table
from quadrant.sources.workspace import output_path
from quadrant.streaming.counters import HitCounter


def hit_counter_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Count streaming hits per event type, persisting the counts across restarts."""
    counter = HitCounter(spark, output_path(spark, "hit-counter"))
    counter.catch_up(stream_table(spark, tables, "events"))
    return counter.read()


HIT_COUNTS_SQL = "SELECT event_type, count(*) AS hits FROM events GROUP BY event_type"


def hit_sequence(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each stored hit a sequence number, both globally and within its event type."""
    row_id = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    hits = read_table(spark, tables, "events").withColumn("copy_id", row_id)
    return number_hits(hits, "copy_id")


HIT_NUMBERS_SQL = """
    SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY hit_number) AS type_hit_number
    FROM (SELECT row_number() OVER (ORDER BY ts NULLS LAST, event_id, event_type NULLS LAST)
                     AS hit_number,
                 event_id, event_type
          FROM events)"""
