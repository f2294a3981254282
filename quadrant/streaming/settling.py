"""Process out-of-order streams in event-time order.

Rows are buffered in a streaming aggregation until the watermark passes them. State is keyed by
series and time, which spreads a skewed series across many tasks. Finalized rows then go through
the same operators as historical data, so batch and streaming share one implementation.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.times import is_on_time, to_micros
from quadrant.sources.replay import replay_in_order
from quadrant.sources.storage import Location
from quadrant.sources.workspace import checkpointed
from quadrant.streaming.job import StreamJob

ALLOWED_LATENESS = timedelta(minutes=10)
# Rows exactly at the watermark are on time here but late in Spark, which has millisecond precision.
_WATERMARK_MARGIN = timedelta(milliseconds=1)


class OutOfOrderError(RuntimeError):
    """Raised when on-time rows reach the stream after the watermark may have passed them."""


class WatermarkedJob(StreamJob):
    """Base class for jobs with event time ``ts`` whose batches arrive in ``received_at`` order.

    Rows received more than ``lateness`` after their ``ts`` are dropped, so results do not depend on
    batch boundaries. No other rows are lost: the stream fails if files arrive far enough out of
    order to risk data loss. Use ``replay`` to order such files first.
    """

    input_schema: str
    settled_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, lateness: timedelta):
        super().__init__(spark, folder)
        self.lateness = lateness

    @abstractmethod
    def gather(self, df: DataFrame) -> DataFrame:
        """Aggregate on-time rows with one min or max, by keys that include ``ts`` or its window."""

    @abstractmethod
    def apply_settled(self, df: DataFrame, version: int) -> None:
        """Write ``version`` of the tables from finalized rows, all newer than any applied before."""

    def replay(self, table_path: str) -> None:
        """Stream a Parquet table in bounded batches ordered by ``received_at``, then close."""
        order_col = "received_at"
        for stream_df in replay_in_order(
            self.spark, table_path, self.input_schema, order_col, self.folder
        ):
            self.catch_up(stream_df)
        self.close()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay = f"{to_micros(self.lateness + _WATERMARK_MARGIN)} microseconds"
        on_time = is_on_time(self.lateness)
        agg_df = self.gather(stream_df.where(on_time).withWatermark("ts", delay))
        finalized_df = agg_df.toDF(*self.settled_columns).select(
            F.struct("*").alias("settled")
        )
        # Spark uses the minimum of the two watermarks. The second one, on ingestion time, prevents
        # a future-dated row from making all other rows late.
        arrivals_df = stream_df.withWatermark("received_at", delay).select(
            F.unix_micros("received_at").alias("received"),
            F.when(on_time, F.unix_micros("ts")).alias("dated"),
        )
        return finalized_df.unionByName(arrivals_df, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        df = checkpointed(batch_df)
        # Spark's watermark starts at the epoch.
        prev_max_received = (
            self._clock(batch_id - 1).read_json()
            if batch_id
            else to_micros(self.lateness) + 1
        )
        is_out_of_order = F.col("dated") < prev_max_received - to_micros(self.lateness)
        summary_df = df.agg(
            F.count("settled"), F.count_if(is_out_of_order), F.max("received")
        )
        n_finalized, n_out_of_order, max_received = summary_df.first()
        if n_out_of_order:
            raise OutOfOrderError(
                f"{n_out_of_order} rows of batch {batch_id} were received on time, but came after files "
                "with later rows; replay the files in order into a new folder"
            )
        self._clock(batch_id).write_json(
            max(prev_max_received, max_received or prev_max_received)
        )
        if n_finalized:
            self.apply_settled(
                df.where("settled IS NOT NULL").select("settled.*"), batch_id
            )

    def flush(self, version: int) -> None:
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        buffered_df = state_df.select("key.*", "value.*").toDF(*self.settled_columns)
        self.apply_settled(checkpointed(buffered_df), version)

    def _clock(self, batch_id: int) -> Location:
        """Return the location that stores the maximum ``received_at`` through ``batch_id``."""
        return Location(self.spark, f"{self.folder}/clock/{batch_id}")
