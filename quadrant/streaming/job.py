"""Base class for streaming jobs that store a checkpoint and versioned tables in one directory."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrant.session import streaming_defaults
from quadrant.sources.storage import Location
from quadrant.sources.versioned import VersionedTable


def write_stateful(table: VersionedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Write one micro-batch of a stateful streaming query.

    Spark commits a batch's state only when its rows are consumed, so a replayed batch must be
    fully evaluated even if the table already has that version.
    """
    if table.has_version(batch_id):
        batch_df.write.format("noop").mode("append").save()
    table.write(batch_df, batch_id)


class StreamJob(ABC):
    """Writes a stream to tables under ``folder``, resuming from its checkpoint on restart.

    Each micro-batch uses its batch id as the table version. A batch replayed after a crash skips
    the versions it already committed, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.checkpoint = f"{folder}/checkpoint"

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute", else ``availableNow``."""
        if self._closed_marker().exists():
            raise RuntimeError(
                f"the stream in {self.folder} was closed and cannot resume"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        with streaming_defaults(self.spark):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()

    def close(self) -> None:
        """Permanently close the stream and flush buffered rows. Idempotent."""
        n_started, n_committed = (
            self._batches_in(log_name) for log_name in ("offsets", "commits")
        )
        if n_started != n_committed:
            raise RuntimeError(
                "the last batch is unfinished; let the stream catch up first"
            )
        if not self._closed_marker().exists():
            self._closed_marker().publish_json({})
        if n_committed:
            self.flush(n_committed)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query plan."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``transform``'s output to the tables."""

    def flush(self, version: int) -> None:
        """Write rows buffered while awaiting late data as the final version. No-op by default."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def table(self, name: str, schema: str, keys: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _batches_in(self, log_name: str) -> int:
        return Location(self.spark, f"{self.checkpoint}/{log_name}").next_number()

    def _closed_marker(self) -> Location:
        return Location(self.spark, f"{self.folder}/closed")
