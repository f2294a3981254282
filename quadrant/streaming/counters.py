"""Streaming hit counts, word counts and confusion matrices.

Each is a streaming aggregation in update mode. Partial aggregation before the shuffle limits a hot
key to one row per task, and each micro-batch writes only the counts that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.metrics import accuracy, confusion_counts
from quadrant.functions.text import TokenRule
from quadrant.operators.words import count_words
from quadrant.streaming.job import StreamJob, write_stateful


class _Counter(StreamJob):
    output_mode = "update"
    keys: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = self.table("counts", self.schema, self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        write_stateful(self._counts, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()


class HitCounter(_Counter):
    """Maintains a running hit count per ``event_type``, counting each row as one hit."""

    keys = ("event_type",)
    schema = "event_type string, hits bigint"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(*self.keys).agg(F.count("*").alias("hits"))


class WordCounter(_Counter):
    """Maintains word counts over a stream of ``line`` values. State never expires."""

    keys = ("word",)
    schema = "word string, n bigint"

    def __init__(
        self, spark: SparkSession, folder: str, rule: TokenRule = TokenRule.TOKENIZED
    ):
        super().__init__(spark, folder)
        self.rule = rule

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_words(stream_df, self.rule)


class ConfusionCounter(_Counter):
    """Maintains a confusion matrix and accuracy per scenario and model over a prediction stream."""

    keys = ("scenario", "model")
    schema = (
        "scenario string, model string, tn bigint, fp bigint, fn bigint, tp bigint, "
        "n_ignored bigint, accuracy double"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        counts_df = stream_df.groupBy(*self.keys).agg(
            *confusion_counts(), F.count("*").alias("n_rows")
        )
        return counts_df.withColumns(
            {
                "n_ignored": F.expr("n_rows - tn - fp - fn - tp"),
                "accuracy": accuracy().fraction(),
            }
        )
