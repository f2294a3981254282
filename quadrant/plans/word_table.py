"""A word-count table that merges each batch of ``word<TAB>count`` lines exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators.skew import lookup_join
from quadrant.operators.words import EXACT_SUM_TYPE, sum_pairs
from quadrant.sources.versioned import VersionedTable
from quadrant.sources.workspace import checkpointed


class WordCountTable:
    """Word counts and the names of merged batches.

    Both row types are stored in one table, so a batch's counts and name are committed atomically.
    An interrupted merge can never leave one without the other.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"kind string, name string, n {EXACT_SUM_TYPE}, n_batches bigint, inserted boolean"
        self._table = VersionedTable(spark, path, schema, keys=["kind", "name"])

    def create(self, counts: DataFrame) -> None:
        """Create the table from the initial ``(word, n)`` counts, unless it already exists."""
        word_rows = counts.selectExpr(
            "'word' AS kind", "word AS name", "n", "0 AS n_batches", "false AS inserted"
        )
        self._table.write(word_rows, version=0)

    def merge(self, lines: DataFrame, batch_col: str = "folder") -> None:
        """Add the counts from batches not yet merged; ``batch_col`` identifies each batch."""
        version = self._table.next_version()
        current = self._table.read(before=version)
        seen = current.where("kind = 'batch'").select(F.col("name").alias(batch_col))
        new_batches = checkpointed(
            lines.select(batch_col).distinct().join(seen, batch_col, "anti")
        )
        if new_batches.isEmpty():
            return

        batch_counts = sum_pairs(lines, by=[batch_col], sum_type=EXACT_SUM_TYPE)
        increments = (
            lookup_join(
                batch_counts, new_batches, batch_col, spread_by=["word"], like=lines
            )
            .groupBy(F.col("word").alias("name"))
            .agg(F.sum("n").alias("added"), F.count("*").alias("added_batches"))
        )
        word_rows = increments.join(
            current.where("kind = 'word'"), "name", "left"
        ).selectExpr(
            "'word' AS kind",
            "name",
            "coalesce(n, 0) + added AS n",
            "coalesce(n_batches, 0) + added_batches AS n_batches",
            "coalesce(inserted, true) AS inserted",
        )
        batch_rows = new_batches.select(
            F.lit("batch").alias("kind"), F.col(batch_col).alias("name")
        )
        self._table.write(
            word_rows.unionByName(batch_rows, allowMissingColumns=True), version
        )

    def read(self) -> DataFrame:
        """Return ``(word, n, n_batches, inserted)``; ``inserted`` flags words added by a batch."""
        words = self._table.read().where("kind = 'word'")
        return words.selectExpr(
            "name AS word", "bigint(n) AS n", "n_batches", "inserted"
        )
