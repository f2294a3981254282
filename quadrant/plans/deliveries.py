"""Jobs that ingest catalog deliveries and upsert them into the catalog table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrant.operators.deliveries import accepted, parse_lines
from quadrant.schemas import SKY, CatalogLayout
from quadrant.sources.versioned import VersionedTable
from quadrant.sources.workspace import stored


def ingest(
    lines: DataFrame, output_folder: str, layout: CatalogLayout = SKY
) -> DataFrame:
    """Parse each line once and write it to the partition ``shelf=accepted`` or ``shelf=quarantine``.

    Accepted lines become typed rows; quarantined lines keep their raw text, with the reason in
    ``line_status``. Returns ``file_name, line_no, line_status`` and the catalog columns per line.
    """
    parsed = parse_lines(lines.select("file_name", "line_no", "line"), layout)
    is_valid = F.col("line_status") == "ok"
    partition = F.when(is_valid, "accepted").otherwise("quarantine")
    routed = parsed.withColumns(
        {"line": F.when(~is_valid, F.col("line")), "shelf": partition}
    )
    return stored(routed, output_folder, partition_by=["shelf"]).drop("line", "shelf")


class CatalogTable:
    """A catalog table with one row per object, updated by upserting deliveries.

    Each row records its source line and is only overwritten by a later one, so merges are
    idempotent and independent of delivery order.
    """

    _PRECEDENCE = ("arrived_at", "source_file", "line_no")

    def __init__(self, spark: SparkSession, path: str, layout: CatalogLayout = SKY):
        self.layout = layout
        provenance = (
            "origin string, arrived_at timestamp, source_file string, line_no bigint"
        )
        self._table = VersionedTable(
            spark, path, f"{layout.schema}, {provenance}", [layout.key]
        )

    def create(self, catalog: DataFrame) -> None:
        """Create the table from the distinct rows of ``catalog``, unless it already exists."""
        self._table.write(
            catalog.distinct().withColumn("origin", F.lit("catalog")), version=0
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the valid records from ``(file_name, line_no, line, arrived_at)`` rows."""
        key = self.layout.key
        precedence = F.struct(*self._PRECEDENCE)
        latest_first = Window.partitionBy(key).orderBy(*map(F.desc, self._PRECEDENCE))
        latest = (
            accepted(parse_lines(lines, self.layout))
            .withColumnRenamed("file_name", "source_file")
            .withColumn("place", F.row_number().over(latest_first))
            .where("place = 1")
        )
        version = self._table.next_version()
        current = self._table.read(before=version).select(
            key, "origin", precedence.alias("stored")
        )
        changes = (
            latest.join(current, key, "left")
            .where(F.col("stored.arrived_at").isNull() | (precedence > F.col("stored")))
            .withColumn(
                "origin", F.expr("if(origin != 'inserted', 'updated', 'inserted')")
            )
        )
        self._table.write(changes, version)

    def read(self) -> DataFrame:
        """Read the catalog with ``origin`` ("catalog"/"updated"/"inserted") and ``source_file``."""
        return self._table.read().drop("arrived_at", "line_no")
