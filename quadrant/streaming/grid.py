"""Streaming resampling of scrape samples to a fixed interval."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.times import to_micros
from quadrant.operators.series import SCRAPE_INTERVAL, SERIES, filter_series
from quadrant.schemas import TABLE_SCHEMAS
from quadrant.streaming.settling import ALLOWED_LATENESS, WatermarkedJob

_SLOT_SCHEMA = (
    "job string, instance string, slot_start timestamp, last_ts timestamp, up double"
)


class GridStream(WatermarkedJob):
    """Appends each window's latest sample once, when the watermark passes it or on ``close``."""

    input_schema = TABLE_SCHEMAS["up_samples"]
    settled_columns = (*SERIES, "slot", "sample")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        step: timedelta = SCRAPE_INTERVAL,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder, lateness)
        self.step = step
        self._slots = self.table("slots", _SLOT_SCHEMA)

    def gather(self, df: DataFrame) -> DataFrame:
        window = F.window("ts", f"{to_micros(self.step)} microseconds")
        latest_sample = F.max(
            F.expr("struct(unix_micros(ts) AS time, -up AS minus_up)")
        )
        return filter_series(df).groupBy(*SERIES, window).agg(latest_sample)

    def apply_settled(self, df: DataFrame, version: int) -> None:
        slots_df = df.selectExpr(
            *SERIES,
            "slot.start AS slot_start",
            "timestamp_micros(sample.time) AS last_ts",
            "-sample.minus_up AS up",
        )
        self._slots.write(slots_df, version)

    def read(self) -> DataFrame:
        return self._slots.read()
