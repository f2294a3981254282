"""Track each server's current state from a stream of health checks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators.health import (
    SERVER_KEY,
    STATE_SCHEMA,
    HealthRule,
    update_states,
)
from quadrant.schemas import TABLE_SCHEMAS
from quadrant.streaming.settling import ALLOWED_LATENESS, WatermarkedJob


class HealthStream(WatermarkedJob):
    """Upserts one row per server, persisting the current streak so that it survives restarts."""

    input_schema = TABLE_SCHEMAS["health_checks"]
    settled_columns = (*SERVER_KEY, "ts", "ok")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: HealthRule = HealthRule(),
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder, lateness)
        self.rule = rule
        self._states = self.table("states", STATE_SCHEMA, keys=SERVER_KEY)

    def gather(self, df: DataFrame) -> DataFrame:
        return df.where("ok IS NOT NULL").groupBy(*SERVER_KEY, "ts").agg(F.min("ok"))

    def apply_settled(self, df: DataFrame, version: int) -> None:
        previous_states_df = self._states.read(before=version)
        self._states.write(update_states(previous_states_df, df, self.rule), version)

    def read(self) -> DataFrame:
        return self._states.read().drop("last_ok", "streak")
