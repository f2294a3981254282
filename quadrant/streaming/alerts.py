"""Fire and resolve alerts from a stream of scrape samples."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators.alerts import AlertRule, find_alert_episodes
from quadrant.operators.series import SERIES, filter_series
from quadrant.schemas import TABLE_SCHEMAS
from quadrant.streaming.settling import ALLOWED_LATENESS, WatermarkedJob

_ALERT_SCHEMA = (
    "instance string, started_at timestamp, fired_at timestamp, resolved_at timestamp"
)


class AlertStream(WatermarkedJob):
    """Upserts each alert when it fires and again when it resolves.

    The state consists of the open episodes. Each is fully described by its first sample and the
    sample that fired the alert, so these are reconstructed and prepended to the new samples.
    """

    input_schema = TABLE_SCHEMAS["up_samples"]
    settled_columns = (*SERIES, "ts", "up")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: AlertRule = AlertRule(),
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder, allowed_lateness)
        self.rule = rule
        self._recent = self.table(
            "recent_episodes", f"{_ALERT_SCHEMA}, is_news boolean"
        )
        self._alerts = self.table(
            "alerts", _ALERT_SCHEMA, keys=["instance", "started_at"]
        )

    def gather(self, df: DataFrame) -> DataFrame:
        return (
            filter_series(df, job=self.rule.job).groupBy(*SERIES, "ts").agg(F.min("up"))
        )

    def apply_settled(self, df: DataFrame, version: int) -> None:
        open_df = self._recent.read(before=version).where("resolved_at IS NULL")
        state_samples_df = open_df.select(
            F.lit(self.rule.job).alias("job"),
            "instance",
            F.explode(F.array_compact(F.array("started_at", "fired_at"))).alias("ts"),
            F.lit(float("-inf")).alias("up"),
        )
        episodes_df = find_alert_episodes(state_samples_df.unionByName(df), self.rule)
        previous_df = open_df.selectExpr(
            "instance", "started_at", "fired_at AS announced_at"
        )
        should_emit = F.isnotnull("fired_at") & (
            F.isnull("announced_at") | F.isnotnull("resolved_at")
        )
        episodes_df = episodes_df.join(previous_df, ["instance", "started_at"], "left")
        self._recent.replace(episodes_df.withColumn("is_news", should_emit), version)
        self._alerts.write(
            self._recent.read(before=version + 1).where("is_news"), version
        )

    def read(self) -> DataFrame:
        """Return one row per fired episode. ``resolved_at`` is null while the alert is active."""
        return self._alerts.read()
