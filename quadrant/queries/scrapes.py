"""Status, resampling and alerting queries over the scrape results in ``up_samples``."""

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators import alerts, series
from quadrant.operators.alerts import AlertRule
from quadrant.sources.tables import read_table
from quadrant.sources.workspace import output_path
from quadrant.streaming.alerts import AlertStream
from quadrant.streaming.grid import GridStream

_SERVICES_FILTER = "job = 'services'"
_ON_TIME = "epoch_us(received_at) - epoch_us(ts) <= 600000000"


def _samples_sql(*conditions: str) -> str:
    return f"""
        SELECT job, instance, ts, min(up) AS up FROM up_samples
        WHERE {" AND ".join(("NOT isnan(up)", *conditions))} GROUP BY ALL"""


def _episodes_sql(*conditions: str) -> str:
    """Build SQL that groups down samples into episodes by the next up sample's time (or NULL)."""
    return f"""
        SELECT instance, started_at, max(ts) AS last_down_at, count(*) AS n_samples,
               min(ts) FILTER (ts >= started_at + INTERVAL 5 MINUTE) AS fired_at,
               if(fired_at IS NULL, 'pending', 'firing') AS alert_state, resolved_at
        FROM (SELECT *, min(ts) OVER (PARTITION BY instance, resolved_at) AS started_at
              FROM (SELECT *, min(ts) FILTER (up >= 1)
                                  OVER (PARTITION BY instance ORDER BY ts DESC) AS resolved_at
                    FROM ({_samples_sql(*conditions)}))
              WHERE up < 1)
        GROUP BY instance, started_at, resolved_at"""


def _read_up_samples(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "up_samples")


def select_series_by_labels(
    spark: SparkSession, tables: str, job: str = "services"
) -> DataFrame:
    """Return the latest reading for each instance of a job, as shown on a target status page."""
    return series.get_latest_readings(_read_up_samples(spark, tables), job)


LATEST_READINGS_SQL = f"""
    SELECT instance, count(*) AS n_samples, max(ts) AS last_ts, arg_max(up, ts) AS last_up,
           max(ts) FILTER (up >= 1) AS last_seen_up_at
    FROM ({_samples_sql(_SERVICES_FILTER)}) GROUP BY instance"""


def sample_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Resample each series to the 30-second scrape grid and count missed scrapes."""
    return series.resample_to_grid(_read_up_samples(spark, tables))


SAMPLE_GRID_SQL = f"""
    SELECT *, coalesce(date_diff('second', lag(slot_start) OVER earlier, slot_start) // 30 - 1, 0)
                  AS missed_before
    FROM (SELECT job, instance, time_bucket(INTERVAL 30 SECOND, ts) AS slot_start,
                 arg_max(up, ts) AS up, count(*) AS n_samples
          FROM ({_samples_sql()}) GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY job, instance ORDER BY slot_start)"""


def sample_grid_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Resample the stream to the 30-second grid, accepting samples up to ten minutes late."""
    job = GridStream(spark, output_path(spark, "grid"))
    job.replay(f"{tables}/up_samples.parquet")
    return job.read()


ON_TIME_GRID_SQL = f"""
    SELECT job, instance, time_bucket(INTERVAL 30 SECOND, ts) AS slot_start, max(ts) AS last_ts,
           arg_max(up, ts) AS up
    FROM ({_samples_sql(_ON_TIME)}) GROUP BY ALL"""


def instance_availability(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hourly availability per instance for dashboard reporting."""
    return series.hourly_availability(_read_up_samples(spark, tables))


HOURLY_AVAILABILITY_SQL = f"""
    SELECT job, instance, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS n_samples,
           count(*) FILTER (up < 1) AS n_down, count(*) FILTER (up >= 1) / count(*) AS availability,
           count(*) FILTER (up < 1 AND up_before >= 1) AS n_drops
    FROM (SELECT *, lag(up) OVER (PARTITION BY job, instance ORDER BY ts) AS up_before
          FROM ({_samples_sql()}))
    GROUP BY ALL"""


def instance_down_alerts(
    spark: SparkSession, tables: str, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Return each service instance's downtime episodes and whether each one fired an alert."""
    return alerts.find_alert_episodes(_read_up_samples(spark, tables), rule)


DOWN_EPISODES_SQL = _episodes_sql(_SERVICES_FILTER)


def instance_down_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Fire and resolve five-minute instance-down alerts from a stream of out-of-order samples."""
    job = AlertStream(spark, output_path(spark, "alerts"))
    job.replay(f"{tables}/up_samples.parquet")
    return job.read()


ON_TIME_ALERTS_SQL = f"""
    SELECT instance, started_at, fired_at, resolved_at
    FROM ({_episodes_sql(_SERVICES_FILTER, _ON_TIME)}) WHERE fired_at IS NOT NULL"""


def alert_rule_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the instance-down rule, evaluating it once a minute as a monitoring server would."""
    return alerts.backfill(_read_up_samples(spark, tables))


ALERT_TICKS_SQL = f"""
    WITH active AS (
        SELECT instance, time_bucket(INTERVAL 1 MINUTE, ts) + to_minutes(later) AS tick
        FROM (SELECT *, unnest(range(6)) AS later FROM ({_samples_sql(_SERVICES_FILTER)}))
        WHERE ts <= tick AND ts > tick - INTERVAL 5 MINUTE
        GROUP BY instance, tick HAVING arg_max(up, ts) < 1),
    runs AS (
        SELECT *, tick - to_minutes(row_number() OVER (PARTITION BY instance ORDER BY tick)) AS run
        FROM active)
    SELECT instance, tick, min(tick) OVER (PARTITION BY instance, run) AS active_since,
           if(tick >= active_since + INTERVAL 5 MINUTE, 'firing', 'pending') AS alert_state
    FROM runs"""
