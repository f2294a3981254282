"""Server and pool health from the load-balancer checks in ``health_checks``."""

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators import health
from quadrant.operators.health import HealthRule
from quadrant.sources.tables import read_table
from quadrant.sources.workspace import output_path
from quadrant.streaming.health import HealthStream

COMPARED_RULES = tuple(
    HealthRule(fall, rise) for fall in (1, 2, 3) for rise in (1, 2, 3)
)

_ON_TIME = "epoch_us(received_at) - epoch_us(ts) <= 600000000"


def _distinct_checks_sql(condition: str = "true") -> str:
    return f"""
        SELECT backend, server_name, ts, bool_and(ok) AS ok FROM health_checks
        WHERE ok IS NOT NULL AND {condition} GROUP BY ALL"""


def _states(condition: str = "true") -> str:
    """Build server state SQL for fall=2, rise=1: down exactly when the last two checks failed."""
    return f"""
        SELECT *, NOT ok AND NOT lag(ok, 1, true) OVER server AS down,
               NOT lag(ok, 1, true) OVER server AND NOT lag(ok, 2, true) OVER server AS was_down,
               min(ts) OVER server AS first_ts, lead(ts) OVER server AS next_ts
        FROM ({_distinct_checks_sql(condition)})
        WINDOW server AS (PARTITION BY backend, server_name ORDER BY ts)"""


def _read_health_checks(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "health_checks")


def server_health_transitions(
    spark: SparkSession, tables: str, rule: HealthRule = HealthRule()
) -> DataFrame:
    """Return each server's UP/DOWN state transitions."""
    return health.transitions(_read_health_checks(spark, tables), rule)


HEALTH_TRANSITIONS_SQL = f"""
    SELECT backend, server_name, ts, if(down, 'DOWN', 'UP') AS new_state,
           (epoch_us(ts) - epoch_us(coalesce(lag(ts) OVER server, first_ts))) / 1e6
               AS seconds_before
    FROM ({_states()}) WHERE down <> was_down
    WINDOW server AS (PARTITION BY backend, server_name ORDER BY ts)"""


def server_health_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a table of current server states from a stream of out-of-order health checks."""
    job = HealthStream(spark, output_path(spark, "health"))
    job.replay(f"{tables}/health_checks.parquet")
    return job.read()


CURRENT_STATES_SQL = f"""
    SELECT backend, server_name, if(arg_max(down, ts), 'DOWN', 'UP') AS current_state,
           coalesce(max(ts) FILTER (down <> was_down), min(ts)) AS state_since,
           count(*) FILTER (down AND NOT was_down) AS n_falls, max(ts) AS last_check_at
    FROM ({_states(_ON_TIME)}) GROUP BY backend, server_name"""


def health_rule_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the checks under nine fall/rise settings to compare flapping and downtime."""
    return health.compare_rules(_read_health_checks(spark, tables), COMPARED_RULES)


RULE_COMPARISON_SQL = f"""
    WITH recent AS (
        SELECT *, [ok, lag(ok) OVER server, lag(ok, 2) OVER server] AS results,
               epoch_us(lead(ts, 1, ts) OVER server) - epoch_us(ts) AS lasts
        FROM ({_distinct_checks_sql()})
        WINDOW server AS (PARTITION BY backend, server_name ORDER BY ts)),
    verdicts AS (
        SELECT *, CASE WHEN results[:fall] = [false, false, false][:fall] THEN true
                       WHEN results[:rise] = [true, true, true][:rise] THEN false END AS verdict
        FROM (SELECT *, unnest([1, 1, 1, 2, 2, 2, 3, 3, 3]) AS fall,
                        unnest([1, 2, 3, 1, 2, 3, 1, 2, 3]) AS rise FROM recent)),
    states AS (
        SELECT *, coalesce(last_value(verdict IGNORE NULLS) OVER setting, false) AS down,
               coalesce(lag(verdict IGNORE NULLS) OVER setting, false) AS was_down
        FROM verdicts WINDOW setting AS (PARTITION BY backend, server_name, fall, rise ORDER BY ts))
    SELECT backend, server_name, fall, rise, count(*) FILTER (down AND NOT was_down) AS n_falls,
           sum(if(down, lasts, 0)) / 1e6 AS down_seconds, arg_max(down, ts) AS ends_down
    FROM states GROUP BY ALL"""


def backend_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the intervals in which a backend pool had no healthy servers."""
    return health.find_outages(_read_health_checks(spark, tables))


BACKEND_OUTAGES_SQL = f"""
    WITH states AS ({_states()}),
    moments AS (SELECT DISTINCT backend, ts FROM states WHERE down <> was_down OR ts = first_ts),
    pools AS (
        SELECT m.backend, m.ts, count(*) AS n_servers, bool_and(s.down) AS is_out
        FROM moments m JOIN states s
          ON m.backend = s.backend AND s.ts <= m.ts AND m.ts < coalesce(s.next_ts, 'infinity')
        GROUP BY ALL)
    SELECT backend, ts AS started_at,
           min(ts) FILTER (NOT is_out) OVER (PARTITION BY backend ORDER BY ts DESC) AS ended_at,
           n_servers
    FROM pools
    QUALIFY is_out AND NOT lag(is_out, 1, false) OVER (PARTITION BY backend ORDER BY ts)"""
