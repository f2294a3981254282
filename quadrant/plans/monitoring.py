"""Jobs that evaluate alert rules and health rules against historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.operators.alerts import AlertRule, find_alert_episodes
from quadrant.operators.health import HealthRule, transitions
from quadrant.sources.workspace import stored


def record_alerts(
    samples: DataFrame, output_folder: str, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Write the rule's alert episodes to a table, with the rule name in the ``alert`` column."""
    return stored(
        find_alert_episodes(samples, rule).withColumn("alert", F.lit(rule.name)),
        output_folder,
    )


def record_transitions(
    checks: DataFrame, output_folder: str, rule: HealthRule = HealthRule()
) -> DataFrame:
    """Write one row for each health transition in which a server left or rejoined its pool."""
    return stored(transitions(checks, rule), output_folder)
