"""Alert on metrics that stay below a threshold, using stored scrape samples."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.functions.numbers import floor_div
from quadrant.functions.times import to_micros, micros_between
from quadrant.operators.ordering import (
    OrderedGroups,
    next_value,
    last_non_null,
    previous_non_null,
)
from quadrant.operators.series import order_samples, filter_series


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when an instance of ``job`` stays below ``threshold`` for ``duration``."""

    name: str = "InstanceDown"
    job: str = "services"
    threshold: float = 1.0
    duration: timedelta = timedelta(minutes=5)


def find_alert_episodes(df: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return one row per run of below-threshold samples, with its start, fire and resolve times.

    Only a sample at or above the threshold ends a run; a gap in time does not.
    """
    ts = F.col("ts")
    down = F.col("down")
    was_down = F.col("was_down").eqNullSafe(True)
    # started_at is forward-filled onto the resolving sample, so it is grouped with its episode.
    samples = (
        order_samples(df, ["instance"], job=rule.job)
        .assign(down=F.col("up") < rule.threshold)
        .scan(was_down=previous_non_null(down))
        .where(down | was_down)
        .scan(started_at=last_non_null(F.when(~was_down, ts)))
        .rows()
    )
    fired_at = F.min(
        F.when(
            down & (micros_between("started_at", ts) >= to_micros(rule.duration)), ts
        )
    )
    return samples.groupBy("instance", "started_at").agg(
        F.max(F.when(down, ts)).alias("last_down_at"),
        F.count_if(down).alias("n_samples"),
        fired_at.alias("fired_at"),
        _alert_state(fired_at.isNotNull()),
        F.min(F.when(~down, ts)).alias("resolved_at"),
    )


def backfill(
    df: DataFrame,
    rule: AlertRule = AlertRule(),
    interval: timedelta = timedelta(minutes=1),
    lookback: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Evaluate the rule at each multiple of ``interval``; return a row per instance and active tick.

    Each tick uses the latest sample that is less than ``lookback`` old. To avoid joining ticks to
    samples, each sample is exploded into the ticks it covers: from the first tick at or after its
    timestamp until it goes stale or is superseded by the next sample.
    """
    step = to_micros(interval)

    def ceil_to_tick(ts_micros: Column) -> Column:
        return floor_div(ts_micros + (step - 1), step)

    df = df.withColumn("first_tick", ceil_to_tick(F.unix_micros("ts")))
    job_samples = filter_series(df, job=rule.job)
    last_down_ts = F.max(F.when(F.col("up") < rule.threshold, F.col("ts")))
    tick_states = job_samples.groupBy("instance", "first_tick").agg(
        last_down_ts.eqNullSafe(F.max("ts")).alias("down"),
        ceil_to_tick(F.unix_micros(F.max("ts")) + to_micros(lookback)).alias(
            "stale_tick"
        ),
    )
    is_continuation = F.expr(
        "(was_down AND previous_stale_tick >= first_tick) <=> true"
    )
    active_ticks = (
        OrderedGroups.of(tick_states, ["instance"], ["first_tick"], like=df)
        .scan(
            was_down=previous_non_null(F.col("down")),
            previous_stale_tick=previous_non_null(F.col("stale_tick")),
            next_tick=next_value(F.col("first_tick")),
        )
        .where(F.expr("down AND stale_tick > first_tick"))
        .scan(since_tick=last_non_null(F.when(~is_continuation, F.col("first_tick"))))
        .rows()
        .selectExpr(
            "*",
            "explode(sequence(first_tick, least(stale_tick, next_tick) - 1)) AS tick",
        )
    )
    return active_ticks.select(
        "instance",
        F.timestamp_micros(F.col("tick") * step).alias("tick"),
        F.timestamp_micros(F.col("since_tick") * step).alias("active_since"),
        _alert_state(
            (F.col("tick") - F.col("since_tick")) * step >= to_micros(rule.duration)
        ),
    )


def _alert_state(is_firing: Column) -> Column:
    return F.when(is_firing, "firing").otherwise("pending").alias("alert_state")
