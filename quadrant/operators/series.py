"""Filter, resample and aggregate scraped time series, given as ``(job, instance, ts, up)`` rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.functions.numbers import floor_div
from quadrant.functions.times import floor_time, to_micros
from quadrant.operators.ordering import OrderedGroups, previous_non_null

SERIES = ("job", "instance")
SCRAPE_INTERVAL = timedelta(seconds=30)


def has_reading() -> Column:
    return F.col("up").isNotNull() & ~F.isnan("up")


def filter_series(df: DataFrame, **labels: str) -> DataFrame:
    """Return the rows that match ``labels`` exactly and whose ``up`` is neither null nor NaN."""
    for label, value in labels.items():
        df = df.where(F.col(label) == value)
    return df.where(has_reading())


def deduplicate_samples(df: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Deduplicate samples by series and ``ts``, keeping the lowest ``up`` on conflict."""
    return filter_series(df).groupBy(*series_cols, "ts").agg(F.min("up").alias("up"))


def order_samples(
    df: DataFrame, series_cols: Sequence[str], **labels: str
) -> OrderedGroups:
    samples_df = deduplicate_samples(filter_series(df, **labels), series_cols)
    return OrderedGroups.of(samples_df, series_cols, ["ts"], like=df)


def get_latest_readings(df: DataFrame, job: str) -> DataFrame:
    """Return the sample count, latest sample and last time seen up for each instance of ``job``."""
    samples_df = deduplicate_samples(filter_series(df, job=job), ["instance"])
    return samples_df.groupBy("instance").agg(
        F.count("*").alias("n_samples"),
        F.max("ts").alias("last_ts"),
        F.max_by("up", "ts").alias("last_up"),
        F.max(F.when(F.col("up") >= 1, F.col("ts"))).alias("last_seen_up_at"),
    )


def resample_to_grid(df: DataFrame, interval: timedelta = SCRAPE_INTERVAL) -> DataFrame:
    """Return the latest sample, sample count and preceding empty slot count per series and slot."""
    samples_df = (
        order_samples(df, SERIES)
        .assign(slot=floor_div(F.unix_micros("ts"), to_micros(interval)))
        .scan(previous_slot=previous_non_null(F.col("slot")))
        .rows()
    )
    return samples_df.groupBy(
        *SERIES, floor_time("ts", interval).alias("slot_start")
    ).agg(
        F.max_by("up", "ts").alias("up"),
        F.count("*").alias("n_samples"),
        F.expr("greatest(max(slot - previous_slot - 1), 0)").alias("missed_before"),
    )


def hourly_availability(df: DataFrame) -> DataFrame:
    """Compute the fraction of up samples and count up-to-down transitions per series and UTC hour."""
    samples_df = (
        order_samples(df, SERIES)
        .assign(down=F.col("up") < 1)
        .scan(was_down=previous_non_null(F.col("down")))
        .rows()
    )
    return samples_df.groupBy(
        *SERIES, floor_time("ts", timedelta(hours=1)).alias("hour_start")
    ).agg(
        F.count("*").alias("n_samples"),
        F.count_if("down").alias("n_down"),
        F.expr("count_if(NOT down) / count(*)").alias("availability"),
        F.expr("count_if(down AND NOT was_down)").alias("n_drops"),
    )
