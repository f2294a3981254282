"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of length ``interval``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, to_micros(interval)))


def is_on_time(allowed_lateness: timedelta) -> Column:
    """Check whether a row's ``received_at`` is at most ``allowed_lateness`` after its ``ts``."""
    return micros_between("ts", "received_at") <= to_micros(allowed_lateness)
