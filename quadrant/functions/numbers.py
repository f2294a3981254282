"""Exact arithmetic on columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a value is not NaN or infinite; null stays null. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)
