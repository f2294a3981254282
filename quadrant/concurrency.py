"""Run independent Spark jobs concurrently to use otherwise idle executor cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Apply ``func`` to a few items, one thread each, and return the results in input order."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
