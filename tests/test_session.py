from contextlib import ExitStack

import pytest

from quadrant.session import DEFAULT_PARALLELISM, narrow_shuffles


def width(spark):
    return spark.sparkContext.getConf().get(DEFAULT_PARALLELISM)


def test_parallelism_is_restored_after_last_context_exits_even_on_error(spark):
    cores = spark.sparkContext.defaultParallelism
    with ExitStack() as outer_stack:
        outer_stack.enter_context(narrow_shuffles(spark, cores + 1))
        with pytest.raises(ValueError), narrow_shuffles(spark, cores + 1):
            outer_stack.close()
            assert width(spark) == str(cores)
            raise ValueError
    assert width(spark) is None


def test_parallelism_is_not_increased_for_small_shuffles(spark):
    with narrow_shuffles(spark, 1):
        assert width(spark) is None


def test_user_configured_parallelism_is_preserved(spark):
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set(DEFAULT_PARALLELISM, "3")
    try:
        with narrow_shuffles(spark, 1000):
            assert width(spark) == "3"
        assert width(spark) == "3"
    finally:
        conf.remove(DEFAULT_PARALLELISM)
