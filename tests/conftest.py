import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quadrant.operators.skew import HOT_ROWS_SETTING
from quadrant.session import build_session
from quadrant.sources.workspace import OUTPUT_SETTING
from tests.odd_rows import EDGE_CASE_ROWS, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("quadrant-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Return the path to a dataset large enough for meaningful classifier metrics."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_ROWS)


@pytest.fixture(params=["odd_tables", "sample_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = spark.conf.getAll
    yield spark.conf.set
    for key, _ in spark.conf.getAll.items() ^ original_conf.items():
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def tiny_pieces(setting: Callable[[str, str], None]) -> None:
    """Lower the hot-key threshold so that small datasets exercise skew handling."""
    setting(HOT_ROWS_SETTING, "25")


@pytest.fixture
def outputs(setting: Callable[[str, str], None], tmp_path: Path) -> Path:
    """Configure and return a per-test output directory for named queries."""
    setting(OUTPUT_SETTING, str(tmp_path / "outputs"))
    return tmp_path / "outputs"
