"""Shared fixtures: a session-scoped SparkSession and the test data directories."""

import os

import pytest

from shelfwatch.operators.slices import SLICE_ROWS_SETTING
from shelfwatch.session import build_session
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.costs import measured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Daylight saving and a half-hour UTC offset expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return _sample_folder("sf0.1")


@pytest.fixture
def slice_rows(spark):
    """Yield a setter for the row count above which a key is treated as hot. The setting is reset after the test."""
    yield lambda max_rows: spark.conf.set(SLICE_ROWS_SETTING, str(max_rows))
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config for the current test. Use it only for keys that are otherwise unset."""
    changed_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        changed_keys.extend(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def measure(spark, tmp_path_factory):
    """Return a factory for context managers that capture Spark input and shuffle metrics."""
    return lambda: measured(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request, slice_rows):
    """Parametrize over the data directories. Edge-case tables use a small slice size so that many keys are hot."""
    if request.param == "awkward_dir":
        slice_rows(7)
    return request.getfixturevalue(request.param)
