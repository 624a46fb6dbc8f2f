import os
from pathlib import Path

import pytest

from fleetgauge.session import build_session
from tests.support.ahead import run_tests_concurrently
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Test packages that import this fixture share a SparkContext, so they use the same path.
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        # Far from UTC, with past DST transitions at midnight; results must not depend on the zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("fleetgauge-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory) -> dict:
    return run_tests_concurrently(request, tmp_path_factory)


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Report the result of a test that already ran concurrently instead of running it again."""
    if future := pyfuncitem.funcargs.get("side_by_side", {}).get(pyfuncitem.nodeid):
        future.result()
        return True
    return None
