from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tasteloom import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    EDGE_CASE_SETTINGS,
    make_large_scale_settings,
    get_data_dir,
    settings,
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale", default="sf0.01", help="the tables' folder under TEST_DATA_DIR"
    )
    parser.addoption(
        "--task-rows", type=int, help="broadcast nothing, and split keys at this size"
    )


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, pytestconfig: pytest.Config
) -> SparkSession:
    task_rows = pytestconfig.getoption("--task-rows", None)
    session = build_session(
        "tasteloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            **(make_large_scale_settings(task_rows) if task_rows else {}),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folder(pytestconfig: pytest.Config) -> str:
    """Return the directory containing the standard test tables."""
    return get_data_dir(pytestconfig.getoption("--scale", "sf0.01"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with skew, ties, duplicates, nulls and malformed lines."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["standard", "odd"])
def any_folder(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Use the standard tables, then the edge-case tables with skew handling and no broadcasts."""
    if request.param == "standard":
        yield request.getfixturevalue("folder")
    else:
        with settings(spark, EDGE_CASE_SETTINGS):
            yield request.getfixturevalue("odd_folder")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_way(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with default settings, then with broadcasts disabled and a low skew threshold."""
    with settings(
        spark,
        make_large_scale_settings(task_rows=40) if request.param == "shuffle" else {},
    ):
        yield


@pytest.fixture(scope="session")
def running_queries(request, spark, folder, odd_folder) -> Iterator[dict[str, Future]]:
    """Run all selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(params: dict) -> pa.Table:
        session = spark.newSession()
        is_edge_case = params.get("any_folder") == "odd"
        for name, value in EDGE_CASE_SETTINGS.items() if is_edge_case else ():
            session.conf.set(name, value)
        return params["query"](
            session, odd_folder if is_edge_case else folder
        ).toArrow()

    tests = [test for test in request.session.items if "result" in test.fixturenames]
    pool = ThreadPoolExecutor(5)
    yield {test.nodeid: pool.submit(run_query, test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)
