"""Shared fixtures for the Spark session and the archives used to test the named queries."""

import os
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logsieve.plans.catalogue import QUERIES
from logsieve.session import RECOMMENDED_SETTINGS, configure
from tests.awkward_archive import write_edge_case_archive
from tests.support import ArchiveUnderTest

EDGE_CASE_ARCHIVE = "awkward"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--archive",
        action="append",
        help=f"check the named queries on this folder of TEST_DATA_DIR, or on '{EDGE_CASE_ARCHIVE}'; may be repeated",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "archive" in metafunc.fixturenames:
        archive_names = metafunc.config.getoption("--archive", None) or [
            "sf0.01",
            EDGE_CASE_ARCHIVE,
        ]
        metafunc.parametrize("archive", archive_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Collected timestamps are converted to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = RECOMMENDED_SETTINGS | {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # Disable the JVM's optimising JIT compiler: the inputs are too small to justify its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[ArchiveUnderTest]:
    """Yield the archive under test.

    Single-threaded query planning dominates on small inputs, so a full test run executes queries concurrently.
    """
    is_generated = request.param == EDGE_CASE_ARCHIVE
    path = (
        write_edge_case_archive(tmp_path_factory.mktemp(EDGE_CASE_ARCHIVE))
        if is_generated
        else data_root / request.param
    )
    test_archive = ArchiveUnderTest(spark, path)
    pool = ThreadPoolExecutor(max_workers=4)
    if sum(f"[{request.param}" in item.name for item in request.session.items) >= len(
        QUERIES
    ):
        test_archive.start(QUERIES.values(), pool)
    yield test_archive
    pool.shutdown(cancel_futures=True)
