from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from feedmill.session import build_session
from feedmill.workspace import Workspace
from tests import awkward_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.001", help="the folder in TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--seed", type=int, default=7, help="varies the tables of edge cases"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() returns timestamps in the Python process's time zone, so pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler, which slows down the suite's many short jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    return get_sample_path(request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Return the path of the smallest sample with enough rows to evaluate a model."""
    return get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(request, tmp_path_factory) -> str:
    tables = awkward_tables.build(request.config.getoption("--seed"))
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run_all(spark):
    """Provide a runner that executes jobs concurrently and caches each job's result or error."""

    def materialize(job, data_dir: str):
        return job(spark, data_dir).checkpoint()

    @cache
    def run_jobs(jobs: tuple, data_dir: str) -> dict:
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {job: pool.submit(materialize, job, data_dir) for job in jobs}

    return run_jobs


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
