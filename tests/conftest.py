from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfloom import jobs
from shelfloom.session import build_session
from tests.patterns import generate_patterned_sheets
from tests.running import JobRun, run_job, submit_concurrently
from tests.sheets import generate_edge_case_sheets, write_sheets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session without partition coalescing or auto-broadcast, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sheets(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_sheets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sheets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def patterned_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sheets(
        tmp_path_factory.mktemp("patterned"), **generate_patterned_sheets()
    )


@pytest.fixture(scope="module", params=["medium_dir", "patterned_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize tests over sample data and synthetic data with known patterns and edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def finished(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[Callable[[str], JobRun]]:
    """Run the test module's ``JOBS`` and yield a function that waits for a job's result by name."""
    runs_dir = tmp_path_factory.mktemp("runs")

    def run(name: str) -> JobRun:
        return run_job(getattr(jobs, name), spark, data_dir, runs_dir / name)

    with submit_concurrently(run, request.module.JOBS) as futures:
        yield lambda name: futures[name].result()
