"""Shared fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from dunwright import build_session
from dunwright.sources.files import Folder
from tests.building import CAMPAIGN_RUNS, generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # The tables are tiny, so small memory pages and C1-only JIT compilation speed up the tests.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), generate_dirty_tables(seed=1, people=400)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"campaign_runs": CAMPAIGN_RUNS}
    )


@pytest.fixture(params=["sample", "messy", "empty"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a context manager that interrupts a job between writing a table's files and committing them."""

    @contextmanager
    def interrupt_commit(table: str, after: int = 0):
        original_publish = Folder.publish_text
        commit_attempts = []

        def publish_or_raise(folder: Folder, name: str, text: str) -> None:
            if folder.path.endswith(table):
                commit_attempts.append(name)
                if len(commit_attempts) > after:
                    raise InterruptedError("the job was stopped")
            original_publish(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the job was stopped"
        ):
            patch.setattr(Folder, "publish_text", publish_or_raise)
            yield

    return interrupt_commit
