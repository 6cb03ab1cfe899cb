from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from pathlib import Path
from threading import Event
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.archive import make_edge_case_tables, write_tables
from wordkin import build_session
from wordkin.plans import skew
from wordkin.plans.bounded import create_local_relation
from wordkin.plans.tasks import overriding
from wordkin.sources.filesystem import FileSystem


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_archive(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("archive"), make_edge_case_tables())


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    return lambda schema, rows: create_local_relation(spark, list(rows), schema)


@pytest.fixture
def corpus(table) -> Callable[..., DataFrame]:
    return lambda *texts: table("doc_id long, text string", enumerate(texts))


@pytest.fixture
def configure(spark):
    """Return a function that overrides a Spark session setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(overriding(spark, {name: value}))


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force large-input code paths on small inputs: key salting, no partition coalescing and no auto-broadcast."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def shuffled_bytes(spark) -> Callable[[Callable[[], object]], int]:
    """Return a function that measures the shuffle bytes written by an action.

    Shuffle files are polled while the action runs because Spark quickly cleans up unused ones.
    """
    local_dir = Path(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()[0]
    )

    def get_file_sizes() -> dict[str, int]:
        sizes = {}
        for file in local_dir.glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size
        return sizes

    def measure(action: Callable[[], object]) -> int:
        initial_sizes = get_file_sizes()
        observed_sizes = {}
        finished = Event()

        def poll() -> None:
            while not finished.wait(0.5):
                observed_sizes.update(get_file_sizes())

        with ThreadPoolExecutor(1) as pool:
            pool.submit(poll)
            try:
                action()
            finally:
                finished.set()
        bytes_written = sum(
            size
            for name, size in (observed_sizes | get_file_sizes()).items()
            if name not in initial_sizes
        )
        assert bytes_written, f"no shuffle files in {local_dir}"
        return bytes_written

    return measure


@pytest.fixture
def stop_before_commit():
    """Return a context manager that interrupts a job after it writes all its data but before it commits."""

    @contextmanager
    def interrupt_commit():
        error = InterruptedError("stopped for the test")
        with patch.object(FileSystem, "write_json", side_effect=error), pytest.raises(
            Exception, match=str(error)
        ):
            yield

    return interrupt_commit
