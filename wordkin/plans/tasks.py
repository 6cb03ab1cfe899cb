"""Helpers for task serialization, parallelism, Spark config overrides and concurrent job submission."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the number of tasks needed to stay within `max_per_task`, and at least the default parallelism."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // max_per_task))


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override the session config for actions run inside the block, and restore it on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def iterative_job_config(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Tune the session for iterations with the same balanced plan, where AQE adds nothing and codegen is reusable."""
    base_settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.codegen.useIdInClassName": False,
    }
    return overriding(
        spark, {**base_settings, "spark.sql.shuffle.partitions": n_partitions}
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
