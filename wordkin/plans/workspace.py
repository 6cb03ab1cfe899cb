"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wordkin.plans.tasks import run_concurrently
from wordkin.sources.filesystem import FileSystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SIZE_LIMITED_ROW_GROUP_OPTIONS = {"parquet.block.size": 32 << 20}
_COUNT_LIMITED_ROW_GROUP_OPTIONS = {
    **_SIZE_LIMITED_ROW_GROUP_OPTIONS,
    "parquet.block.row.count.limit": 256,
    "parquet.page.size.row.check.min": 1,
}

_session_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = FileSystem(spark).session_folder(tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _scratch_root(spark: SparkSession) -> str:
    if scope_dir := _scope.get():
        return scope_dir
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _session_folders:
        _session_folders[key] = FileSystem(spark).session_folder(checkpoint_dir)
    return _session_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope` or the application ends."""
    return f"{_scratch_root(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they don't accumulate in long-running jobs."""
    with FileSystem(spark).temporary_folder(_scratch_root(spark)) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _store(frame: DataFrame, path: str, wide_rows: bool) -> DataFrame:
    frame.write.options(
        **(
            _COUNT_LIMITED_ROW_GROUP_OPTIONS
            if wide_rows
            else _SIZE_LIMITED_ROW_GROUP_OPTIONS
        )
    ).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(
    frame: DataFrame, label: str = "table", *, wide_rows: bool = False
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and accurate
    size statistics. Readers decode thousands of rows per batch, so `wide_rows` caps the rows per row group.
    """
    return _store(frame, scratch_path(frame.sparkSession, label), wide_rows)


def materialize_result(
    spark: SparkSession,
    build_fn: Callable[[], DataFrame],
    label: str,
    *,
    wide_rows: bool = False,
) -> DataFrame:
    """Materialize the result of `build_fn` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _store(build_fn(), path, wide_rows)


def materialize_all(**frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(frames.values())).sparkSession
    return run_concurrently(
        spark, (partial(materialize, frame, label) for label, frame in frames.items())
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Persist a DataFrame for the duration of the block. Partitions on a lost executor are recomputed."""
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Create a reliable checkpoint, a cheaper way than `materialize` to truncate lineage between iterations."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
