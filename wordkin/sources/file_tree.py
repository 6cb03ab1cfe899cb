"""Read and write directory trees of plain and bzip2 text files, on a file system or archived in a table."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    substring_index,
    when,
)

from wordkin.functions.text import decode, split_lines
from wordkin.operators.documents import materialize_chunks
from wordkin.plans.bounded import create_local_relation
from wordkin.plans.tasks import pickle_module_by_value, task_count
from wordkin.plans.workspace import materialize
from wordkin.sources.byte_ranges import (
    CorruptFileError,
    resolve_arrow_filesystem,
    read_lines_in_range,
)
from wordkin.sources.filesystem import FileSystem

pickle_module_by_value(__name__)

RANGE_BYTES = 32 << 20
FOLDERS_PER_TASK = 2_000

_BATCH_BYTES = 8 << 20
_FILE_OPENING_COST = 64 << 10
_FILES = "path string, size long, modified long"
_ENTRIES = f"{_FILES}, is_folder boolean"
_RUNS = "path string, block long, seq long, data binary"
_ARROW_ENTRIES = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_ARROW_RUNS = pa.schema(
    {"path": pa.string(), "block": pa.int64(), "seq": pa.int64(), "data": pa.binary()}
)

Batches = Iterator[pa.RecordBatch]
LineRun = tuple[str, int, int, bytes | None]


@dataclass(frozen=True)
class ScanResult:
    """Scan output: all listed paths (`files`), lines of valid text files (`chunks`) and corrupt paths (`damaged`)."""

    files: DataFrame
    chunks: DataFrame
    damaged: DataFrame


@dataclass(frozen=True)
class FileListing:
    """The `files` under the URI `root`, each with its relative `path`, `size` and `modified` time in nanoseconds."""

    root: str
    files: DataFrame


def estimate_read_cost() -> Column:
    """Estimate the cost in bytes of reading the listed files: total size plus a per-file open cost."""
    return coalesce(F.sum(col("size") + _FILE_OPENING_COST), lit(0))


def is_text_file(path: Column) -> Column:
    """Check whether a file should be imported: its base name ends in `.bz2` or contains `.txt` (case-sensitive)."""
    name = substring_index(path, "/", -1)
    return name.endswith(".bz2") | name.contains(".txt")


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )


def _walk(root: str, budget: int, batches: Batches) -> Batches:
    fs, base = resolve_arrow_filesystem(root)
    prefix = base.rstrip("/") + "/"
    pending_dirs = deque(
        path for batch in batches for path in batch["path"].to_pylist()
    )
    for _ in range(budget + len(pending_dirs)):
        if not pending_dirs:
            break
        entries = fs.get_file_info(FileSelector(prefix + pending_dirs.popleft()))
        pending_dirs.extend(
            entry.path[len(prefix) :]
            for entry in entries
            if entry.type == FileType.Directory
        )
        yield _to_record_batch(
            [
                (e.path[len(prefix) :], e.size, e.mtime_ns, False)
                for e in entries
                if e.is_file
            ],
            _ARROW_ENTRIES,
        )
    yield _to_record_batch(
        [(directory, 0, 0, True) for directory in pending_dirs], _ARROW_ENTRIES
    )


def list_files(spark: SparkSession, source: str) -> FileListing:
    """List a single file, or recursively list all files under a directory.

    After `FOLDERS_PER_TASK` directories, a task returns the unvisited ones so that large trees are listed in parallel.
    """
    root = FileSystem(spark).uri(source)
    fs, path = resolve_arrow_filesystem(root)
    info = fs.get_file_info(path)
    if info.type == FileType.NotFound:
        raise FileNotFoundError(f"{source} does not exist")
    if info.is_file:
        file = create_local_relation(
            spark, [(info.base_name, info.size, info.mtime_ns)], _FILES
        )
        return FileListing(root.rpartition("/")[0], file)
    pending_dirs = create_local_relation(spark, [("",)], "path string")
    file_dfs = []
    while True:
        entries = materialize(
            pending_dirs.mapInArrow(partial(_walk, root, FOLDERS_PER_TASK), _ENTRIES),
            "listing",
        )
        file_dfs.append(entries.filter(~col("is_folder")).drop("is_folder"))
        if not (n_dirs := entries.filter("is_folder").count()):
            return FileListing(root, reduce(DataFrame.union, file_dfs))
        pending_dirs = entries.filter("is_folder").repartition(
            task_count(spark, n_dirs, FOLDERS_PER_TASK)
        )


def _runs(file: pa.NativeFile, path: str, start: int, end: int) -> Iterator[LineRun]:
    """Yield the line chunks of a byte range. A negative `seq` marks the file as corrupt."""
    try:
        for seq, data in enumerate(
            read_lines_in_range(file, path.endswith(".bz2"), start, end)
        ):
            yield path, start, seq, data
    except CorruptFileError:
        yield path, start, -1, None


def _batch_runs(chunks: Iterable[LineRun]) -> Batches:
    buffer, n_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_bytes += len(chunk[0]) + len(chunk[3] or b"")
        if n_bytes >= _BATCH_BYTES:
            yield _to_record_batch(buffer, _ARROW_RUNS)
            buffer, n_bytes = [], 0
    yield _to_record_batch(buffer, _ARROW_RUNS)


def _read_ranges(root: str, range_bytes: int, batches: Batches) -> Iterator[LineRun]:
    fs, base = resolve_arrow_filesystem(root)
    for batch in batches:
        for row in batch.to_pylist():
            with fs.open_input_file(f"{base}/{row['path']}") as file:
                yield from _runs(
                    file, row["path"], row["start"], row["start"] + range_bytes
                )


def _read_contents(batches: Batches) -> Iterator[LineRun]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            file = pa.BufferReader(content.as_buffer())
            yield from _runs(file, path, 0, file.size())


def _scan(files: DataFrame, raw_chunks: DataFrame, encoding: str) -> ScanResult:
    """Decode chunks and exclude corrupt files. Chunks are materialized first, as corruption may only surface at EOF."""
    decoded_chunks = raw_chunks.select(
        "path", "block", "seq", decode(col("data"), encoding).alias("text")
    )
    chunks = materialize_chunks(
        decoded_chunks.withColumn("lines", split_lines(col("text"))).drop("text")
    )
    corrupt_paths = materialize(
        chunks.filter(col("seq") < 0).select("path").distinct(), "damaged"
    )
    return ScanResult(
        files.select("path"),
        chunks.join(corrupt_paths, "path", "left_anti"),
        corrupt_paths,
    )


def scan_listed_files(
    listing: FileListing,
    cost: int,
    encoding: str = "ascii",
    range_bytes: int = RANGE_BYTES,
) -> ScanResult:
    """Read the listed text files, using `cost` from `estimate_read_cost` to choose the partition count.

    Uncompressed files are split into ranges of `range_bytes` and read in parallel. Each archive is streamed by one task.
    """
    root, files = listing.root, listing.files
    last_start = when(col("path").endswith(".bz2"), 0).otherwise(
        greatest(col("size") - 1, lit(0))
    )
    start_offsets = explode(sequence(lit(0), last_start, lit(range_bytes)))
    ranges = files.filter(is_text_file(col("path"))).select(
        "path", start_offsets.alias("start")
    )
    ranges = ranges.repartition(task_count(files.sparkSession, cost, 4 * RANGE_BYTES))
    raw_chunks = ranges.mapInArrow(
        lambda batches: _batch_runs(_read_ranges(root, range_bytes, batches)), _RUNS
    )
    return _scan(files, raw_chunks, encoding)


def scan_tree(
    spark: SparkSession,
    source: str,
    encoding: str = "ascii",
    range_bytes: int = RANGE_BYTES,
) -> ScanResult:
    """Read a text file, or all text files under a directory. Returned paths are relative to the directory."""
    listing = list_files(spark, source)
    return scan_listed_files(
        listing,
        listing.files.agg(estimate_read_cost()).first()[0],
        encoding,
        range_bytes,
    )


def scan_archive(files: DataFrame, encoding: str = "ascii") -> ScanResult:
    """Like `scan_tree`, but read a table of `path` and `content` with one row per path. Null content is skipped."""
    text_files = files.filter(
        is_text_file(col("path")) & col("content").isNotNull()
    ).select("path", "content")
    raw_chunks = text_files.mapInArrow(
        lambda batches: _batch_runs(_read_contents(batches)), _RUNS
    )
    return _scan(files, raw_chunks, encoding)


def _write_files(root: str, batches: Batches) -> Batches:
    fs, base = resolve_arrow_filesystem(root)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} is not a plain relative path")
            fs.create_dir(f"{base}/{path}".rpartition("/")[0])
            with fs.open_output_stream(f"{base}/{path}", compression=None) as file:
                file.write(content.as_buffer())
        yield batch.select(["path"])


def write_files(files: DataFrame, output_dir: str) -> None:
    """Write rows of `path` and `content` to a directory, overwriting existing files. Task retries are idempotent."""
    write_partition = partial(
        _write_files, FileSystem(files.sparkSession).uri(output_dir)
    )
    files.select("path", "content").mapInArrow(
        write_partition, "path string"
    ).write.format("noop").mode("append").save()


def write_tree(files: DataFrame, output_dir: str) -> None:
    """Restore a table of `path` and `content` to a new directory tree."""
    fs = FileSystem(files.sparkSession)
    with fs.publishing(output_dir) as staging_path:
        fs.make_folder(staging_path)
        write_files(files, staging_path)
