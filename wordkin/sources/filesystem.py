"""File and directory utilities for any file system that Spark can write to."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_MANIFEST = "_manifest.json"
_EMPTY_NAME = "%"


class FileEntry(NamedTuple):
    name: str
    is_folder: bool


class ParquetFile(NamedTuple):
    n_bytes: int
    n_row_groups: int


def to_folder_name(value: str) -> str:
    """Percent-encode a data value as a single, non-hidden path segment. Safe names are unchanged."""
    name = quote(value, safe="")
    if name.startswith((".", "_")):
        return f"%{ord(name[0]):02X}{name[1:]}"
    return name or _EMPTY_NAME


def from_folder_name(name: str) -> str:
    """Decode a name produced by `to_folder_name`."""
    return "" if name == _EMPTY_NAME else unquote(name)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, for readers that treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """File and directory operations that use the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as accepted by Spark's readers and writers."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the absolute path as a percent-encoded URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def refuse_existing(self, *paths: str) -> None:
        for path in paths:
            if self.exists(path):
                raise FileExistsError(f"{path} already exists")

    def children(self, directory: str) -> list[FileEntry]:
        """Return a directory's non-hidden entries sorted by name, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        entries = (
            FileEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith((".", "_"))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the literal path if it exists, otherwise its non-hidden glob matches (`*`, `?`, `[a-z]`, `{a,b}`)."""
        if self.exists(pattern):
            return [pattern]
        fs, hadoop_path = self._locate(pattern)
        paths = (status.getPath() for status in fs.globStatus(hadoop_path) or [])
        return sorted(
            {
                path.toString()
                for path in paths
                if not path.getName().startswith((".", "_"))
            }
        )

    def usage(self, path: str) -> tuple[int, int]:
        """Return the number of files at or under a path and their total size in bytes."""
        fs, hadoop_path = self._locate(path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def describe_parquet(self, path: str) -> ParquetFile:
        parquet = self._jvm.org.apache.parquet.hadoop
        file = parquet.util.HadoopInputFile.fromPath(
            self._hadoop_path(path), self._conf
        )
        with closing(parquet.ParquetFileReader.open(file)) as reader:
            return ParquetFile(file.getLength(), reader.getRowGroups().size())

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, destination: str) -> None:
        """Rename `source` to `destination`, which must not already exist."""
        self.refuse_existing(destination)
        fs, hadoop_path = self._locate(self.absolute(destination))
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._hadoop_path(source), hadoop_path):
            raise OSError(f"could not move {source} to {destination}")

    def concatenate(self, source_dir: str, destination: str) -> None:
        """Concatenate a directory's files, in name order, into one new file."""
        fs, hadoop_path = self._locate(destination)
        with closing(fs.create(hadoop_path, False)) as output_stream:
            for entry in self.children(source_dir):
                with closing(
                    fs.open(self._hadoop_path(f"{source_dir}/{entry.name}"))
                ) as input_stream:
                    self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, self._conf, False
                    )

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, path: str, value: Any) -> None:
        self.write_text(path, json.dumps(value, indent=1))

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = self._beside(path)
        fs, hadoop_path = self._locate(staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        self.move(staging_path, path)

    def _beside(self, path: str) -> str:
        return f"{self.absolute(path).rpartition('/')[0]}/_staging-{uuid4().hex}"

    def session_folder(self, parent: str) -> str:
        """Create a unique directory that is deleted when the application exits."""
        path = f"{parent}/wordkin-{uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden directory path without creating it, and delete anything left there on exit."""
        path = f"{parent}/_staging-{uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    @contextmanager
    def publishing(
        self, output_dir: str, params: dict[str, Any] | None = None
    ) -> Iterator[str]:
        """Yield a staging path that is renamed to `output_dir` only if the block succeeds.

        An interrupted job therefore leaves no partial output, and a rerun needs no cleanup.
        If given, `params` is recorded in a manifest for `holds_result` to validate.
        """
        self.refuse_existing(output_dir)
        with self.temporary_folder(
            self.absolute(output_dir).rpartition("/")[0]
        ) as temp_dir:
            staging_path = f"{temp_dir}/draft"
            yield staging_path
            if params is not None:
                self.write_json(
                    f"{staging_path}/{_MANIFEST}",
                    {"made_for": params, "usage": self.usage(staging_path)},
                )
            self.move(staging_path, output_dir)

    def holds_result(self, output_dir: str, params: dict[str, Any]) -> bool:
        """Return True if `output_dir` was published with `params`, or False if it doesn't exist.

        Raises `FileExistsError` if it contains anything else, which must not be reused or overwritten.
        """
        if not self.exists(output_dir):
            return False
        manifest_file = f"{output_dir}/{_MANIFEST}"
        if not self.exists(manifest_file):
            raise FileExistsError(
                f"{output_dir} already exists and is not a finished result"
            )
        manifest = self.read_json(manifest_file)
        if manifest["made_for"] != params:
            raise FileExistsError(
                f"{output_dir} was made for other parameters: {manifest['made_for']}"
            )
        if manifest["usage"] != [
            total - overhead
            for total, overhead in zip(
                self.usage(output_dir), self.usage(manifest_file)
            )
        ]:
            raise FileExistsError(
                f"{output_dir} is incomplete or was changed after it was written"
            )
        return True
