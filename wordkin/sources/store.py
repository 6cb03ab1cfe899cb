"""Incrementally updated Parquet tables with exactly-once batch commits.

A batch writes *layers*, folders that contain only its changes, followed by a small commit file that
lists the active layers of every table. Changes are invisible until that file exists, so a job can
safely fail at any point. Nothing is overwritten or deleted. Assumes a single writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from wordkin.plans.bounded import create_local_relation
from wordkin.plans.workspace import scratch_scope
from wordkin.sources.filesystem import FileSystem

LAYERS_PER_MERGE = 8


@dataclass(frozen=True)
class Table:
    """A table definition. An upsert replaces all stored rows with a matching `key`, which need not be unique."""

    name: str
    schema: str
    key: tuple[str, ...] = ()


class _Layer(NamedTuple):
    """A layer's data folder (`rows`), optional folder of replaced `keys`, and compaction `level`."""

    rows: str
    keys: str | None = None
    level: int = 0


@dataclass
class _Commit:
    """Commit metadata: each source's last `applied` batch ID and each table's `layers`, oldest first."""

    settings: dict[str, Any]
    version: int = 0
    applied: dict[str, int] = field(default_factory=dict)
    layers: dict[str, list[_Layer]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.layers = {
            name: [_Layer(*layer) for layer in layers]
            for name, layers in self.layers.items()
        }


class Store:
    """A folder of tables that are committed together. `settings` must match those the store was created with."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Mapping[str, Any] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._settings = dict(settings or {})
        self._files = FileSystem(spark)

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}.json"

    def _latest(self) -> _Commit:
        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        commit = (
            _Commit(**self._files.read_json(self._commit_file(version)))
            if version
            else _Commit(self._settings)
        )
        if commit.settings != self._settings:
            raise ValueError(
                f"{self.folder} was made for other settings: {commit.settings}"
            )
        return commit

    def has_batch(self, source: str, batch_id: int = 0) -> bool:
        """Return whether a source's batch was committed. Batch IDs must increase monotonically per source."""
        return self._latest().applied.get(source, -1) >= batch_id

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of a table at the latest commit. Later batches don't affect the returned DataFrame."""
        return Batch(self, self._latest()).read(table)

    @contextmanager
    def batch(self, source: str, batch_id: int = 0) -> Iterator[Batch]:
        """Yield a batch for modifying tables, and commit it only if the block exits without an exception."""
        commit = self._latest()
        commit.version += 1
        commit.applied[source] = batch_id
        with scratch_scope(self.spark):
            yield Batch(self, commit)
        self._files.write_json(self._commit_file(commit.version), asdict(commit))

    def unused_layers(self, table: Table) -> list[str]:
        """List orphaned folders, e.g. from compaction or failed batches. Delete them only when no job is running."""
        active = {
            name
            for layer in self._latest().layers.get(table.name, [])
            for name in (layer.rows, layer.keys)
        }
        folder = f"{self.folder}/{table.name}"
        return [
            f"{folder}/{entry.name}"
            for entry in self._files.children(folder)
            if entry.name not in active
        ]


class Batch:
    """A transaction on a store. It reads its own uncommitted writes and may modify each table at most once."""

    def __init__(self, store: Store, commit: _Commit):
        self.spark = store.spark
        self.version = commit.version
        self._folder = store.folder
        self._layers = commit.layers

    def _scan(self, table: Table, names: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{table.schema}, _version long")
        return reader.parquet(
            *(f"{self._folder}/{table.name}/{name}" for name in names)
        )

    def _live_rows(self, table: Table, layers: list[_Layer]) -> DataFrame:
        df = self._scan(table, [layer.rows for layer in layers])
        if key_dirs := [layer.keys for layer in layers[1:] if layer.keys]:
            key = struct(*table.key)
            changed_keys = self._scan(table, key_dirs).select(
                key.alias("_key"), col("_version").alias("_changed_in")
            )
            df = df.join(
                changed_keys,
                (key == col("_key")) & (col("_version") < col("_changed_in")),
                "left_anti",
            )
        return df.drop("_version")

    def read(self, table: Table) -> DataFrame:
        layers = self._layers.get(table.name)
        return (
            self._live_rows(table, layers)
            if layers
            else create_local_relation(self.spark, [], table.schema)
        )

    def _write(self, table: Table, df: DataFrame) -> str:
        folder_name = f"{self.version:010d}-{uuid4().hex}"
        versioned = df.withColumn("_version", lit(self.version).cast("long"))
        versioned.write.parquet(f"{self._folder}/{table.name}/{folder_name}")
        return folder_name

    def _write_rows(self, table: Table, df: DataFrame) -> str:
        return self._write(table, df.to(StructType.fromDDL(table.schema)))

    def _merge(self, table: Table, layers: list[_Layer]) -> _Layer:
        key_dirs = [layer.keys for layer in layers if layer.keys]
        key_dir = (
            self._write(
                table, self._scan(table, key_dirs).select(*table.key).distinct()
            )
            if key_dirs
            else None
        )
        return _Layer(
            self._write_rows(table, self._live_rows(table, layers)),
            key_dir,
            layers[0].level + 1,
        )

    def _add(self, table: Table, layer: _Layer) -> DataFrame:
        """Add a layer, compact the table if needed, and return the new layer's rows.

        Only layers of the same level are compacted, which keeps the layer count low without ever
        rewriting a large initial load.
        """
        layers = self._layers.setdefault(table.name, [])
        layers.append(layer)
        while (
            len(layers) > LAYERS_PER_MERGE
            and layers[-LAYERS_PER_MERGE].level == layers[-1].level
        ):
            layers[-LAYERS_PER_MERGE:] = [
                self._merge(table, layers[-LAYERS_PER_MERGE:])
            ]
        return self._live_rows(table, [layer])

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        self._layers[table.name] = [_Layer(self._write_rows(table, df))]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self._add(table, _Layer(self._write_rows(table, df)))

    def upsert(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df`, replacing stored rows with matching keys, and return the written rows.

        To also delete rows, pass all affected `keys`: those in `df` and those to delete.
        """
        data_dir = self._write_rows(table, df)
        if keys is None or table.name not in self._layers:
            return self._add(table, _Layer(data_dir, keys=data_dir))
        return self._add(
            table, _Layer(data_dir, keys=self._write(table, keys.select(*table.key)))
        )
