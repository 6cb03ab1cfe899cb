"""Partition a corpus into shards, minimising the largest shard without splitting any group.

Groups are sorted and assigned cumulative byte offsets, and each shard is a contiguous offset range. Binary search
finds the smallest shard capacity for which greedy packing succeeds. No Python runs on the executors.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from wordkin.plans.skew import with_preceding_sums
from wordkin.plans.workspace import materialize
from wordkin.sources.filesystem import FileSystem

ROW_OVERHEAD = 8

_FANOUT_BITS = 6
_FANOUT = 1 << _FANOUT_BITS


class _UnfetchedRange(NamedTuple):
    """A range of boundaries not yet collected to the driver, within one aligned cell of `2 ** bits` bytes."""

    bits: int
    n_boundaries: int


class _BoundaryIndex:
    """A lazily loaded index of group start offsets. Only offsets near a split point are collected to the driver.

    A lookup in an unfetched range assumes a boundary at that exact offset and is recorded in `guesses`. A capacity
    found under that assumption is a lower bound, so split points that achieve it without guesses are optimal.
    """

    def __init__(self, group_starts: DataFrame, total_bytes: int):
        self.total = total_bytes
        self.guesses: set[int] = set()
        self._starts = group_starts
        self._known = [0, total_bytes]
        self._gaps = {0: _UnfetchedRange(total_bytes.bit_length(), total_bytes)}

    def _snap(self, offset: int, upwards: bool) -> int:
        offset = min(max(offset, 0), self.total)
        idx = bisect_right(self._known, offset) - 1
        if self._known[idx] == offset:
            return offset
        if self._known[idx] in self._gaps:
            self.guesses.add(idx)
            return offset
        return self._known[idx + upwards]

    def floor(self, offset: int) -> int:
        return self._snap(offset, upwards=False)

    def ceiling(self, offset: int) -> int:
        return self._snap(offset, upwards=True)

    def nearest(self, offset: int) -> int:
        return min(
            self.floor(offset),
            self.ceiling(offset),
            key=lambda boundary: abs(boundary - offset),
        )

    def _gaps_near_guesses(self) -> set[int]:
        """Find unfetched ranges on both sides of each guess, since split points shift as the capacity converges."""
        nearby_starts = set()
        for guess in self.guesses:
            for indices in (range(guess, len(self._known)), range(guess, -1, -1)):
                budget = 2 * _FANOUT
                for start in map(self._known.__getitem__, indices):
                    budget -= (
                        min(self._gaps[start].n_boundaries, _FANOUT)
                        if start in self._gaps
                        else 1
                    )
                    nearby_starts.add(start)
                    if budget <= 0:
                        break
        return nearby_starts & self._gaps.keys()

    def zoom_in(self) -> None:
        """Subdivide unfetched ranges near the guesses in one job that collects at most a few hundred rows per guess."""
        cells_by_bits = defaultdict(list)
        for first in self._gaps_near_guesses():
            bits = self._gaps.pop(first).bits
            cells_by_bits[bits].append(first >> bits)
        levels = (
            when(shiftright("start", bits).isin(cell_ids), max(bits - _FANOUT_BITS, 0))
            for bits, cell_ids in cells_by_bits.items()
        )
        subranges = (
            self._starts.withColumn("bits", coalesce(*levels))
            .filter(col("bits").isNotNull())
            .groupBy("bits", expr("shiftright(start, bits)"))
            .agg(F.min("start"), F.max("start"), count("*"))
        )
        known_offsets = set(self._known)
        for bits, _, first, last, n_boundaries in subranges.collect():
            known_offsets |= {first, last}
            if n_boundaries > 2:
                self._gaps[first] = _UnfetchedRange(bits, n_boundaries)
        self._known = sorted(known_offsets)


def _find_min_capacity(boundaries: _BoundaryIndex, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = boundaries.floor(offset + capacity)
        return offset == boundaries.total

    return bisect_left(range(boundaries.total + 1), True, lo=1, key=is_feasible)


def _compute_split_points(
    boundaries: _BoundaryIndex, n_shards: int, capacity: int
) -> list[int]:
    """Return each shard's start offset, then the end offset. Slack is spread evenly, not left to the last shards."""
    min_starts = [boundaries.total]
    for _ in range(n_shards - 1):
        min_starts.append(boundaries.ceiling(min_starts[-1] - capacity))
    split_points = [0]
    for n_remaining in range(n_shards, 0, -1):
        start = split_points[-1]
        even_split = boundaries.nearest(
            start + (boundaries.total - start) // n_remaining
        )
        candidate = max(
            even_split if even_split > start else boundaries.ceiling(start + 1),
            min_starts[n_remaining - 1],
        )
        split_points.append(min(candidate, boundaries.floor(start + capacity)))
    return split_points


def _find_minimax_split_points(
    boundaries: _BoundaryIndex, n_shards: int
) -> tuple[int, list[int]]:
    while True:
        capacity = _find_min_capacity(boundaries, n_shards)
        boundaries.guesses.clear()
        split_points = _compute_split_points(boundaries, n_shards, capacity)
        if not boundaries.guesses:
            return capacity, split_points
        boundaries.zoom_in()


def _build_shard_table(
    group_starts: DataFrame, capacity: int, split_points: list[int]
) -> DataFrame:
    """Return each shard's byte range and first row, once per `cell` of `capacity` bytes it overlaps (at most two)."""
    split_array = lit(split_points).cast("array<long>")
    return (
        group_starts.filter(col("start").isin(split_points))
        .withColumn(
            "shard", (array_position(split_array, col("start")) - 1).cast("int")
        )
        .withColumn("stop", split_array[col("shard") + 1])
        .withColumn(
            "cell",
            explode(expr(f"sequence(start div {capacity}, (stop - 1) div {capacity})")),
        )
    )


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    group: Column | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns with its `size` in bytes, `shard` and consecutive `slot` within the shard.

    Rows with the same `group` key, including null, go to the same shard, ordered by key and then by `doc_id`.
    The default key is a hash of the text, which co-locates duplicates and shuffles the corpus deterministically.

    Row size is the text's UTF-8 byte length (0 for null) plus `ROW_OVERHEAD`. Duplicate rows and null ids each get
    their own slot. A group larger than an even share sets the capacity, and trailing shards are empty if there are too
    few groups. Empty input gives empty output. Any `keep` columns named `size`, `shard` or `slot` are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row_sizes = documents.select(
        struct(*keep).alias("kept"),
        (unhex(sha2("text", 256)) if group is None else group).alias("group"),
        "doc_id",
        monotonically_increasing_id().alias("copy"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD).alias(
            "size"
        ),
    )
    prefix_sum_cols = {"offset": col("size"), "row": lit(1)}
    offsets = with_preceding_sums(
        materialize(row_sizes, "sizes"),
        prefix_sum_cols,
        [],
        ["group", "doc_id", "copy"],
    )
    offsets = materialize(offsets, "line")
    group_starts = offsets.groupBy("group").agg(
        F.min("offset").alias("start"), F.min("row").alias("first_row")
    )
    group_starts = materialize(group_starts.drop("group"), "starts")
    capacity, split_points = _find_minimax_split_points(
        _BoundaryIndex(group_starts, offsets.agg(F.sum("size")).first()[0] or 0),
        n_shards,
    )
    sharded = (
        offsets.withColumn("cell", expr(f"offset div {capacity}"))
        .join(
            broadcast(_build_shard_table(group_starts, capacity, split_points)), "cell"
        )
        .filter(col("offset").between(col("start"), col("stop") - 1))
    )
    result = col("kept").withField("size", col("size")).withField("shard", col("shard"))
    return sharded.select(
        result.withField("slot", col("row") - col("first_row")).alias("result")
    ).select("result.*")


def write_shards(
    documents: DataFrame, output_dir: str, n_shards: int, group: Column | None = None
) -> None:
    """Write all columns as Parquet to a new directory, partitioned by `shard` and sorted by `slot`."""
    sharded = assign_shards(documents, n_shards, group, keep=["*"])
    with FileSystem(documents.sparkSession).publishing(output_dir) as staging_dir:
        sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.partitionBy("shard").parquet(staging_dir)
