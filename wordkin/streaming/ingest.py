"""Ingest documents from streams of file changes and raw lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from wordkin.functions.text import content_id, is_marker
from wordkin.jobs.mirror import CorpusMirror
from wordkin.operators.documents import group_lines_into_chunks, assemble_segments
from wordkin.plans.bounded import collect_if_small
from wordkin.plans.skew import KeySalter
from wordkin.plans.workspace import materialize
from wordkin.sources.store import Batch, Store, Table
from wordkin.sources.tables import SCHEMAS
from wordkin.streaming.feed import create_batch_writer, create_store_writer

PATH_BUCKETS = 64
MAX_LISTED_PARTS = 20_000

# A `part` identifies one batch's lines in one path hash bucket. They are stored together to enable data skipping.
LINES = Table("lines", f"{SCHEMAS['raw_lines']}, part long")
# Index from each file block to the parts containing its lines, with the block's first and last marker in each part.
PIECES = Table("pieces", "path string, block long, part long, markers array<long>")
CLOSED_DOCUMENTS = Table(
    "documents",
    "path string, end_block long, end_seq long, n_lines long, doc_id string, text string",
    ("path", "end_block", "end_seq"),
)


class StreamingMirror(CorpusMirror):
    """A corpus mirror updated from a stream of file changes."""

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Create the stream writer. Replays are idempotent, since no replayed change is newer than the stored state."""
        return create_batch_writer(
            changes, self.store, lambda batch_df, _: self.apply(batch_df)
        )


def _line_position() -> Column:
    return struct("block", "seq")


def _join_on_path(df: DataFrame, file_ranges: DataFrame) -> DataFrame:
    position = struct(*(name for name in ("block", "seq") if name in df.columns))
    return KeySalter(df.groupBy("path").count(), "path", "count").join(
        df, file_ranges, spread_by=position
    )


def _get_affected_ranges(arrived: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the range of lines `(after, until]` to reassemble in each file.

    `after` is the nearest indexed marker before the new lines, if any. `until` is the nearest one
    after them, falling back to the file's last marker.
    """
    position = _line_position()
    new_ranges = arrived.groupBy("path").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    markers = _join_on_path(
        pieces.select("path", "block", explode("markers").alias("seq")), new_ranges
    )
    return markers.groupBy("path").agg(
        F.max(when(position < col("first"), position)).alias("after"),
        coalesce(F.min(when(position > col("last"), position)), F.max(position)).alias(
            "until"
        ),
    )


def _parts_holding(stretches: DataFrame, pieces: DataFrame) -> Column:
    """Build a pushdown predicate on the stored lines that keeps every part overlapping the ranges in `stretches`."""
    overlaps = (isnull("after") | (col("block") >= col("after.block"))) & (
        col("block") <= col("until.block")
    )
    parts = _join_on_path(pieces, stretches).filter(overlaps).select("part").distinct()
    collected_parts = collect_if_small(parts, MAX_LISTED_PARTS)
    if collected_parts is None:
        return col("part") >= parts.agg(F.min("part")).first()[0]
    return col("part").isin([row.part for row in collected_parts])


def _store_lines(batch: Batch, arrived: DataFrame) -> DataFrame:
    part_id = batch.version * PATH_BUCKETS + pmod(xxhash64("path"), lit(PATH_BUCKETS))
    stored_lines = batch.append(
        LINES, arrived.withColumn("part", part_id).sortWithinPartitions("part")
    )
    marker_seq = when(is_marker(col("line")), col("seq"))
    marker_bounds = array_compact(array(F.min(marker_seq), F.max(marker_seq)))
    batch.append(
        PIECES,
        stored_lines.groupBy("path", "block", "part").agg(
            marker_bounds.alias("markers")
        ),
    )
    return stored_lines


def _reassemble_documents(batch: Batch, arrived: DataFrame) -> None:
    arrived = _store_lines(batch, arrived)
    block_index = batch.read(PIECES)
    affected_ranges = materialize(
        _get_affected_ranges(arrived, block_index), "stretches"
    )
    if not affected_ranges.isEmpty():
        lines = _join_on_path(
            batch.read(LINES).filter(_parts_holding(affected_ranges, block_index)),
            affected_ranges,
        )
        in_range = (isnull("after") | (_line_position() > col("after"))) & (
            _line_position() <= col("until")
        )
        chunks = group_lines_into_chunks(lines.filter(in_range))
        documents = assemble_segments(
            chunks, end_block=col("block"), end_seq=get("line_seqs", col("right"))
        )
        batch.upsert(
            CLOSED_DOCUMENTS,
            documents.filter("closed").withColumn("doc_id", content_id("text")),
        )


class StreamingDocuments:
    """Assemble closed documents from a stream of lines, each keyed by the position of its end marker.

    Lines can arrive out of order: a late line may extend a closed document or, if it is a marker, split one.
    All lines are therefore retained, and each batch reassembles only the affected range of each file.
    A small index table (`PIECES`) records where those lines are stored, so scans can skip the rest.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return create_store_writer(lines, self._store, _reassemble_documents)

    def documents(self) -> DataFrame:
        return self._store.read(CLOSED_DOCUMENTS)
