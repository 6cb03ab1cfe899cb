"""Assemble documents from lines.

Lines are processed in *chunks*: rows of `path`, `block`, `seq` and `lines`, an array of bounded size,
ordered within a file by `(block, seq)`. Only marker counts and the fragments at chunk boundaries need
to be shuffled, so a file of any size is assembled in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from wordkin.functions.positions import positions_where
from wordkin.functions.text import CONTENT_ID_PREFIX, content_id, is_marker
from wordkin.operators.distances import slice_gap, split_into_gaps
from wordkin.plans.skew import with_preceding_sum
from wordkin.plans.workspace import materialize

MIN_TAIL_BYTES = 6
CHUNK_BITS = 10

_CHUNK_KEY = ["path", "block", "seq"]


def _chunk_index() -> Column:
    return shiftright("seq", CHUNK_BITS)


def _with_offset(df: DataFrame, counts: DataFrame, chunk_col: str = "seq") -> DataFrame:
    """Add `offset`, the cumulative sum of `n` over the preceding chunks of the same file.

    Only non-zero offsets are materialized. Unless the files are large, there are few enough to avoid shuffling `df`.
    """
    running_totals = with_preceding_sum(
        counts, "offset", col("n"), ["path"], ["block", chunk_col]
    )
    offsets = materialize(running_totals.filter(col("offset") > 0).drop("n"), "offsets")
    return df.join(offsets, ["path", "block", chunk_col], "left").fillna({"offset": 0})


def materialize_chunks(chunks: DataFrame) -> DataFrame:
    """Add `hits`, the positions of each chunk's marker lines, and materialize the chunks for reuse."""
    with_markers = chunks.withColumn("hits", positions_where(col("lines"), is_marker))
    return materialize(with_markers, "chunks", wide_rows=True)


def group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Group unordered rows of `path`, `block`, `seq` and `line` into chunks with marker positions."""
    grouped = lines.groupBy("path", "block", _chunk_index().alias("chunk"))
    sorted_lines = grouped.agg(
        sort_array(collect_list(struct("seq", "line"))).alias("rows")
    )
    chunks = sorted_lines.select(
        "path",
        "block",
        col("chunk").alias("seq"),
        col("rows.line").alias("lines"),
        col("rows.seq").alias("line_seqs"),
    )
    return materialize_chunks(chunks)


def number_lines(chunks: DataFrame) -> DataFrame:
    """Return one row per line with `path`, `line_no` (1-based within the file) and `line`."""
    with_offsets = _with_offset(
        chunks, chunks.select(*_CHUNK_KEY, size("lines").alias("n"))
    )
    lines = with_offsets.select(
        "path", "offset", posexplode("lines").alias("at", "line")
    )
    return lines.select(
        "path", (col("offset") + col("at") + 1).alias("line_no"), "line"
    )


def number_documents(lines: DataFrame) -> DataFrame:
    """Add `is_marker` and `doc_no`, the number of preceding markers in the file, to each line."""
    flagged = lines.withColumns(
        {"is_marker": is_marker(col("line")), "chunk": _chunk_index()}
    )
    chunk_key = ["path", "block", "chunk"]
    marker_counts = flagged.groupBy(*chunk_key).agg(count_if("is_marker").alias("n"))
    preceding_window = (
        Window.partitionBy(*chunk_key)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    doc_no = col("offset") + count(when(col("is_marker"), 1)).over(preceding_window)
    return _with_offset(flagged, marker_counts, "chunk").select(
        *lines.columns, doc_no.alias("doc_no"), "is_marker"
    )


def assemble_segments(chunks: DataFrame, **marker_exprs: Column) -> DataFrame:
    """Assemble all marker-terminated documents and each file's unterminated tail, regardless of length.

    Outputs `path`, `doc_no`, `text`, `n_lines`, `n_bytes` and `closed`. Each expression in `marker_exprs`
    adds a column, evaluated on the chunk containing the closing marker, with `right` as the marker's position.
    """
    is_closed = col("right").isNotNull()
    with_offsets = _with_offset(
        chunks, chunks.select(*_CHUNK_KEY, size("hits").alias("n"))
    )
    fragments = split_into_gaps(with_offsets, "lines").select(
        *_CHUNK_KEY,
        ((col("gap") > 0) & is_closed).alias("whole"),
        (col("offset") + col("gap")).alias("doc_no"),
        array_join(concat(slice_gap("lines"), array(lit(""))), " ").alias("text"),
        col("length").cast("long").alias("n_lines"),
        is_closed.alias("closed"),
        *(when(is_closed, expr).alias(name) for name, expr in marker_exprs.items()),
    )
    fragments = fragments.withColumn("n_bytes", octet_length("text").cast("long"))
    sorted_fragments = sort_array(collect_list(struct("block", "seq", "text")))
    merged = fragments.filter(~col("whole")).groupBy("path", "doc_no")
    merged = merged.agg(
        array_join(sorted_fragments["text"], "").alias("text"),
        *(F.sum(name).alias(name) for name in ("n_lines", "n_bytes")),
        *(F.max(name).alias(name) for name in ("closed", *marker_exprs)),
    )
    return merged.unionByName(fragments.filter("whole").select(*merged.columns))


def is_document(min_tail_bytes: int = MIN_TAIL_BYTES) -> Column:
    """Return a predicate matching closed segments (even empty ones) and tails of at least `min_tail_bytes`."""
    return col("closed") | (col("n_bytes") >= min_tail_bytes)


def with_content_id(documents: DataFrame) -> DataFrame:
    """Add a content hash as `doc_id`. Null text is replaced with an empty string."""
    filled = documents.withColumn("text", coalesce("text", lit("")))
    return filled.withColumn("doc_id", content_id("text"))


def assemble_documents(
    chunks: DataFrame, min_tail_bytes: int = MIN_TAIL_BYTES
) -> DataFrame:
    """Return `path`, `doc_no`, `doc_id`, `text` and `closed`. `text` joins the lines, each followed by a space."""
    documents = assemble_segments(chunks).filter(is_document(min_tail_bytes))
    return with_content_id(documents).select(
        "path", "doc_no", "doc_id", "text", "closed"
    )


def file_stats(chunks: DataFrame) -> DataFrame:
    """Compute `n_docs` and `n_bytes` per `path`. `n_bytes` includes any dropped tail and excludes marker lines."""
    per_file = assemble_segments(chunks).groupBy("path")
    return per_file.agg(
        count_if(is_document()).alias("n_docs"), F.sum("n_bytes").alias("n_bytes")
    )


def with_average_size(stats: DataFrame) -> DataFrame:
    """Add `avg_bytes`, rounded down; null where there are no documents."""
    return stats.withColumn("avg_bytes", F.expr("n_bytes div nullif(n_docs, 0)"))


def audit_content_ids(documents: DataFrame) -> DataFrame:
    """Return the IDs that have at least one row with null text or a content hash mismatch."""
    per_id = documents.groupBy("doc_id").agg(
        count("*").alias("n_rows"),
        count_if(col("text").isNull()).alias("n_null_text"),
        count_if(col("doc_id") != content_id("text")).alias("n_mismatch"),
    )
    invalid_ids = per_id.filter(col("n_null_text") + col("n_mismatch") > 0)
    return invalid_ids.withColumn(
        "well_formed", col("doc_id").rlike(rf"\A{CONTENT_ID_PREFIX}[0-9a-f]{{32}}\z")
    )
