"""Queries that ingest raw files and line dumps as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length, octet_length

from wordkin.functions.text import DOCUMENT_MARKER, decode
from wordkin.jobs import ingest
from wordkin.jobs.rank import RankSettings
from wordkin.operators import documents
from wordkin.plans.workspace import scratch_path
from wordkin.sources.file_tree import is_text_file, scan_archive, scan_tree, write_tree
from wordkin.sources.parquet import publish_table
from wordkin.sources.score_files import read_ranking
from wordkin.sources.tables import read_corpus, read_table

_NUMBERED_LINES = f"""
numbered AS (
  SELECT *, starts_with(line, '{DOCUMENT_MARKER}') AS is_marker,
         count(*) FILTER (is_marker) OVER (PARTITION BY path ORDER BY block, seq) - is_marker::INT AS doc_no
  FROM raw_lines)"""

_SEGMENTS = f"""{_NUMBERED_LINES},
segments AS (
  SELECT path, doc_no, bool_or(is_marker) AS closed,
         coalesce(string_agg(line || ' ', '' ORDER BY block, seq) FILTER (NOT is_marker), '') AS text,
         closed OR strlen(text) > 5 AS kept
  FROM numbered GROUP BY path, doc_no)"""


def _restore_tree(spark: SparkSession, sf_dir: str) -> str:
    root_dir = scratch_path(spark, "tree")
    write_tree(read_corpus(spark, sf_dir, "raw_files"), root_dir)
    return root_dir


def _read_line_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return documents.group_lines_into_chunks(read_table(spark, sf_dir, "raw_lines"))


def import_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the raw directory tree as SequenceFiles keyed by content hash; return each document with its origin."""
    corpus = ingest.import_corpus(
        spark, _restore_tree(spark, sf_dir), scratch_path(spark, "corpus")
    )
    return corpus.documents().drop("source")


def import_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report an import's document and byte counts per file, skipped and corrupt files, and totals."""
    return ingest.import_report(scan_archive(read_corpus(spark, sf_dir, "raw_files")))


def import_and_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the raw directory tree and write the top 100 words for "freedom" to a file in a single run."""
    run_dir = scratch_path(spark, "run")
    settings = RankSettings("freedom", corpus_format="parquet")
    ingest.import_and_rank(
        spark,
        _restore_tree(spark, sf_dir),
        f"{run_dir}/work",
        f"{run_dir}/ranking",
        settings,
    )
    return read_ranking(spark, f"{run_dir}/ranking")


def scan_text_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw directory tree as numbered ASCII lines. Corrupt files are quarantined and produce no lines."""
    scan = scan_tree(spark, _restore_tree(spark, sf_dir))
    publish_table(scan.damaged, scratch_path(spark, "quarantine"))
    return documents.number_lines(scan.chunks)


def scan_bzip2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each readable raw file's compression flag, stored size, and decompressed line and character counts."""
    files = read_corpus(spark, sf_dir, "raw_files")
    scan = scan_archive(files)
    text_stats = scan.chunks.groupBy("path").agg(
        F.sum(F.size("lines")).alias("n_lines"),
        F.sum(length(array_join("lines", ""))).alias("n_chars"),
    )
    is_compressed = col("path").endswith(".bz2")
    size = octet_length("content").cast("long")
    text_files = files.filter(is_text_file(col("path")) & size.isNotNull())
    text_files = text_files.select(
        "path", is_compressed.alias("compressed"), size.alias("stored_bytes")
    )
    return (
        text_files.join(scan.damaged, "path", "left_anti")
        .join(text_stats, "path", "left")
        .fillna(0)
    )


ASCII_LINES_SQL = """
SELECT path, block, seq,
       array_to_string([if(strlen(c) > 1, repeat(chr(65533), strlen(c)), c) FOR c IN split(line, '')], '') AS line
FROM raw_lines"""


def ascii_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the line dumps as ASCII, matching the file import so that both produce the same content IDs."""
    return read_table(spark, sf_dir, "raw_lines").withColumn(
        "line", decode(col("line").cast("binary"))
    )


SPLIT_DOCUMENTS_SQL = (
    f"WITH {_NUMBERED_LINES} SELECT path, block, seq, doc_no, is_marker FROM numbered"
)


def split_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a document number to every line of the dumps, continuing across block boundaries."""
    return documents.number_documents(read_table(spark, sf_dir, "raw_lines")).drop(
        "line"
    )


ASSEMBLE_DOCUMENTS_SQL = f"""WITH {_SEGMENTS}
SELECT path, doc_no, 'post_' || md5(text) AS doc_id, text, closed FROM segments WHERE kept"""


def assemble_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the line dumps as documents keyed by content hash, preserving Unicode."""
    assembled = documents.assemble_documents(_read_line_chunks(spark, sf_dir))
    return publish_table(assembled, scratch_path(spark, "documents"))


DROP_SHORT_TAIL_SQL = f"""WITH {_SEGMENTS}
SELECT path, doc_no, strlen(text) AS n_bytes, kept FROM segments WHERE NOT closed"""


def drop_short_tail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trailing segment that has no end marker, with its size and whether it is kept as a document."""
    tails = documents.assemble_segments(_read_line_chunks(spark, sf_dir)).filter(
        ~col("closed") & (col("n_lines") > 0)
    )
    return tails.select(
        "path", "doc_no", "n_bytes", documents.is_document().alias("kept")
    )


CORPUS_STATS_SQL = f"""WITH {_SEGMENTS}
SELECT path, count(*) FILTER (kept) AS n_docs, sum(strlen(text))::BIGINT AS n_bytes,
       n_bytes // nullif(n_docs, 0) AS avg_bytes
FROM segments GROUP BY path"""


def corpus_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document count, byte count and average document size of each line dump."""
    return documents.with_average_size(
        documents.file_stats(_read_line_chunks(spark, sf_dir))
    )


CONTENT_IDS_SQL = "SELECT doc_id AS source_id, 'post_' || md5(coalesce(text, '')) AS doc_id FROM documents"


def content_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each row of the documents table to its content ID in a stored corpus."""
    source_df = read_table(spark, sf_dir, "documents").withColumnRenamed(
        "doc_id", "source_id"
    )
    return documents.with_content_id(source_df).select("source_id", "doc_id")


AUDIT_CONTENT_IDS_SQL = """
SELECT doc_id, count(*) AS n_rows, count(*) FILTER (text IS NULL) AS n_null_text,
       count(*) FILTER (doc_id <> 'post_' || md5(text)) AS n_mismatch,
       regexp_full_match(doc_id, 'post_[0-9a-f]{32}') AS well_formed
FROM posts GROUP BY doc_id HAVING n_null_text + n_mismatch > 0"""


def audit_content_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the post IDs that have null text or don't match their content hash."""
    return documents.audit_content_ids(read_table(spark, sf_dir, "posts"))
