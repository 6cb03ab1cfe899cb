"""Streaming queries, backfilled from the stored tables.

Each table is replayed in several batches that are not aligned with its natural order. The stream is stopped
after each batch and resumed from its checkpoint. The query returns the stored result after the final batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from wordkin.functions.text import DOCUMENT_MARKER
from wordkin.operators.targets import targets_from_column
from wordkin.plans.workspace import scratch_path
from wordkin.queries import sql
from wordkin.sources.tables import read_corpus, read_table
from wordkin.streaming.alerts import StreamingAlerts
from wordkin.streaming.feed import (
    run_available_now,
    backfill_inbox,
    read_parquet_stream,
)
from wordkin.streaming.ingest import StreamingDocuments, StreamingMirror
from wordkin.streaming.scores import (
    StreamingScores,
    StreamingWatchRankings,
    StreamingWeeklyRankings,
)

N_DELIVERIES = 2


def _backfill(
    df: DataFrame, split_by: str, build_writer: Callable[[DataFrame], DataStreamWriter]
) -> None:
    spark = df.sparkSession
    inbox_path = scratch_path(spark, "inbox")
    for _ in backfill_inbox(df, inbox_path, col(split_by), N_DELIVERIES):
        run_available_now(
            build_writer(read_parquet_stream(spark, inbox_path, df.schema))
        )


def stream_import_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import files from the change feed, keeping only the latest version of each path."""
    job = StreamingMirror(spark, scratch_path(spark, "mirror"))
    _backfill(read_table(spark, sf_dir, "file_changes"), "received_at", job.writer)
    return (
        job.documents()
        .join(job.versions(), "path")
        .select("path", "doc_no", "change_id", "doc_id")
    )


STREAM_ASSEMBLE_DOCUMENTS_SQL = f"""
WITH closing AS (
  SELECT *, starts_with(line, '{DOCUMENT_MARKER}') AS is_marker,
         min([block, seq]) FILTER (is_marker) OVER (PARTITION BY path ORDER BY block DESC, seq DESC) AS marker
  FROM raw_lines)
SELECT path, marker[1] AS end_block, marker[2] AS end_seq, count(*) - 1 AS n_lines,
       'post_' || md5(coalesce(string_agg(line || ' ', '' ORDER BY block, seq) FILTER (NOT is_marker), '')) AS doc_id
FROM closing WHERE marker IS NOT NULL GROUP BY path, marker"""


def stream_assemble_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble documents from a stream of lines in which documents and files span micro-batches."""
    job = StreamingDocuments(spark, scratch_path(spark, "documents"))
    _backfill(read_table(spark, sf_dir, "raw_lines"), "block", job.writer)
    return job.documents().drop("text")


STREAM_WORD_SCORES_SQL = f"""WITH {sql.distances("capital")}, {sql.scored(sql.INVERSE)}
SELECT word, s AS weight_sum, a AS occurrences, score FROM scored"""


def stream_word_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each word's aggregates and score for "capital" as posts arrive."""
    job = StreamingScores(spark, scratch_path(spark, "scores"), "capital", "inverse")
    _backfill(read_corpus(spark, sf_dir), "stored_at", job.writer)
    return job.scores()


STREAM_WATCH_RANKINGS_SQL = (
    f"WITH {sql.scored_per_target()}, {sql.top(20, 'target', 's >= 2')}"
)


def stream_watch_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a continuously updated top 20 for each watch term."""
    terms = targets_from_column(read_table(spark, sf_dir, "watch_terms"))
    job = StreamingWatchRankings(spark, scratch_path(spark, "rankings"), terms)
    _backfill(read_corpus(spark, sf_dir), "stored_at", job.writer)
    return job.rankings()


_ON_TIME_POSTS = """(
  SELECT text, date_trunc('week', make_timestamp(epoch_us(posted_at)))::DATE AS week_start FROM posts
  WHERE epoch_us(stored_at) - epoch_us(posted_at) BETWEEN 0 AND 168 * 3600000000)"""

STREAM_WEEKLY_ASSOCIATION_SQL = f"""WITH {sql.distances("capital", _ON_TIME_POSTS)}, {sql.scored(by="week_start")},
{sql.top(10, "week_start", "s >= 2")}"""


def stream_weekly_association(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each week's top 10 for "capital", excluding posts that arrive late or have invalid timestamps."""
    job = StreamingWeeklyRankings(spark, scratch_path(spark, "weeks"), "capital")
    _backfill(read_corpus(spark, sf_dir), "stored_at", job.writer)
    return job.rankings()


STREAM_NEW_ASSOCIATES_SQL = f"""WITH {sql.scored_per_target()}
SELECT target, word, count(*) AS n_docs, make_timestamp(list_sort(list(epoch_us(stored_at)))[3]) AS reached_at
FROM (SELECT DISTINCT target, word, row_id FROM dist WHERE d <= 5) JOIN docs USING (row_id)
GROUP BY target, word HAVING n_docs >= 3"""


def stream_new_associates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert for each word that has occurred near a watch term in three documents."""
    job = StreamingAlerts(
        spark,
        scratch_path(spark, "alerts"),
        targets_from_column(read_table(spark, sf_dir, "watch_terms")),
    )
    _backfill(read_corpus(spark, sf_dir), "stored_at", job.writer)
    return job.alerts()
