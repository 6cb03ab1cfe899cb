"""Storage queries for corpora, scores and rankings. Each query writes its output and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wordkin.jobs.ingest import convert_corpora, export_corpus
from wordkin.operators.documents import assemble_documents, group_lines_into_chunks
from wordkin.operators.ranking import cooccurrence
from wordkin.operators.stats import score_words, word_stats
from wordkin.plans.workspace import scratch_path
from wordkin.queries import sql
from wordkin.queries.ingest import ASSEMBLE_DOCUMENTS_SQL
from wordkin.sources.score_files import (
    read_ranking,
    read_scores,
    write_ranking,
    write_scores,
)
from wordkin.sources.sequence_files import (
    read_sequence_corpus,
    write_partitioned,
    write_sequence_corpus,
)
from wordkin.sources.tables import read_corpus, read_table

SCAN_SEQUENCEFILE_SQL = "SELECT doc_id, coalesce(text, '') AS text FROM posts"


def scan_sequencefile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the posts as the ranking job reads them from a directory of SequenceFiles."""
    corpus_path = scratch_path(spark, "corpus")
    write_sequence_corpus(read_corpus(spark, sf_dir), corpus_path)
    return read_sequence_corpus(spark, corpus_path)


SINK_SEQUENCEFILE_SQL = f"SELECT doc_id, text FROM ({ASSEMBLE_DOCUMENTS_SQL})"


def sink_sequencefile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble documents from raw lines and write them as SequenceFiles for the ranking job."""
    corpus_path = scratch_path(spark, "corpus")
    write_sequence_corpus(
        assemble_documents(
            group_lines_into_chunks(read_table(spark, sf_dir, "raw_lines"))
        ),
        corpus_path,
    )
    return read_sequence_corpus(spark, corpus_path)


EXPORT_SEQUENCE_CORPUS_SQL = """
SELECT 'post_' || md5(coalesce(text, '')) AS doc_id, coalesce(text, '') AS text FROM documents"""


def export_sequence_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the documents table as SequenceFiles keyed by content hash."""
    corpus_path = scratch_path(spark, "corpus")
    export_corpus(read_corpus(spark, sf_dir, "documents"), corpus_path)
    return read_sequence_corpus(spark, corpus_path)


CONVERT_SEQUENCE_CORPUS_SQL = (
    "SELECT corpus, doc_id, coalesce(text, '') AS text FROM posts"
)


def convert_sequence_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the posts from one SequenceFile directory per corpus to a single partitioned Parquet table."""
    corpora_path = scratch_path(spark, "corpora")
    write_partitioned(
        read_table(spark, sf_dir, "posts"),
        "corpus",
        corpora_path,
        write_sequence_corpus,
    )
    return convert_corpora(spark, corpora_path, scratch_path(spark, "documents"))


SCORE_TABLE_ROUNDTRIP_SQL = f"""WITH {sql.distances("capital")}, {sql.scored(sql.INVERSE)}
SELECT unnest(['parquet', 'sequencefile']) AS format, word, score FROM scored"""


def score_table_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all scores for "capital" as Parquet and as SequenceFiles, and read both back."""
    scores_path = scratch_path(spark, "scores")

    def roundtrip(scores: DataFrame, file_format: str) -> DataFrame:
        write_scores(scores, f"{scores_path}/{file_format}", file_format)
        return read_scores(spark, f"{scores_path}/{file_format}", file_format).select(
            lit(file_format).alias("format"), "*"
        )

    parquet_scores = roundtrip(
        score_words(word_stats(read_corpus(spark, sf_dir), "capital", "inverse")),
        "parquet",
    )
    return parquet_scores.union(roundtrip(parquet_scores, "sequencefile"))


SINK_SCORES_TEXT_SQL = f"""WITH {sql.distances("with", "documents")}, {sql.scored(sql.INVERSE)}
SELECT word, score FROM scored"""


def sink_scores_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every word's score for "with" in the documents table as text, unranked."""
    scores_path = scratch_path(spark, "scores")
    write_scores(
        score_words(
            word_stats(read_corpus(spark, sf_dir, "documents"), "with", "inverse")
        ),
        scores_path,
        "text",
    )
    return read_scores(spark, scores_path, "text")


SINK_RANKED_TEXT_SQL = sql.ranking("de", source="documents")


def sink_ranked_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the top 100 words for "de" in the documents table to one file, with no intermediate score table."""
    ranking_path = scratch_path(spark, "ranking")
    write_ranking(
        cooccurrence(read_corpus(spark, sf_dir, "documents"), "de"), ranking_path
    )
    return read_ranking(spark, ranking_path)
