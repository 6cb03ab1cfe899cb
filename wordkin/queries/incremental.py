"""Queries that update corpora and word aggregates incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordkin.jobs.mirror import CorpusMirror
from wordkin.jobs.sums import WordSums, score_shards
from wordkin.plans.workspace import scratch_path
from wordkin.queries import sql
from wordkin.sources.tables import read_corpus, read_table

_VALID_SHARDS = "SELECT DISTINCT * FROM shard_stats WHERE isfinite(weight_sum) AND weight_sum >= 0 AND occurrences >= 1"


def _build_updated_mirror(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> CorpusMirror:
    mirror = CorpusMirror(spark, scratch_path(spark, "mirror"), target)
    mirror.load(read_corpus(spark, sf_dir, "raw_files"))
    mirror.apply(read_table(spark, sf_dir, "file_changes"))
    return mirror


def reimport_changed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the raw files, then apply the change feed, decoding only the files that changed."""
    return _build_updated_mirror(spark, sf_dir).documents().drop("text")


def refresh_scores_after_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the raw files' sums for "capital", then subtract changed files' old contributions and add their new ones."""
    scores = _build_updated_mirror(spark, sf_dir, "capital").scores()
    return scores.select(
        "word",
        "occurrences",
        col("weight_sum").cast("long").alias("co_occurrences"),
        "score",
    )


MERGE_POSTS_INTO_STATS_SQL = f"""WITH {sql.distances("capital")}, {sql.scored()},
parts AS (
  SELECT word, s, a FROM scored UNION ALL
  SELECT word, weight_sum, occurrences FROM ({_VALID_SHARDS}) WHERE target = 'capital' AND func_num = 0)
SELECT word, sum(s) AS weight_sum, sum(a)::BIGINT AS occurrences, {sql.score("weight_sum", "occurrences")} AS score
FROM parts WHERE word <> 'capital' GROUP BY word"""


def merge_posts_into_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize the sums for "capital" from existing shards, add the posts one corpus at a time, and rescore."""
    sums = WordSums(spark, scratch_path(spark, "sums"), "capital")
    sums.add_shards(read_table(spark, sf_dir, "shard_stats"))
    sums.add_groups(read_corpus(spark, sf_dir), "corpus")
    return sums.scores()


SCORE_SHARD_STATS_SQL = f"""
SELECT target, func_num, word, s AS weight_sum, a AS occurrences, {sql.score()} AS score
FROM (SELECT target, func_num, word, sum(weight_sum) AS s, sum(occurrences)::BIGINT AS a
      FROM ({_VALID_SHARDS}) GROUP BY ALL)"""


def score_shard_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine the shards' partial sums into scores for every target and function, quarantining invalid rows."""
    return score_shards(
        read_table(spark, sf_dir, "shard_stats"), scratch_path(spark, "scores")
    )
