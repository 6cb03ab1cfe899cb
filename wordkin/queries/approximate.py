"""Approximate queries based on sampling and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordkin.approximate.sampling import (
    bootstrap_intervals,
    file_position,
    sampled_scores,
)
from wordkin.approximate.similar_words import similar_words
from wordkin.approximate.sketches import (
    CountMin,
    distance_quantiles,
    frequent_pairs,
    vocabulary_sizes,
)
from wordkin.operators.targets import targets_from_column
from wordkin.plans.workspace import scratch_path
from wordkin.queries import sql
from wordkin.sources.parquet import publish_table
from wordkin.sources.tables import read_corpus, read_table


def sampled_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the scores for "capital" from a 10% random sample of the posts."""
    scores = sampled_scores(
        read_table(spark, sf_dir, "posts"), "capital", 0.1, file_position()
    )
    return scores.select(
        "word", "occurrences", col("weight_sum").alias("co_occurrences"), "score"
    )


def bootstrap_score_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 95% bootstrap confidence intervals for the top 20 scores of "capital"."""
    return bootstrap_intervals(read_corpus(spark, sf_dir), "capital")


def approx_frequent_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequent pairs of nearby words without counting every pair."""
    return frequent_pairs(read_corpus(spark, sf_dir))


def sketch_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a count-min sketch per corpus, and estimate each watch term's frequency from the sketches alone."""
    sketch = CountMin()
    summaries = publish_table(
        sketch.summarize(read_corpus(spark, sf_dir), ["corpus"]),
        scratch_path(spark, "sketches"),
    )
    return sketch.estimate(
        summaries, targets_from_column(read_table(spark, sf_dir, "watch_terms"))
    )


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of words to score and words co-occurring with "capital", by board, corpus and overall."""
    return vocabulary_sizes(read_corpus(spark, sf_dir), "capital", ["board", "corpus"])


APPROX_DISTANCE_QUANTILES_SQL = f"""WITH {sql.scored_per_target()}
SELECT target, count(*) AS n_distances,
       quantile_disc(d, 0.5) AS p50, quantile_disc(d, 0.9) AS p90, quantile_disc(d, 0.99) AS p99
FROM dist GROUP BY target"""


def approx_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of the distance between each watch term and other words."""
    return distance_quantiles(
        read_corpus(spark, sf_dir),
        targets_from_column(read_table(spark, sf_dir, "watch_terms")),
    )


def approx_similar_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five words with similar contexts for each frequent word, without an all-pairs comparison."""
    return similar_words(read_corpus(spark, sf_dir))
