"""Estimate scores from document samples. Sampling is hash-based, so it is deterministic across reruns and retries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from wordkin.analysis.evidence import get_top_words
from wordkin.functions.scores import association_score
from wordkin.functions.text import mentions
from wordkin.operators.stats import score_words, word_stats
from wordkin.operators.targets import locate_targets, targets_from_column
from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


def file_position() -> Column:
    """Return a row ID for a Parquet scan that distinguishes duplicate rows and is independent of partitioning."""
    return struct("_metadata.file_name", "_metadata.row_index")


def sample_documents(
    documents: DataFrame, fraction: float, row_id: Column, seed: int = 0
) -> DataFrame:
    """Sample each document with probability `fraction`, independently for rows with different `row_id` values."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), row_id, "text"), 11) / 2**53
    return documents.where(uniform_draw < fraction)


def sampled_scores(
    documents: DataFrame, target: str, fraction: float, row_id: Column, seed: int = 0
) -> DataFrame:
    """Estimate full-corpus presence sums and scores by scaling up a sample. Only the sample is tokenized."""
    stats = word_stats(sample_documents(documents, fraction, row_id, seed), target)
    scaled_sums = {
        name: F.round(col(name) / fraction).cast("long")
        for name in ("weight_sum", "occurrences")
    }
    return score_words(stats.withColumns(scaled_sums))


def bootstrap_intervals(
    documents: DataFrame,
    target: str,
    k: int = 20,
    confidence: float = 0.95,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the top `k` words by presence score with Poisson bootstrap confidence bounds `low` and `high`.

    For each word, documents are binned by term frequency and by whether they contain the target.
    The total resample count of a bin of `n` documents is Poisson(`n`), so the corpus reduces
    to a histogram and the resampling cost is independent of corpus size.
    """

    @pandas_udf("array<long>")
    def sample_poisson(means: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            [
                np.random.default_rng(s % 2**64).poisson(m, n_resamples)
                for m, s in zip(means, seeds)
            ]
        )

    top_words = get_top_words(documents, target, k)
    flagged = documents.withColumn("has_target", mentions("text", target))
    matches = locate_targets(
        flagged, targets_from_column(top_words, "word"), ["has_target"]
    )
    bin_keys = [
        col("target").alias("word"),
        "has_target",
        size("hits").alias("per_document"),
    ]
    histogram = matches.groupBy(*bin_keys).agg(count("*").alias("n_docs"))
    draws = sample_poisson(
        "n_docs", xxhash64(lit(seed), "word", "has_target", "per_document")
    )
    resamples = histogram.select("*", posexplode(draws).alias("resample", "repeats"))
    occurrences = col("per_document") * col("repeats")
    score = association_score(
        F.sum(when(col("has_target"), occurrences)), F.sum(occurrences)
    )
    resampled_scores = resamples.groupBy("word", "resample").agg(
        score.alias("resampled")
    )
    tail_prob = (1 - confidence) / 2
    intervals = resampled_scores.groupBy("word").agg(
        percentile("resampled", tail_prob).alias("low"),
        percentile("resampled", 1 - tail_prob).alias("high"),
    )
    return intervals.join(top_words, "word").select(
        "rank", "word", "score", "low", "high"
    )
