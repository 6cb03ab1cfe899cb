"""Ranking and top-k selection. Rows are sorted by score descending, with ties broken by word ascending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct

from wordkin.functions.scores import rank_key, tie_key
from wordkin.functions.weights import Weight
from wordkin.operators.stats import score_words, word_stats
from wordkin.plans.skew import with_preceding_sum

DEFAULT_LIMIT = 100
LIMIT_MODES = ("global", "per_score", "none")

_GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def _with_sort_key(scores: DataFrame, key: Column | None) -> DataFrame:
    return scores.withColumn("_key", rank_key() if key is None else key)


def rank_words(
    scores: DataFrame,
    *,
    by: Sequence[str] = (),
    key: Column | None = None,
    tie: str = "word",
) -> DataFrame:
    """Add a 1-based `rank` within each group. Groups are sorted in parallel regardless of size.

    Rows are ordered by `key` descending (by default, the score rounded to six decimals), then by `tie`.
    """
    with_offsets = with_preceding_sum(
        _with_sort_key(scores, key), "_ahead", lit(1), by, [desc("_key"), tie]
    )
    return with_offsets.select((col("_ahead") + 1).alias("rank"), *scores.columns)


def top_k(
    scores: DataFrame,
    k: int = DEFAULT_LIMIT,
    *,
    by: Sequence[str] = (),
    key: Column | None = None,
    tie: str = "word",
) -> DataFrame:
    """Return the top `k` rows per group in `rank_words` order. Each task applies the limit before the shuffle."""
    if k > int(scores.sparkSession.conf.get(_GROUP_LIMIT_CONFIG_KEY)):
        return rank_words(scores, by=by, key=key, tie=tie).filter(col("rank") <= k)
    sort_order = [desc("_key"), tie]
    candidates = (
        _with_sort_key(scores, key)
        if by
        else _with_sort_key(scores, key).orderBy(*sort_order).limit(k)
    )
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
    )
    if by:
        ranked = ranked.filter(col("rank") <= k)
    return ranked.select(col("rank").cast("long"), *scores.columns)


def top_k_per_score(
    scores: DataFrame,
    k: int = DEFAULT_LIMIT,
    *,
    by: Sequence[str] = (),
    exact: bool = False,
    sized: bool = False,
) -> DataFrame:
    """Return the first `k` words per distinct score. `sized` adds `tie_size`, the group size before the limit.

    Scores are compared at nine significant digits, or without rounding if `exact` is set.
    """
    keyed_scores = scores.withColumn("_score", col("score") if exact else tie_key())
    group_cols = [*by, "_score"]
    top_words = top_k(keyed_scores, k, by=group_cols, key=col("_score"))
    if not sized:
        return top_words.select(*scores.columns)
    tie_sizes = (
        keyed_scores.groupBy(*group_cols)
        .count()
        .select(struct(*group_cols).alias("_group"), col("count").alias("tie_size"))
    )
    return (
        top_words.withColumn("_group", struct(*group_cols))
        .join(tie_sizes, "_group")
        .select(*scores.columns, "tie_size")
    )


def rank_top_associates(
    stats: DataFrame,
    k: int = DEFAULT_LIMIT,
    *,
    by: Sequence[str] = (),
    min_weight: float | None = None,
) -> DataFrame:
    """Score and rank per-word aggregates, returning the `by` columns, `rank`, `word` and `score`."""
    if min_weight is not None:
        stats = stats.filter(col("weight_sum") >= min_weight)
    return top_k(score_words(stats), k, by=by).select(*by, "rank", "word", "score")


def limit_ranking(
    scores: DataFrame, k: int = DEFAULT_LIMIT, limit: str = "global"
) -> DataFrame:
    """Return `rank`, `word` and `score` for `k` words overall (`global`), `k` per score (`per_score`) or all words."""
    scores = scores.select("word", "score")
    if limit == "global":
        return top_k(scores, k)
    if limit == "per_score":
        return rank_words(top_k_per_score(scores, k), key=tie_key())
    if limit == "none":
        return rank_words(scores)
    raise ValueError(f"unknown limit {limit!r}: use one of {LIMIT_MODES}")


def cooccurrence(
    documents: DataFrame,
    target: str,
    weight: Weight = "presence",
    *,
    k: int = DEFAULT_LIMIT,
    mode: str = "nearest",
    limit: str = "global",
    text_col: str = "text",
) -> DataFrame:
    """Rank the words most associated with a target in any DataFrame with a text column."""
    stats = word_stats(
        documents.select(col(text_col).alias("text")), target, weight, mode=mode
    )
    return limit_ranking(score_words(stats), k, limit)
