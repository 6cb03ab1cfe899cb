"""Compare rankings across weight functions, targets, corpora and time periods."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    struct,
    when,
)

from wordkin.functions.dates import utc_period_start
from wordkin.functions.scores import association_score, rank_key
from wordkin.functions.text import normalize_target
from wordkin.functions.weights import BUILT_IN_WEIGHTS, Weight, apply_weight
from wordkin.operators.distances import hit_distances
from wordkin.operators.ranking import (
    DEFAULT_LIMIT,
    rank_top_associates,
    rank_words,
    top_k,
)
from wordkin.operators.stats import (
    merge_partial_sums,
    score_words,
    stats_per_weight,
    word_stats,
)
from wordkin.operators.tokens import explode_words, with_hits, with_words


def _pivot_rankings(
    stats: DataFrame, by: str, groups_by_suffix: Mapping[str, str], k: int
) -> DataFrame:
    """Rank all words per group, pivot to per-group score and rank columns, and keep words in any top `k`."""
    ranked = rank_words(score_words(stats).select(by, "word", "score"), by=[by])
    pivot_columns = [
        F.max(when(col(by) == group, col(metric))).alias(f"{metric}_{suffix}")
        for metric in ("score", "rank")
        for suffix, group in groups_by_suffix.items()
    ]
    pivoted = ranked.groupBy("word").agg(*pivot_columns, F.min("rank").alias("best"))
    return pivoted.filter(col("best") <= k).drop("best")


def compare_weights(
    documents: DataFrame, target: str, k: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return `score_N` and `rank_N` per built-in weight function `N`, for words in any function's top `k`."""
    weights = {str(number): weight for number, weight in enumerate(BUILT_IN_WEIGHTS)}
    stats = stats_per_weight(documents, target, weights, "function")
    return _pivot_rankings(stats, "function", {number: number for number in weights}, k)


def association_shift(
    documents: DataFrame,
    target: str,
    before: str,
    after: str,
    *,
    by: str = "corpus",
    k: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Compare the top `k` words of two corpora. `rise` is the rank gain, or null if either corpus lacks the word."""
    stats = word_stats(documents.filter(col(by).isin(before, after)), target, by=[by])
    pivoted = _pivot_rankings(stats, by, {"before": before, "after": after}, k)
    return pivoted.withColumn("rise", col("rank_before") - col("rank_after"))


def contrast_targets(
    documents: DataFrame, first: str, second: str, k: int = DEFAULT_LIMIT
) -> DataFrame:
    """For each of two targets, return the `k` words whose `score` exceeds `other_score` by the largest margin."""
    first, second = normalize_target(first), normalize_target(second)
    flags = {
        "with_first": array_contains("words", first),
        "with_second": array_contains("words", second),
    }
    tokens = explode_words(with_words(documents).withColumns(flags), list(flags))
    scores = tokens.filter(~col("word").isin(first, second)).groupBy("word")
    scores = scores.agg(
        *(association_score(count_if(flag), count("*")).alias(flag) for flag in flags)
    )
    target_structs = [
        struct(
            lit(target).alias("target"),
            col(score_col).alias("score"),
            col(other_col).alias("other_score"),
        )
        for target, score_col, other_col in (
            (first, "with_first", "with_second"),
            (second, "with_second", "with_first"),
        )
    ]
    margin = rank_key(col("score") - col("other_score"))
    candidates = scores.select("word", inline_outer(array(*target_structs))).filter(
        margin > 0
    )
    return top_k(candidates, k, by=["target"], key=margin).select(
        "target", "rank", "word", "score", "other_score"
    )


def directional_association(
    documents: DataFrame,
    target: str,
    weight: Weight = "inverse",
    k: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Rank words separately for each `side` of the target: `before` and `after`."""
    sums = hit_distances(with_hits(documents, target)).groupBy("word")
    sums = sums.agg(
        F.sum(apply_weight(col("until"), weight)).alias("before"),
        F.sum(apply_weight(col("since"), weight)).alias("after"),
        count("*").alias("occurrences"),
    )
    stats = sums.unpivot(
        ["word", "occurrences"], ["before", "after"], "side", "weight_sum"
    )
    return rank_top_associates(stats.filter(col("weight_sum") > 0), k, by=["side"])


def rank_by_group(
    documents: DataFrame, target: str, by: str, k: int = 20, min_weight: float = 2
) -> DataFrame:
    """Rank words for each non-null value of `by`, treating each group as a separate corpus."""
    stats = word_stats(documents.filter(col(by).isNotNull()), target, by=[by])
    return rank_top_associates(stats, k, by=[by], min_weight=min_weight)


def rolling_association(
    documents: DataFrame,
    target: str,
    n_months: int = 3,
    k: int = 20,
    min_weight: float = 2,
) -> DataFrame:
    """Rank words for each UTC `month` of `posted_at` over a rolling window of `n_months` ending with that month.

    Text is aggregated once per month; only the monthly sums are replicated across overlapping windows.
    """
    dated = documents.filter(col("posted_at").isNotNull()).withColumn(
        "month", utc_period_start("posted_at", "month")
    )
    window_ends = array(*(add_months("month", offset) for offset in range(n_months)))
    exploded_stats = word_stats(dated, target, by=["month"]).withColumn(
        "month", explode(window_ends)
    )
    # Months have low cardinality at any corpus size, so they are safe to broadcast.
    window_stats = exploded_stats.join(
        broadcast(dated.select("month").distinct()), "month", "left_semi"
    )
    return rank_top_associates(
        merge_partial_sums(window_stats, ["month"]),
        k,
        by=["month"],
        min_weight=min_weight,
    )
