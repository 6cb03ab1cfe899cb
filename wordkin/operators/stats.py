"""Per-word aggregates used for scoring: `weight_sum` and `occurrences`.

Both are additive, so frequent words are partially aggregated before the shuffle and stored sums can be merged later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    struct,
    when,
)

from wordkin.functions.scores import association_score, is_finite
from wordkin.functions.text import normalize_target
from wordkin.functions.weights import Weight, presence, resolve_weight, apply_weight
from wordkin.operators.distances import DISTANCE_MODES, target_distances
from wordkin.operators.tokens import explode_words, exclude_target, with_words

SHARD_KEY = ("target", "func_num")


def sum_weights(
    distances: DataFrame, weight: Weight, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows of `word` and `distance` into `weight_sum` and `occurrences` per word."""
    return distances.groupBy(*by, "word").agg(
        F.sum(apply_weight(col("distance"), weight)).alias("weight_sum"),
        count("*").alias("occurrences"),
    )


def word_stats(
    documents: DataFrame,
    target: str,
    weight: Weight = "presence",
    *,
    by: Sequence[str] = (),
    mode: str = "nearest",
) -> DataFrame:
    """Compute `weight_sum` and `occurrences` for every non-target word in each group of documents."""
    if resolve_weight(weight) is presence and mode in DISTANCE_MODES:
        return _presence_stats(documents, normalize_target(target), by)
    return sum_weights(target_distances(documents, target, by, mode), weight, by)


def _presence_stats(documents: DataFrame, target: str, by: Sequence[str]) -> DataFrame:
    """Aggregate without computing positions, since presence depends only on whether a document has the target."""
    flagged = with_words(documents, by).withColumn(
        "has_target", array_contains("words", target)
    )
    tokens = exclude_target(explode_words(flagged, [*by, "has_target"]), target)
    return tokens.groupBy(*by, "word").agg(
        count_if("has_target").cast("double").alias("weight_sum"),
        count("*").alias("occurrences"),
    )


def stats_per_weight(
    documents: DataFrame, target: str, weights: dict[str, Weight], label_col: str
) -> DataFrame:
    """Compute `word_stats` for several named weights in one pass, with each weight's name in `label_col`."""
    sum_exprs = [
        struct(
            lit(name).alias(label_col),
            F.sum(apply_weight(col("distance"), weight)).alias("weight_sum"),
        )
        for name, weight in weights.items()
    ]
    per_word = target_distances(documents, target).groupBy("word")
    per_word = per_word.agg(
        array(*sum_exprs).alias("sums"), count("*").alias("occurrences")
    )
    return per_word.select("word", inline_outer("sums"), "occurrences")


def merge_partial_sums(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial sums."""
    return stats.groupBy(*by, "word").agg(
        F.sum("weight_sum").alias("weight_sum"),
        F.sum("occurrences").alias("occurrences"),
    )


def score_words(stats: DataFrame) -> DataFrame:
    """Add each word's `score`. Words with a score of 0 are retained."""
    return stats.withColumn(
        "score", association_score(col("weight_sum"), col("occurrences"))
    )


def _shard_rejection_reason() -> Column:
    weight_sum = col("weight_sum")
    return when(~is_finite(weight_sum) | (weight_sum < 0), "bad_weight_sum").when(
        coalesce("occurrences", lit(0)) < 1, "bad_occurrences"
    )


def validate_shards(shards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate incoming shard sums and split them into valid rows and rejected rows with a `reason`."""
    validated = shards.distinct().withColumn("reason", _shard_rejection_reason())
    return validated.filter(col("reason").isNull()).drop("reason"), validated.filter(
        col("reason").isNotNull()
    )
