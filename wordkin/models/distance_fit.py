"""Model how a word's association with a target varies with distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wordkin.operators.ranking import DEFAULT_LIMIT
from wordkin.operators.targets import (
    distances_per_target,
    rank_words_per_run,
    split_counts,
)


def fit_distance_weights(
    documents: DataFrame, terms: DataFrame, k: int = DEFAULT_LIMIT
) -> DataFrame:
    """Fit `intercept + slope / distance` by least squares to predict membership in each target's top `k` words.

    An occurrence's label depends only on its word, so the aggregation used for ranking also sums
    each word's inverse distances. This avoids a second scan of the text.
    """
    x = 1 / col("distance")
    moments = distances_per_target(documents, terms, counting=True).groupBy(
        "target", "word"
    )
    moments = moments.agg(
        count("*").alias("occurrences"),
        count("distance").alias("weight_sum"),
        F.sum(x).alias("x"),
        F.sum(x * x).alias("xx"),
        F.min("distance").alias("nearest"),
        F.max("distance").alias("farthest"),
    )
    moments, counts = split_counts(moments)
    top_words = rank_words_per_run(
        moments, counts, terms.select("target").distinct(), k
    )
    y = col("rank").isNotNull().cast("int")
    totals = moments.join(top_words, ["target", "word"], "left").groupBy("target")
    totals = totals.agg(
        F.sum("weight_sum").alias("n_observations"),
        F.sum("x").alias("x"),
        F.sum("xx").alias("xx"),
        F.sum(y * col("weight_sum")).alias("y"),
        F.sum(y * col("x")).alias("xy"),
        (F.min("nearest") < F.max("farthest")).alias("varies"),
    )
    mean_x = col("x") / col("n_observations")
    mean_y = col("y") / col("n_observations")
    slope = (col("xy") - col("x") * mean_y) / (col("xx") - col("x") * mean_x)
    intercept = mean_y - slope * mean_x
    return totals.filter("varies").select(
        "target", "n_observations", intercept.alias("intercept"), slope.alias("slope")
    )
