"""Breadth-first expansion of word associations from a seed target."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wordkin.functions.text import normalize_target
from wordkin.operators.ranking import rank_top_associates
from wordkin.operators.targets import (
    targets_from_column,
    weights_and_counts,
    weights_per_target,
)
from wordkin.plans.bounded import create_local_relation
from wordkin.plans.workspace import materialize


def expand_associations(
    documents: DataFrame, target: str, depth: int = 4, k: int = 10, min_weight: int = 2
) -> DataFrame:
    """Expand the top `k` associates breadth-first, returning `step`, `target`, `rank`, `word` and `score`.

    All targets in a step share one scan, and the first scan also computes word counts. No word is expanded twice.
    """
    frontier = create_local_relation(
        documents.sparkSession, [(normalize_target(target),)], "word string"
    )
    weights, counts = weights_and_counts(
        documents, targets_from_column(frontier, "word")
    )
    step_rankings: list[DataFrame] = []
    for step in range(1, depth + 1):
        if step_rankings:
            weights = weights_per_target(
                documents, targets_from_column(frontier, "word")
            )
        associates = rank_top_associates(
            weights.join(counts, "word"), k, by=["target"], min_weight=min_weight
        )
        step_rankings.append(
            materialize(associates.select(lit(step).alias("step"), "*"), "associates")
        )
        visited = reduce(DataFrame.union, step_rankings).select(
            col("target").alias("word")
        )
        frontier = step_rankings[-1].select("word").join(visited, "word", "left_anti")
        if step < depth and frontier.isEmpty():
            break
    return reduce(DataFrame.union, step_rankings)
