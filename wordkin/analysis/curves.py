"""User-defined step functions for distance weighting, stored as rows of `curve`, `from_distance` and `weight`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from wordkin.functions.scores import is_finite
from wordkin.functions.weights import step_curve
from wordkin.operators.ranking import DEFAULT_LIMIT, rank_top_associates
from wordkin.operators.stats import stats_per_weight
from wordkin.plans.bounded import iter_pages, create_local_relation

CURVES_PER_SCAN = 64


def _is_invalid_weight() -> Column:
    return ~is_finite(col("weight")) | (col("weight") < 1)


def rejected_curves(steps: DataFrame) -> DataFrame:
    """Return the first invalid step of each curve that has a non-finite weight or a weight below 1."""
    invalid_steps = steps.dropna(subset=["from_distance"]).filter(
        col("weight").isNotNull() & _is_invalid_weight()
    )
    first_invalid_step = F.min(struct("from_distance", "weight"))
    return (
        invalid_steps.groupBy("curve")
        .agg(first_invalid_step.alias("step"))
        .select("curve", "step.*")
    )


def get_valid_curves(steps: DataFrame) -> DataFrame:
    """Return valid curves with their `steps`, dropping incomplete rows and keeping the max weight per distance."""
    non_null_steps = steps.filter(
        col("from_distance").isNotNull() & col("weight").isNotNull()
    )
    valid_steps = non_null_steps.join(rejected_curves(steps), "curve", "left_anti")
    deduplicated = valid_steps.groupBy("curve", "from_distance").agg(
        F.max("weight").alias("weight")
    )
    return deduplicated.groupBy("curve").agg(
        collect_list(struct("from_distance", "weight")).alias("steps")
    )


def rank_by_curve(
    documents: DataFrame, steps: DataFrame, target: str, k: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank words per valid `curve`. Curves compile to expressions, so each page shares one scan and one shuffle."""
    rankings = create_local_relation(
        documents.sparkSession, [], "curve string, rank long, word string, score double"
    )
    for page in iter_pages(get_valid_curves(steps), CURVES_PER_SCAN):
        weights = {
            row.curve: step_curve([tuple(step) for step in row.steps]) for row in page
        }
        stats = stats_per_weight(documents, target, weights, "curve")
        rankings = rankings.union(rank_top_associates(stats, k, by=["curve"]))
    return rankings
