"""Graph traversals from a target word: personalized PageRank and shortest paths."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from wordkin.functions.text import normalize_target
from wordkin.graph.links import WordGraph
from wordkin.plans.skew import KeySalter
from wordkin.plans.workspace import checkpoint

_WALK_STEPS_PER_CHECKPOINT = 8
_PATH_STEPS_PER_CHECKPOINT = 4


def _chebyshev_factors(spectral_radius: float) -> Iterator[float]:
    """Yield over-relaxation factors for an iteration with real eigenvalues within `spectral_radius` of zero."""
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - spectral_radius**2 * factor / 4)
        yield factor


def random_walk(
    documents: DataFrame, target: str, restart: float = 0.15, tolerance: float = 1e-9
) -> DataFrame:
    """Compute personalized PageRank: each word's `probability` in a random walk that restarts at the target.

    Edges are undirected, which allows Chebyshev acceleration and takes a third of the steps of plain
    power iteration. Iteration stops when no probability has a relative change above `tolerance`,
    which also implies that every reachable word has been visited.
    """
    if not 0 < restart < 1:
        raise ValueError("restart must lie between 0 and 1")
    graph = WordGraph.of(documents)
    source_df = graph.nodes.filter(col("word") == normalize_target(target))
    state = source_df.withColumns({"probability": lit(1.0), "before": lit(0.0)})
    if (source_row := source_df.first()) is None:
        return state.select("word", "probability")

    current = col("probability")
    previous = col("before")
    second_last = col("second_last")
    agg_exprs = [
        F.sum(coalesce(col("share") * current, lit(0.0))).alias("inflow"),
        F.sum(when(col("own"), current).otherwise(0.0)).alias("before"),
        F.sum(when(col("own"), previous).otherwise(0.0)).alias("second_last"),
    ]
    power_step = (1 - restart) * col("inflow") + when(
        col("node") == source_row.node, restart
    ).otherwise(0.0)
    factors = _chebyshev_factors(1 - restart)
    with graph.messenger(share=col("weight") / col("here.strength")) as send_messages:
        while state.filter(
            F.abs(current - previous) > tolerance * F.abs(current) + sys.float_info.min
        ).count():
            for factor in islice(factors, _WALK_STEPS_PER_CHECKPOINT):
                accelerated = factor * power_step + (1 - factor) * second_last
                state = send_messages(state).groupBy("node").agg(*agg_exprs)
                state = state.select("node", accelerated.alias("probability"), previous)
            state = checkpoint(state)
    return state.join(graph.nodes, "node").select("word", "probability")


def strongest_paths(documents: DataFrame, target: str) -> DataFrame:
    """Return the shortest path from the target to each reachable word as `cost`, `hops` and the `previous` word.

    An edge's cost is the sum of both words' occurrences divided by their co-occurrence count, rounded down,
    so words that usually occur together have a low cost. Ties are broken by fewer hops, then by the smaller
    previous word.
    """
    graph = WordGraph.of(documents, counted=True)
    zero = lit(0).cast("long")
    is_self_message = col("own")
    initial_cols = {
        "cost": zero,
        "hops": zero,
        "previous": col("node"),
        "fresh": lit(True),
    }
    state = (
        graph.nodes.filter(col("word") == normalize_target(target))
        .select("node")
        .withColumns(initial_cols)
    )
    candidate = struct(
        (col("cost") + coalesce("price", zero)).alias("cost"),
        (col("hops") + (~is_self_message).cast("long")).alias("hops"),
        when(is_self_message, col("previous"))
        .otherwise(col("sender"))
        .alias("previous"),
        (~is_self_message).alias("fresh"),
    )
    with graph.messenger(
        price=expr("(here.occurrences + there.occurrences) div weight")
    ) as send_messages:
        while state.filter("fresh").count():
            for _ in range(_PATH_STEPS_PER_CHECKPOINT):
                messages = send_messages(state).filter("own OR fresh")
                state = (
                    messages.groupBy("node")
                    .agg(F.min(candidate).alias("best"))
                    .select("node", "best.*")
                )
            state = checkpoint(state)
    reached = state.filter(col("hops") > 0).join(graph.nodes, "node")
    reached = reached.select("word", "cost", "hops", col("previous").alias("node"))
    word_lookup = graph.nodes.select("node", col("word").alias("previous"))
    return (
        KeySalter(graph.nodes, "node", "degree")
        .join(reached, word_lookup, spread_by="word")
        .drop("node")
    )
