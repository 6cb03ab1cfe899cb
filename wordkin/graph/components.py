"""Cluster words into connected components over strong edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from wordkin.graph.links import WordGraph
from wordkin.plans.skew import KeySalter
from wordkin.plans.workspace import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame, salter: KeySalter) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if that is smaller."""
    joined = salter.join(
        edges.withColumnRenamed("low", "node"),
        _min_neighbours(edges),
        spread_by="high",
        how="left",
    )
    return joined.select("high", coalesce("smallest", "node").alias("low"))


def _small_star(edges: DataFrame, salter: KeySalter) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salter.join(
        edges.withColumnRenamed("high", "node"), _min_neighbours(edges), spread_by="low"
    )
    new_high = when(col("low") == col("smallest"), col("node")).otherwise(col("low"))
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the `(high, low)` edges with its component's `root` (smallest node) and `size`.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which flatten even a long chain in a logarithmic number of iterations.
    """
    while True:
        edges = materialize(edges, "edges")
        endpoints = edges.select(
            posexplode(array("high", "low")).alias("is_low", "node")
        )
        degrees = endpoints.groupBy("node").agg(
            count("*").alias("degree"), F.sum("is_low").alias("n_larger")
        )
        salter = KeySalter(degrees, "node", "degree")
        if degrees.filter(
            (col("degree") > 1) & (col("degree") > col("n_larger"))
        ).isEmpty():
            break
        edges = _small_star(_large_star(edges, salter), salter)
    roots = degrees.filter(col("n_larger") > 0).select(
        "node", (col("degree") + 1).alias("size")
    )
    leaves = salter.join(
        edges.withColumnRenamed("low", "node"), roots, spread_by="high"
    )
    members = leaves.select("high", "node", "size").union(
        roots.select("node", "node", "size")
    )
    return members.toDF("node", "root", "size")


def cluster_words(documents: DataFrame, max_rarity: int = 50) -> DataFrame:
    """Return each `word` with a strong edge, its cluster (`family`, named after its smallest word) and `family_size`.

    An edge is strong if its words' combined occurrence count is at most `max_rarity` times their co-occurrence count.
    """
    graph = WordGraph.of(documents, counted=True)
    occurrences = col("here.occurrences") + col("there.occurrences")
    strong_edges = graph.with_ends(graph.nodes).filter(
        max_rarity * col("weight") >= occurrences
    )
    edges = strong_edges.select(col("word_b").alias("high"), col("word_a").alias("low"))
    return connected_components(edges).toDF("word", "family", "family_size")
