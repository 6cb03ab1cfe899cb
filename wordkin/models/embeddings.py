"""Word vectors from a factorization of the positive PMI matrix (Levy and Goldberg, 2014).

The factors are computed by randomized subspace iteration (Halko et al., 2011), with each matrix product
summed over the stripes of the matrix. Unlike Word2Vec in MLlib, no single process holds the full vocabulary.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordkin.graph.stripes import Links, StripedGraph, above_chance
from wordkin.models.nearest import top_k_inner_products
from wordkin.models.vectors import (
    as_matrix,
    as_vectors,
    noise,
    principal_axes,
    times,
    unit_length,
    vector_sum,
)
from wordkin.operators.pairs import DEFAULT_WINDOW
from wordkin.plans.tasks import pickle_module_by_value
from wordkin.plans.workspace import materialize

pickle_module_by_value(__name__)


def _multiply_stripe(
    links: Links, words: pa.Table, total_strength: int, width: int
) -> pa.Table:
    """Multiply one stripe of the matrix by the word vectors, pre-aggregating to one partial `vector` per word."""
    factors = np.ascontiguousarray(as_matrix(words["vector"], width).T)
    sums = np.zeros_like(factors)
    is_linked = np.zeros(len(words), bool)
    for src, dst, pmi in above_chance(links, words, total_strength):
        for receivers, senders in ((src, dst), (dst, src)):
            is_linked[receivers] = True
            for total, factor in zip(sums, factors):
                np.add.at(total, receivers, pmi * factor[senders])
    return (
        words.select(["word", "strength"])
        .filter(is_linked)
        .append_column("vector", as_vectors(sums.T[is_linked]))
    )


def fit_word_vectors(
    documents: DataFrame,
    n_dimensions: int = 32,
    window: int = DEFAULT_WINDOW,
    n_steps: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Fit a unit `vector` for every `word` that co-occurs with another within `window` positions.

    A word cannot co-occur with all its neighbours less often than expected by chance, so each has a positive PMI entry.
    """
    graph = StripedGraph.of(documents, window)
    multiply = partial(
        _multiply_stripe, total_strength=graph.total_strength, width=n_dimensions
    )
    total = vector_sum("vector[{}]", n_dimensions).alias("vector")
    vectors = graph.nodes.select(
        "word", "strength", noise("word", n_dimensions, seed).alias("vector")
    )
    with graph.held():
        for step in range(n_steps):
            if step:
                # Orthonormalize the columns so they do not all converge to the dominant eigenvector.
                norms, axes = principal_axes(vectors, n_dimensions)
                scales = np.divide(
                    1, norms, out=np.zeros(n_dimensions), where=norms > 1e-6 * norms[0]
                )
                vectors = vectors.withColumn("vector", times("vector", axes * scales))
            partial_sums = graph.map_stripes(
                vectors, multiply, "word string, strength long, vector array<double>"
            )
            vectors = materialize(
                partial_sums.repartition("word").groupBy("word", "strength").agg(total),
                "vectors",
            )
    return vectors.select("word", unit_length("vector", n_dimensions).alias("vector"))


def find_nearest_words(
    vectors: DataFrame, targets: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` nearest words by cosine `similarity` for each `target` with a vector, excluding itself."""
    target_vectors = vectors.withColumnRenamed("word", "target").join(
        targets, "target", "left_semi"
    )
    self_pairs = targets.select("target", col("target").alias("word"))
    return top_k_inner_products(
        target_vectors, vectors, self_pairs, k
    ).withColumnRenamed("product", "similarity")
