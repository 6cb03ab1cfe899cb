"""Compare target words by their *profiles*: vectors of presence scores over the whole vocabulary.

Profiles are sparse rows of `target`, `word` and `value`, so the watch list and vocabulary can be any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    sqrt,
)

from wordkin.models.nearest import top_k_inner_products
from wordkin.models.vectors import leading_eigenvectors, vector_sum
from wordkin.operators.stats import score_words
from wordkin.operators.targets import stats_per_target
from wordkin.plans.skew import KeySalter
from wordkin.plans.tasks import pickle_module_by_value
from wordkin.plans.workspace import materialize

pickle_module_by_value(__name__)

TARGETS_PER_BAND = 512
ENTRIES_PER_TILE = 2_000_000

_WORD_BATCH_SIZE = 4_096


def _multiply_tile(tile: pa.Table) -> pa.Table:
    """Compute inner products between two bands of targets over one word shard, in dense batches of words."""
    targets, words = (
        tile[name].combine_chunks().dictionary_encode() for name in ("target", "word")
    )
    columns = targets.indices.to_numpy()
    values = tile["value"].to_numpy()
    batch_ids, rows = np.divmod(words.indices.to_numpy(), _WORD_BATCH_SIZE)
    products = np.zeros((len(targets.dictionary),) * 2)
    for indices in np.split(
        np.argsort(batch_ids, kind="stable"), np.cumsum(np.bincount(batch_ids))[:-1]
    ):
        batch = np.zeros((rows[indices].max() + 1, len(products)))
        batch[rows[indices], columns[indices]] = values[indices]
        products += batch.T @ batch
    bands = np.empty(len(products), np.int64)
    bands[columns] = tile["band"].to_numpy()
    belongs_to_tile = (
        bands[:, None] + bands == tile["low"][0].as_py() + tile["high"][0].as_py()
    )
    left, right = np.nonzero(belongs_to_tile & (products != 0))
    names = targets.dictionary
    return pa.table(
        {
            "target": names.take(left),
            "other": names.take(right),
            "product": products[left, right],
        }
    )


def _replicate_across_bands(df: DataFrame, n_bands: int) -> DataFrame:
    """Hash each target to a `band` and replicate its rows once per `partner` band."""
    partners = explode(sequence(lit(0), lit(n_bands - 1)))
    return df.withColumn("band", pmod(F.hash("target"), lit(n_bands))).withColumn(
        "partner", partners
    )


def _compute_inner_products(entries: DataFrame) -> tuple[DataFrame, int]:
    """Return the non-zero inner `product` per (`target`, `other`) pair, including self-pairs, and the band count."""
    entries = entries.filter(col("value") > 0)
    n_targets, n_entries = entries.agg(count_distinct("target"), count("*")).first()
    n_bands = n_targets // TARGETS_PER_BAND + 1
    shard = pmod(F.hash("word"), lit(2 * n_entries // (n_bands * ENTRIES_PER_TILE) + 1))
    tile_keys = {
        "low": least("band", "partner"),
        "high": greatest("band", "partner"),
        "shard": shard,
    }
    tiles = (
        _replicate_across_bands(entries, n_bands)
        .withColumns(tile_keys)
        .groupBy(*tile_keys)
    )
    partials = tiles.applyInArrow(
        _multiply_tile, "target string, other string, product double"
    )
    return (
        materialize(
            partials.groupBy("target", "other").agg(F.sum("product").alias("product")),
            "products",
        ),
        n_bands,
    )


def _compute_scores(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Return a score for every word that co-occurs with each target, including zero scores."""
    scores = score_words(stats_per_target(documents, terms))
    return materialize(
        scores.select("target", "word", col("score").alias("value")), "profiles"
    )


def target_similarity(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the `cosine` similarity per pair of non-zero profiles, and each target's score in the other's profile."""
    scores = _compute_scores(documents, terms)
    keys = ["target_a", "target_b"]
    products, n_bands = _compute_inner_products(scores)
    norms = _replicate_across_bands(
        products.filter(col("target") == col("other")).select(
            "target", sqrt("product")
        ),
        n_bands,
    )
    return (
        norms.toDF("target_a", "norm_a", "band_a", "band_b")
        .join(
            norms.toDF("target_b", "norm_b", "band_b", "band_a"), ["band_a", "band_b"]
        )
        .filter(col("target_a") < col("target_b"))
        .join(products.toDF(*keys, "product"), keys, "left")
        .join(scores.toDF(*keys, "score_ab"), keys, "left")
        .join(scores.toDF(*reversed(keys), "score_ba"), keys, "left")
        .fillna(0.0)
        .select(
            *keys,
            (col("product") / (col("norm_a") * col("norm_b"))).alias("cosine"),
            "score_ab",
            "score_ba",
        )
    )


def latent_associates(
    documents: DataFrame,
    terms: DataFrame,
    n_factors: int = 5,
    k: int = 10,
    min_predicted: float = 0.001,
) -> DataFrame:
    """Return the top `k` words that never co-occur with each target, ranked by a low-rank model of `ln(1 + score)`."""
    entries = _compute_scores(documents, terms).withColumn("value", log1p("value"))
    factors = leading_eigenvectors(
        _compute_inner_products(entries)[0], n_factors
    ).withColumnRenamed("key", "target")
    joined = KeySalter(entries.groupBy("target").count(), "target", "count").join(
        entries, factors, spread_by="word"
    )
    loadings = joined.groupBy("word").agg(
        vector_sum("value * vector[{}]", n_factors).alias("vector")
    )
    excluded = entries.select("target", "word").union(
        factors.select("target", "target")
    )
    top_words = top_k_inner_products(
        factors, materialize(loadings, "loadings"), excluded, k, min_predicted
    )
    return top_words.withColumnRenamed("product", "predicted")
