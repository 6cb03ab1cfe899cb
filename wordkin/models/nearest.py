"""Distributed maximum inner product search over any number of target and word vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, pmod, sequence, size

from wordkin.functions.scores import RANK_DECIMALS, rank_key
from wordkin.models.vectors import as_matrix
from wordkin.operators.ranking import top_k
from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

TARGETS_PER_TILE = 500
WORDS_PER_TILE = 10_000

_PRODUCTS_SCHEMA = "target string, word string, product double"


def _top_k_in_tile(tile: pa.Table, width: int, k: int, min_product: float) -> pa.Table:
    """Return the tile's top `k` words per target. Input rows are target vectors, word vectors or excluded pairs."""
    targets, words = (
        tile.filter(pc.field(null_column).is_null())
        for null_column in ("word", "target")
    )
    words = words.sort_by("word")
    excluded = tile.filter(pc.field("vector").is_null())
    products = as_matrix(targets["vector"], width) @ as_matrix(words["vector"], width).T
    sides = {"target": targets, "word": words}
    indices = pa.table(
        {
            name: pc.index_in(excluded[name], side[name].combine_chunks())
            for name, side in sides.items()
        }
    )
    products[tuple(column.to_numpy() for column in indices.drop_null().columns)] = (
        -np.inf
    )
    products[products < min_product] = -np.inf
    top_indices = np.argsort(
        -np.rint(products * 10**RANK_DECIMALS), axis=1, kind="stable"
    )[:, :k]
    rows = np.indices(top_indices.shape)[0].ravel()
    columns = top_indices.ravel()
    result_arrays = [
        targets["target"].take(rows),
        words["word"].take(columns),
        products[rows, columns],
    ]
    return pa.table(result_arrays, ["target", "word", "product"]).filter(
        pc.field("product") > -np.inf
    )


def top_k_inner_products(
    targets: DataFrame,
    words: DataFrame,
    excluded: DataFrame,
    k: int,
    min_product: float = -np.inf,
) -> DataFrame:
    """Return each `target`'s top `k` matches as `rank`, `word` and `product`, skipping the pairs in `excluded`.

    `targets` and `words` should be materialized and have a `vector` column. Each tile multiplies one hash partition
    of the targets (a band) by one of the words (a shard), and emits at most `k` words per target.
    """
    n_words, width = words.agg(count("*"), F.max(size("vector"))).first()
    n_bands = targets.count() // TARGETS_PER_TILE + 1
    n_shards = n_words // WORDS_PER_TILE + 1

    def hash_partition(column: str, n_partitions: int) -> Column:
        return pmod(F.hash(column), lit(n_partitions))

    def explode_partitions(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    band = hash_partition("target", n_bands)
    shard = hash_partition("word", n_shards)
    null = lit(None)
    rows = (
        targets.filter(lit(n_words > 0))
        .select("target", null, "vector", band, explode_partitions(n_shards))
        .union(words.select(null, "word", "vector", explode_partitions(n_bands), shard))
        .union(excluded.select("target", "word", null, band, shard))
    )
    tiles = rows.toDF("target", "word", "vector", "band", "shard").groupBy(
        "band", "shard"
    )
    candidates = tiles.applyInArrow(
        lambda tile: _top_k_in_tile(tile, width or 0, k, min_product), _PRODUCTS_SCHEMA
    )
    return top_k(candidates, k, by=["target"], key=rank_key("product")).select(
        "target", "rank", "word", "product"
    )
