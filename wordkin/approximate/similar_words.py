"""Find words used in similar contexts, by the Jaccard similarity of their sets of adjacent words.

This is banded MinHash with bounded bucket sizes. Each *band* sorts the words by the size class and two MinHashes
of their context sets, splits that order into blocks, and compares words within each block. Hot buckets are thus split,
small ones share a block, and a band's cost is linear in the number of words. A few probe words are compared with every
block to get their ground-truth neighbours; bands are added until the probes' within-block results are nearly as good.
"""

from __future__ import annotations

import logging
import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wordkin.operators.pairs import ordered_pairs
from wordkin.operators.ranking import top_k
from wordkin.operators.tokens import word_counts
from wordkin.plans.skew import KeySalter
from wordkin.plans.sparse import SparseRows
from wordkin.plans.tasks import pickle_module_by_value
from wordkin.plans.workspace import materialize, materialize_all

pickle_module_by_value(__name__)

BLOCK_WORDS = 2_048
MAX_BANDS = 48
SKETCH_SIZE = 1_000
N_PROBES = 256
GOOD_ENOUGH = 0.8

# If a band improves the hit rate by less than this, the next band's block size doubles, up to a limit.
_MIN_GAIN = 0.02
_MAX_WIDENING = 8
_SHARD_ROW_COST = 50
_CANDIDATES = "word string, neighbour string, similarity double, is_exact boolean, by_probe boolean"


def _search_block(block: pa.Table, probes: pa.Table, k: int) -> pa.RecordBatch:
    """Return the `k` most similar words in the block for each word in the block and each probe."""
    table = pa.concat_tables([block, probes.cast(block.schema)])
    contexts, _ = SparseRows.from_lists(table["sketch"])
    words_by_context = contexts.transposed()
    words = table["word"].combine_chunks()
    ids = words.dictionary_encode().indices.to_numpy()
    sizes = table["size"].to_numpy()
    coverage = contexts.lengths / sizes
    matches = []
    for row in range(table.num_rows):
        candidates, overlap = words_by_context.add_rows(contexts.row(row), 1)
        eligible = (candidates < block.num_rows) & (ids[candidates] != ids[row])
        candidates = candidates[eligible]
        overlap = overlap[eligible]
        # Scale up the overlap, since two sketches can only intersect within the hash range that both cover.
        overlap = overlap / np.minimum(coverage[row], coverage[candidates])
        overlap = np.minimum(overlap, np.minimum(sizes[row], sizes[candidates]))
        similarity = overlap / (sizes[row] + sizes[candidates] - overlap)
        top_indices = (
            np.argpartition(-similarity, k)[:k]
            if len(candidates) > k
            else np.arange(len(candidates))
        )
        matches.append(
            (
                np.full(len(top_indices), row),
                candidates[top_indices],
                similarity[top_indices],
            )
        )
    rows, candidates, similarity = map(np.concatenate, zip(*matches))
    is_exact = (coverage[rows] == 1) & (coverage[candidates] == 1)
    columns = [
        words.take(rows),
        words.take(candidates),
        similarity,
        is_exact,
        rows >= block.num_rows,
    ]
    return pa.record_batch(
        columns, names=["word", "neighbour", "similarity", "is_exact", "by_probe"]
    )


def _search_blocks(
    probes: pa.Table, k: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one partition. Range partitions are only roughly even, so an oversized one is split into blocks."""
    if buffered_batches := list(batches):
        table = pa.Table.from_batches(buffered_batches)
        for rows in np.array_split(
            np.arange(table.num_rows), max(1, table.num_rows // size)
        ):
            yield _search_block(table.take(rows), probes, k)


def _search_band(
    sketches: DataFrame,
    n_words: int,
    k: int,
    probes: pa.Table,
    band: int,
    block_words: int,
) -> DataFrame:
    """Find one band's candidates. Size classes shift and widen across bands, so no pair is permanently separated."""

    def min_hash(row: int) -> Column:
        return array_min(
            transform("sketch", lambda context: xxhash64(context, lit(2 * band + row)))
        )

    size_class = floor(log2("size") / (1 + band // 3) + random.Random(band).random())
    keys = {
        "size_class": size_class,
        "row0": min_hash(0),
        "row1": min_hash(1),
        "lot": xxhash64("word", lit(band)),
    }
    partitioned = sketches.withColumns(keys).repartitionByRange(
        n_words // block_words + 1, *keys
    )
    blocks = partitioned.sortWithinPartitions(*keys).drop(*keys)
    return blocks.mapInArrow(
        partial(_search_blocks, probes, k, block_words), _CANDIDATES
    )


def _top_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(
        candidates.distinct(),
        k,
        by=["word", "by_probe"],
        key=col("similarity"),
        tie="neighbour",
    )


def _estimate_hit_rate(ranked: DataFrame, k: int) -> float:
    """Return the fraction of the probes' true top `k` for which the within-block search found an acceptable match."""
    kth_similarity = F.max(
        when(col("by_probe") & (col("rank") == k), col("similarity")).otherwise(0.0)
    )
    ranked = ranked.filter(col("rank") <= k)
    probe_results = ranked.join(
        ranked.filter("by_probe").select("word"), "word", "left_semi"
    )
    probe_results = probe_results.withColumn(
        "bar", GOOD_ENOUGH * kth_similarity.over(Window.partitionBy("word"))
    )
    is_hit = ~col("by_probe") & (col("similarity") >= col("bar"))
    n_hits, n_expected = probe_results.agg(
        count_if(is_hit), count_if("by_probe")
    ).first()
    return n_hits / n_expected if n_expected else 1.0


def _build_contexts(documents: DataFrame, min_count: int) -> DataFrame:
    """Return one row per frequent `word` and distinct adjacent word, with the latter's hash as `context`."""
    adjacent = ordered_pairs(documents, 1).select(
        least("first", "second"), greatest("first", "second")
    )
    adjacent, frequent = materialize_all(
        adjacent=adjacent.toDF("word", "context").distinct(),
        common=word_counts(documents).filter(col("occurrences") >= min_count),
    )
    reverse = adjacent.filter(col("word") != col("context")).select("context", "word")
    return (
        adjacent.union(reverse)
        .join(frequent, "word", "left_semi")
        .withColumn("context", xxhash64("context"))
    )


def _build_sketches(
    contexts: DataFrame, sizes: DataFrame, salter: KeySalter
) -> DataFrame:
    """Build each word's `sketch`: its full context set or, for a large set, roughly the `SKETCH_SIZE` lowest hashes."""
    is_sampled = col("context") / 2.0**64 + 0.5 <= SKETCH_SIZE / col("size")
    sampled = salter.join(contexts, sizes, spread_by="context").filter(is_sampled)
    return sampled.groupBy("word", "size").agg(collect_list("context").alias("sketch"))


def _exact_similarities(
    pairs: DataFrame, contexts: DataFrame, sizes: DataFrame, salter: KeySalter
) -> DataFrame:
    """Compute the exact Jaccard similarity for pairs where a context set is too large for its sketch.

    Each context set is hash-partitioned into bounded shards. The shard count is a power of two, so each
    shard of a pair's larger set needs to be intersected with exactly one shard of the smaller set.
    """

    def n_shards(size_col: str) -> Column:
        return F.pow(2, greatest(ceil(log2(col(size_col) / SKETCH_SIZE)), lit(0))).cast(
            "long"
        )

    pair_words = pairs.select(explode(array("word", "neighbour")).alias("owner"))
    pair_word_sizes = sizes.join(
        pair_words.toDF("word").distinct(), "word", "left_semi"
    )
    shards = salter.join(contexts, pair_word_sizes, spread_by="context")
    shards = shards.groupBy("word", pmod("context", n_shards("size"))).agg(
        collect_list("context")
    )
    size_lookup = sizes.select("word", struct("size", "word"))
    # Salt to handle skew: a word has few neighbours, but may be the neighbour of very many words.
    pair_salter = KeySalter(
        pair_words.groupBy("owner").count(), "owner", "count", _SHARD_ROW_COST
    )
    sized = pairs.join(size_lookup.toDF("word", "a"), "word").withColumn(
        "owner", col("neighbour")
    )
    sized = pair_salter.join(sized, size_lookup.toDF("owner", "b"), spread_by="word")
    sized = sized.select(
        "word",
        "neighbour",
        greatest("a", "b").alias("large"),
        least("a", "b").alias("small"),
    )
    joined = sized.withColumn(
        "part", explode(sequence(lit(0), n_shards("large.size") - 1))
    )
    for side in ("large", "small"):
        keys = {
            "owner": col(f"{side}.word"),
            "shard": col("part") % n_shards(f"{side}.size"),
        }
        salted = pair_salter.scatter(
            joined.withColumns(keys), spread_by=struct("word", "neighbour", "part")
        )
        joined = salted.join(
            pair_salter.replicate(shards.toDF(*keys, f"{side}_items")),
            [*pair_salter.keys, "shard"],
        )
        joined = joined.drop(*pair_salter.keys)
    overlap = F.sum(F.size(array_intersect("large_items", "small_items")))
    similarity = overlap / (F.max(col("large.size") + col("small.size")) - overlap)
    return joined.groupBy("word", "neighbour").agg(similarity.alias("similarity"))


def similar_words(
    documents: DataFrame, min_count: int = 20, k: int = 5, min_hit_rate: float = 0.96
) -> DataFrame:
    """Return up to `k` `neighbour`s per `word`, with exact `similarity`, among words seen at least `min_count` times.

    A neighbour is a hit if its similarity is at least `GOOD_ENOUGH` times that of the true `k`-th neighbour. The
    search runs until the probes' hit rate reaches `min_hit_rate`, and logs a warning if `MAX_BANDS` is reached first.
    """
    contexts = _build_contexts(documents, min_count)
    sizes = materialize(contexts.groupBy("word").agg(count("*").alias("size")), "sizes")
    salter = KeySalter(sizes, "word", "size")
    sketches = materialize(_build_sketches(contexts, sizes, salter), "sketches")
    probes = sketches.orderBy(xxhash64("word")).limit(N_PROBES).toArrow()
    # Sketch-based similarities are noisy, so keep more than `k` candidates for exact rescoring.
    n_candidates = 3 * k
    search = partial(_search_band, sketches, sketches.count(), n_candidates)

    best, hit_rate, block_scale = None, 0.0, 1
    for band in range(MAX_BANDS):
        candidates = search(
            probes.schema.empty_table() if band else probes,
            band,
            block_scale * BLOCK_WORDS,
        )
        best = materialize(
            _top_neighbours(
                candidates.union(best.drop("rank")) if band else candidates,
                n_candidates,
            ),
            "neighbours",
        )
        hit_rate, previous_hit_rate = _estimate_hit_rate(best, k), hit_rate
        if hit_rate >= min_hit_rate:
            break
        if hit_rate - previous_hit_rate < _MIN_GAIN:
            block_scale = min(2 * block_scale, _MAX_WIDENING)
    else:
        logging.getLogger(__name__).warning(
            "similar words reached a hit rate of only %.3f", hit_rate
        )
    neighbours = best.filter(~col("by_probe"))
    rescored = _exact_similarities(
        neighbours.filter(~col("is_exact")), contexts, sizes, salter
    )
    exact = rescored.union(neighbours.filter("is_exact").select(*rescored.columns))
    return top_k(exact, k, by=["word"], key=col("similarity"), tie="neighbour").drop(
        "rank"
    )
