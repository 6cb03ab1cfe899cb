"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Deduplicate documents with identical shingle sets into one *node*.
2. Prune nodes with too few prefix shingles in any other node's prefix. This eliminates most of a corpus.
3. Count the remaining nodes' shingles, prune again, and sort the shingles by ascending global frequency.
4. Assign each node to a *block* for each shingle in its prefix. Linked nodes always share a prefix shingle.
5. Join each block using a prefix tree. Large blocks are split into chunks, and each pair of chunks is one *tile*.
6. Merge the spanning forests that tiles return instead of pairs into connected components.

Counting every link in a very large cluster of near-duplicates requires all its tiles. Finding the components does
not: one chunk connects most of the cluster, and only the remaining nodes are compared with all the others.
The result is exact in both cases. Shingles are compared by their 57-bit hashes and lengths.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wordkin.graph.components import connected_components
from wordkin.llm.batches import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    with_text_columns,
)
from wordkin.llm.prefix_tree import join_tile
from wordkin.llm.shingles import compute_fingerprints, compute_shingle_sets
from wordkin.plans.bounded import broadcast_if_small
from wordkin.plans.skew import KeySalter
from wordkin.plans.tasks import overriding, pickle_module_by_value
from wordkin.plans.workspace import materialize, materialize_result

pickle_module_by_value(__name__)

CHUNK_NODES = 1024
CHUNK_SHINGLES = 250_000
# Up to this many chunks, joining all chunk pairs costs no more than running a connectivity pass first.
FEW_CHUNKS = 4

_LEADS = "size long, fingerprint binary, lead array<long>, min_shared long"
_LINKED = "node long, root long, n_links long"
# Every step materializes its output, so its shuffle files can be cleaned up afterwards.
_DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}


class SimilarityConfig(NamedTuple):
    """Two texts are linked if their sets of `n_words`-word shingles have a Jaccard index of at least `threshold`."""

    n_words: int = 5
    threshold: float = 0.8

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each set needs for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)

    def _n_witnesses(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many shared shingles the prefix is sized to guarantee: half the allowed mismatches, plus one."""
        return (sizes - self.least_overlap(sizes)) // 2 + 1

    def leads(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, fingerprint, prefix (`lead`) and minimum prefix overlap with any match."""
        codes, offsets = compute_shingle_sets(texts, self.n_words)
        sizes = np.diff(offsets)
        min_overlap = self.least_overlap(sizes)
        prefix_lengths = np.minimum(
            sizes - min_overlap + self._n_witnesses(sizes), sizes
        )
        return to_struct_array(
            size=sizes,
            fingerprint=compute_fingerprints(codes, offsets),
            lead=to_list_array(
                lengths_to_offsets(prefix_lengths),
                codes[concat_ranges(offsets[:-1], prefix_lengths)],
            ),
            min_shared=np.minimum(self._n_witnesses(min_overlap), min_overlap),
        )

    def whole_sets(self, texts: pa.Array) -> pa.Array:
        codes, offsets = compute_shingle_sets(texts, self.n_words)
        return to_struct_array(
            shingles=to_list_array(offsets, codes),
            overlap=self.least_overlap(np.diff(offsets)),
        )


def _row_key() -> Column:
    """Build a row key that is unique except for exact duplicates and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    ).alias("key")


def _explode_shingles(sets: DataFrame, shingles: str) -> DataFrame:
    return sets.select("node", explode(shingles).alias("shingle"))


def _count_shingles(node_shingles: DataFrame) -> DataFrame:
    """Compute each shingle's `frequency` and `block`. The block is its minimum node id, so a passage maps to few blocks."""
    return node_shingles.groupBy("shingle").agg(
        count("*").alias("frequency"), F.min("node").alias("block")
    )


def _filter_by_singleton_count(nodes: DataFrame, counted: DataFrame) -> DataFrame:
    """Keep nodes with at most `max_lone` shingles found in no other node. Avoids a skew-prone join on shingles."""
    singleton_counts = (
        counted.filter(col("frequency") == 1)
        .groupBy(col("block").alias("node"))
        .count()
    )
    return nodes.join(singleton_counts, "node", "left").filter(
        coalesce("count", lit(0)) <= col("max_lone")
    )


def _build_ordered_sets(
    texts: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune the candidates, then return their shared shingles in global frequency order and their prefix `blocks`."""
    candidate_texts = texts.join(broadcast_if_small(suspects), "key").dropDuplicates(
        ["node"]
    )
    sets = with_text_columns(
        candidate_texts, similarity.whole_sets, "shingles array<long>, overlap long"
    )
    sets = sets.select(
        "node",
        "copies",
        size("shingles").cast("long").alias("size"),
        "overlap",
        "shingles",
    )
    sets = materialize(
        sets.withColumn("max_lone", col("size") - col("overlap")),
        "sets",
        wide_rows=True,
    )
    is_shared = col("frequency") > 1
    counts = _count_shingles(_explode_shingles(sets, "shingles")).withColumn(
        "shingle", when(is_shared, col("shingle"))
    )
    counts = materialize(counts, "shingles")
    candidates = materialize(
        _filter_by_singleton_count(sets.drop("shingles"), counts), "remaining"
    )
    shared_shingles = counts.filter(is_shared)
    node_shingles = _explode_shingles(
        sets.join(broadcast_if_small(candidates.select("node")), "node", "semi"),
        "shingles",
    )
    ordered_sets = (
        KeySalter(shared_shingles, "shingle", "frequency")
        .join(node_shingles, shared_shingles, spread_by="node")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("frequency", "shingle", "block"))).alias(
                "shared"
            )
        )
        .join(candidates, "node")
    )
    prefix = F.slice(
        "shared.block", 1, (size("shared") - col("overlap") + 1).cast("int")
    )
    array_cols = col("shared.shingle").alias("shingles"), col("shared.frequency").alias(
        "frequencies"
    )
    return ordered_sets.select(
        "node", "copies", "size", *array_cols, array_distinct(prefix).alias("blocks")
    )


def _n_chunks(condition: Column) -> Column:
    """Build an aggregate expression for the number of chunks needed by a block's nodes that satisfy `condition`."""
    n_nodes = count_if(condition)
    n_shingles = F.sum(when(condition, col("size")))
    return least(
        ceil(greatest(n_nodes / CHUNK_NODES, n_shingles / CHUNK_SHINGLES)), n_nodes
    )


def _chunk_id(n_chunks: Column | str) -> Column:
    return pmod(xxhash64("node"), n_chunks)


def _join_tiles(chunked: DataFrame, threshold: Fraction) -> DataFrame:
    """Join each of a block's first `n_open` chunks with all its `n_chunks` chunks. Other chunk pairs are skipped."""
    n_tiles = when(col("chunk") < col("n_open"), col("n_chunks")).otherwise(
        col("n_open")
    )
    tile_cols = {
        "probing": least("chunk", "other"),
        "stored": greatest("chunk", "other"),
    }
    tiles = chunked.withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    ).withColumns(tile_cols)
    links = tiles.groupBy("block", *tile_cols).applyInArrow(
        lambda rows: join_tile(rows, threshold), _LINKED
    )
    return materialize(links, "linked")


def _find_components(links: DataFrame) -> DataFrame:
    forest_edges = (
        links.filter(col("node") != col("root")).select("node", "root").distinct()
    )
    return connected_components(forest_edges.toDF("high", "low")).select("node", "root")


def _rechunk_blocks(block_nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Rechunk each block so that its first `n_open` chunks hold only the nodes outside its largest component."""
    nodes = block_nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    largest_components = (
        nodes.groupBy("block", "root")
        .count()
        .groupBy("block")
        .agg(max_by("root", "count").alias("main"))
    )
    nodes = nodes.join(
        broadcast_if_small(materialize(largest_components, "mains")), "block"
    )
    is_open = col("root") != col("main")
    chunk_counts = nodes.groupBy("block").agg(
        _n_chunks(is_open).alias("n_open"), _n_chunks(~is_open).alias("n_closed")
    )
    nodes_with_counts = nodes.join(
        broadcast_if_small(
            materialize(chunk_counts.filter(col("n_open") > 0), "chunks")
        ),
        "block",
    )
    chunk = when(is_open, _chunk_id("n_open")).otherwise(
        col("n_open") + _chunk_id("n_closed")
    )
    return nodes_with_counts.withColumns(
        {"chunk": chunk, "n_chunks": col("n_open") + col("n_closed")}
    )


def _join_blocks(
    ordered_sets: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    block_nodes = ordered_sets.withColumn("block", explode("blocks"))
    n_chunks = col("n_chunks")
    large_blocks = (
        block_nodes.groupBy("block")
        .agg(_n_chunks(lit(True)).alias("n_chunks"))
        .filter(n_chunks > 1)
    )
    large_blocks = materialize(large_blocks, "chunks")
    chunked = block_nodes.join(
        broadcast_if_small(large_blocks), "block", "left"
    ).fillna(1, ["n_chunks"])
    chunked = chunked.withColumn("chunk", _chunk_id(n_chunks))
    oversized_blocks = large_blocks.filter(n_chunks > FEW_CHUNKS)
    if count_links or oversized_blocks.isEmpty():
        return _join_tiles(chunked.withColumn("n_open", n_chunks), threshold)
    initial_links = _join_tiles(
        chunked.withColumn(
            "n_open", when(n_chunks > FEW_CHUNKS, 1).otherwise(n_chunks)
        ),
        threshold,
    )
    rechunked = _rechunk_blocks(
        block_nodes.join(broadcast_if_small(oversized_blocks), "block", "semi"),
        _find_components(initial_links),
    )
    return initial_links.union(_join_tiles(rechunked, threshold))


def _with_representatives(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's `n_links` and its representative (`leader`), the smallest row key in its component."""
    members = materialize(
        _find_components(links).join(nodes.select("node", "key"), "node"), "components"
    )
    representatives = members.groupBy("root").agg(
        F.min("key").alias("leader"), count("*").alias("n_nodes")
    )
    assignments = (
        KeySalter(representatives, "root", "n_nodes")
        .join(members, representatives, spread_by="node")
        .select("node", "leader")
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_near"))
    n_links = coalesce("n_near", lit(0)) + col("copies") - 1
    return (
        nodes.join(assignments, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "fingerprint",
            coalesce("leader", "key").alias("leader"),
            n_links.alias("n_links"),
        )
    )


def _link_texts(
    texts: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    rows = with_text_columns(texts, similarity.leads, _LEADS)
    node_cols = {
        "node": monotonically_increasing_id(),
        "max_lone": size("lead") - col("min_shared"),
    }
    rows = materialize(
        rows.drop("text").withColumns(node_cols), "leads", wide_rows=True
    )
    non_empty_rows = rows.filter(col("size") > 0)
    min_aggs = (F.min(name).alias(name) for name in ("node", "key", "max_lone"))
    nodes = materialize(
        non_empty_rows.groupBy("fingerprint").agg(
            *min_aggs, count("*").alias("copies")
        ),
        "nodes",
    )
    duplicates = materialize(
        non_empty_rows.select("node").join(nodes, "node", "anti"), "copies"
    )
    candidates = _filter_by_singleton_count(
        nodes,
        _count_shingles(
            _explode_shingles(
                non_empty_rows.join(broadcast_if_small(duplicates), "node", "anti"),
                "lead",
            )
        ),
    )
    build_sets = partial(
        _build_ordered_sets,
        texts,
        materialize(candidates.select("key", "node", "copies")),
        similarity,
    )
    ordered_sets = materialize_result(
        texts.sparkSession, build_sets, "ordered", wide_rows=True
    )
    links = _join_blocks(ordered_sets, similarity.ratio, count_links)
    clustered_rows = KeySalter(nodes, "fingerprint", "copies").join(
        non_empty_rows, _with_representatives(nodes, links), spread_by="node"
    )
    empty_rows = rows.filter(col("size") == 0).select("key", "size", "key", lit(0))
    return clustered_rows.select("key", "size", "leader", "n_links").union(empty_rows)


def _link_rows(
    documents: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's `key`, `size`, `leader` and `n_links`. `n_links` is exact only with `count_links`."""
    if similarity.n_words < 1 or not 0 < similarity.threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    spark = documents.sparkSession
    texts = documents.select(_row_key(), "text")
    with overriding(spark, _DROP_SHUFFLES):
        return materialize_result(
            spark, partial(_link_texts, texts, similarity, count_links), "links"
        )


def link_documents(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `n_links`.

    Disabling `count_links` omits `n_links` and skips most comparisons in very large clusters of near-duplicates.
    Texts are split into words on ASCII whitespace, with A to Z lowercased, and are never truncated.
    A text with too few words for a shingle becomes a single shingle. Null, empty and blank texts have no links.
    Duplicate rows and ids are preserved and linked as usual. `component_id` is null only if all its ids are null.
    Other columns are ignored, and empty input gives empty output.
    """
    output_cols = (
        col("key.doc_id"),
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
    )
    return _link_rows(documents, similarity, count_links).select(
        *output_cols, *["n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each `link_documents` component, with all its columns."""
    duplicate_keys = (
        _link_rows(documents, similarity, count_links=False)
        .filter(col("n_links") > 0)
        .groupBy("key", (col("key") == col("leader")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    duplicate_keys = materialize(duplicate_keys, "surplus")
    rows = documents.select(_row_key(), struct("*").alias("row"))
    deduplicated = rows.join(broadcast_if_small(duplicate_keys), "key", "anti")
    duplicate_representatives = duplicate_keys.filter("leads")
    if not duplicate_representatives.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(
                broadcast_if_small(duplicate_representatives), "key", "semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
