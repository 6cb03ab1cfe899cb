"""Approximate nearest neighbour search by cosine similarity, using multi-probe LSH with exact reranking.

The index is sharded by id rather than by bucket. This spreads a skewed bucket, even one holding a third of all vectors,
across all shards. It also colocates a vector's entries from all tables, so candidates are deduplicated before scoring.
Queries are sent to the shards in blocks, and each shard returns only its top `k` per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wordkin.llm.batches import to_list_array, flatten_lists
from wordkin.llm.multiprobe import HashFamily, HashTables, to_matrix, lengths
from wordkin.plans.tasks import pickle_module_by_value
from wordkin.plans.workspace import materialize

pickle_module_by_value(__name__)

# Target number of 8-byte values per index shard and per query block.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 22

_FOUND = "query_id long, vec_id long, score double"
_ROWS_AT_ONCE = 1024


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for finite, non-zero vectors with a non-null id, deduplicated by id."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _search_shard(
    queries: pa.Table,
    shard: pa.Table,
    family: HashFamily,
    dimension: int,
    k: int,
    exact: bool,
) -> pa.Table:
    query_ids = [np.zeros(0, np.int64)]
    vec_ids = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    if len(queries) and len(shard):
        ids = shard["vec_id"].to_numpy()
        shard_vecs = to_matrix(shard["embedding"], dimension)
        query_vecs = to_matrix(queries["embedding"], dimension)
        shard_norms = lengths(shard_vecs)
        if exact:
            candidates = repeat(np.arange(len(shard)))
        else:
            tables = HashTables(
                flatten_lists(shard["buckets"])[0].reshape(len(shard), -1)
            )
            candidates = map(tables.candidates, family.probes(query_vecs))
        for query_id, vec, norm, rows in zip(
            queries["vec_id"].to_numpy(), query_vecs, lengths(query_vecs), candidates
        ):
            rows = rows[ids[rows] != query_id]
            # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
            cosines = np.einsum("ij,j->i", shard_vecs.take(rows, axis=0), vec) / (
                shard_norms[rows] * norm
            )
            if len(rows) > k:
                in_top_k = cosines >= np.partition(cosines, -k)[-k]
                rows, cosines = rows[in_top_k], cosines[in_top_k]
            top_k = np.lexsort([ids[rows], -cosines])[:k]
            query_ids.append(np.full(len(top_k), query_id))
            vec_ids.append(ids[rows[top_k]])
            scores.append(cosines[top_k])
    return pa.table(
        list(map(np.concatenate, (query_ids, vec_ids, scores))),
        ["query_id", "vec_id", "score"],
    )


class VectorIndex(NamedTuple):
    """An LSH index of every valid vector and its bucket in each table, materialized in the shared directory."""

    rows: DataFrame
    n_rows: int
    dimension: int
    family: HashFamily

    @classmethod
    def build(
        cls,
        df: DataFrame,
        k: int = 5,
        recall: float = 0.98,
        n_tables: int = 24,
        n_hashes: int = 14,
        sample_rows: int = 4096,
        seed: int = 0,
    ) -> VectorIndex:
        """Index a DataFrame of `vec_id` and `embedding`, tuned on `sample_rows` rows for the target `recall` at `k`.

        Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or non-finite
        component. For duplicate ids, the lexicographically smallest vector is kept. Short vectors are zero-padded.
        Other columns are ignored, and an empty index returns no results.
        """
        vectors = materialize(get_valid_vectors(df), "vectors")
        n_rows, dimension = vectors.agg(
            count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        sample_key = pmod(xxhash64("vec_id", lit(seed)), lit(max(n_rows, 1)))
        sample = (
            vectors.filter(sample_key < sample_rows)
            .orderBy(sample_key, "vec_id")
            .limit(sample_rows)
            .toArrow()
        )
        family = HashFamily.draw(dimension, n_tables, n_hashes, seed)
        family = family.tuned(to_matrix(sample["embedding"], dimension), k, recall)

        @arrow_udf("array<long>")
        def lsh_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_AT_ONCE):
                    bucket_ids = family.buckets(
                        to_matrix(batch[start : start + _ROWS_AT_ONCE], dimension)
                    )
                    yield to_list_array(
                        np.arange(len(bucket_ids) + 1) * n_tables, bucket_ids.ravel()
                    )

        return cls(
            materialize(vectors.withColumn("buckets", lsh_udf("embedding")), "index"),
            n_rows,
            dimension,
            family,
        )

    def _scan(
        self, queries: DataFrame, n_queries: int, k: int, exact: bool
    ) -> DataFrame:
        family, dimension = self.family, self.dimension
        n_shards = self.n_rows * (dimension + len(family.shifts)) // SHARD_VALUES + 1
        n_blocks = n_queries * dimension // BLOCK_VALUES + 1

        def hash_and_replicate(
            df: DataFrame, key_col: str, n_keys: int, copy_col: str, n_copies: int
        ) -> DataFrame:
            key = pmod(xxhash64("vec_id"), lit(n_keys)).cast("int")
            return df.withColumn(key_col, key).withColumn(
                copy_col, explode(sequence(lit(0), lit(n_copies - 1)))
            )

        blocks = hash_and_replicate(
            queries, "block", n_blocks, "shard", n_shards
        ).groupBy("shard", "block")
        shards = hash_and_replicate(
            self.rows, "shard", n_shards, "block", n_blocks
        ).groupBy("shard", "block")
        results = blocks.cogroup(shards).applyInArrow(
            lambda block, shard: _search_shard(
                block, shard, family, dimension, k, exact
            ),
            _FOUND,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    def search(self, queries: DataFrame, k: int = 5, exact: bool = False) -> DataFrame:
        """Search for each query's `k` nearest neighbours, excluding its own id. `exact` uses a brute-force scan.

        Returns `query_id`, 1-based `rank`, `vec_id` and `score`, the cosine similarity in double precision. Ties are
        broken by the smaller id. A query whose probes yield fewer than `k` results falls back to a brute-force scan,
        so it returns fewer only if the index is too small. Queries are filtered and deduplicated like indexed rows.
        Raises `ValueError` if a query exceeds the index dimension.
        """
        if not self.n_rows:
            queries = queries.limit(0)
        queries = materialize(get_valid_vectors(queries), "queries")
        n_queries, max_dimension = queries.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        if n_queries and max_dimension > self.dimension:
            raise ValueError(
                f"a query has {max_dimension} components, but the index only {self.dimension}"
            )
        results = self._scan(queries, n_queries, k, exact)
        if exact:
            return results
        results = materialize(results, "found")
        complete = results.filter(col("rank") == k).select("query_id")
        incomplete = queries.join(complete.toDF("vec_id"), "vec_id", "anti")
        if n_incomplete := incomplete.count():
            return results.join(complete, "query_id", "semi").union(
                self._scan(incomplete, n_incomplete, k, exact=True)
            )
        return results

    def measure_recall(self, queries: DataFrame, k: int = 5) -> float:
        """Return the recall at `k` of `search` against exact search, or 1 if the queries have no neighbours."""
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", lit(True).alias("found")
        )
        ground_truth = self.search(queries, k, exact=True).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        n_found, n_true = ground_truth.agg(count("found"), count("*")).first()
        return n_found / n_true if n_true else 1.0
