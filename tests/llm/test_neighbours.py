from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_rows
from wordkin.llm import neighbours, queries
from wordkin.llm.multiprobe import HashFamily, HashTables
from wordkin.llm.neighbours import VectorIndex

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k: int = 5) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = []
    for query in query_ids:
        cosines = sorted(
            zip(ids, normalized @ normalized[ids.index(query)]),
            key=lambda pair: (-round(pair[1], 12), pair[0]),
        )
        rows += [
            (query, rank, *pair)
            for rank, pair in enumerate([p for p in cosines if p[0] != query][:k], 1)
        ]
    return rows


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.standard_normal((n_rows // 10, 32)).repeat(
        10, axis=0
    ) + 0.3 * rng.standard_normal((n_rows, 32))


def test_buckets_are_probed_in_distance_order():
    family = HashFamily.draw(8, n_tables=2, n_hashes=5, seed=3)._replace(n_probes=40)
    query = np.random.default_rng(0).standard_normal(8)
    projected = (
        np.tensordot(query / np.linalg.norm(query), family.projections, 1)
        + family.shifts
    )
    costs = {}
    for table, offsets in product(
        range(2), map(np.array, product((-1, 0, 1), repeat=5))
    ):
        bucket = (
            (np.floor(projected[table]).astype(int) + offsets)
            * family.multipliers[table]
        ).sum() + table
        costs[bucket] = (
            np.select(
                [offsets < 0, offsets > 0],
                [projected[table] % 1, 1 - projected[table] % 1],
            )
            ** 2
        ).sum()
    probes = next(family.probes(query[None]))
    np.testing.assert_allclose(
        [costs[bucket] for bucket in probes], sorted(costs.values())[:40], atol=1e-12
    )


def test_probes_return_few_candidates_for_clustered_vectors():
    matrix = make_clustered_vectors(3000)
    family = HashFamily.draw(32, 24, 14, seed=0).tuned(matrix, k=5, recall=0.98)
    tables = HashTables(family.buckets(matrix))
    assert np.mean(
        [len(tables.candidates(probes)) for probes in family.probes(matrix[-100:])]
    ) < 0.05 * len(matrix)


def test_recall_across_shards_and_blocks_with_skewed_vectors(table, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 20_000)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 500)
    matrix = np.random.default_rng(2).standard_normal((1500, 32))
    matrix[::3] = matrix[0]
    vectors_df = table(VECTORS_SCHEMA, enumerate(matrix.tolist()))
    index = VectorIndex.build(vectors_df, sample_rows=400)
    query_df = vectors_df.filter("vec_id % 50 = 0")
    assert_rows(
        index.search(query_df, exact=True),
        brute_force_knn(dict(enumerate(matrix)), range(0, 1500, 50)),
    )
    assert index.measure_recall(query_df) >= 0.9
    tied_df = index.search(query_df).filter("query_id = 150").sort("rank")
    assert [row.vec_id for row in tied_df.collect()] == [0, 3, 6, 9, 12]


def test_handles_edge_case_vectors(table):
    valid = {0: [1.0, 0.0], 1: [3e300, 4e300], 2: [-2.0], 3: [1e-320, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid.items(),
        (0, [1.0, 0.0]),
        (2, [5.0, 5.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid, 10),
    ]
    vectors_df = table(VECTORS_SCHEMA, rows).withColumns(
        {name: lit(7) for name in ("score", "rank", "shard", "buckets")}
    )
    index = VectorIndex.build(vectors_df)
    assert_rows(
        index.search(vectors_df.filter("vec_id % 10 = 0")),
        [(0, 1, 3, 1.0), (0, 2, 1, 0.6), (0, 3, 2, -1.0)],
    )
    with pytest.raises(ValueError):
        index.search(table(VECTORS_SCHEMA, [(9, [1.0, 2.0, 3.0])]))


def test_search_without_neighbours_returns_no_rows(table):
    empty_df = table(VECTORS_SCHEMA, [])
    single_df = table(VECTORS_SCHEMA, [(0, [1.0, 2.0])])
    assert (
        VectorIndex.build(empty_df).search(single_df).collect()
        == VectorIndex.build(single_df).search(single_df).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, sample_tables, sample_rows):
    vectors = {row["vec_id"]: row["embedding"] for row in sample_rows("embeddings")}
    ranked = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], k=len(vectors)
    )
    expected = {
        (query_id, vec_id): (rank, cosine) for query_id, rank, vec_id, cosine in ranked
    }
    rows = queries.nearest_vectors(spark, sample_tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        row[:2] for row in ranked if row[1] <= 5
    )
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id][1], abs=1e-14)
        for row in rows
    )
    assert np.mean([expected[row.query_id, row.vec_id][0] <= 5 for row in rows]) >= 0.9
