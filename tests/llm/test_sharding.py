import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.examples import make_edge_case_rows
from wordkin.llm import queries
from wordkin.llm.sharding import assign_shards, write_shards


def optimal_shard_capacity(sizes: list[int], n_shards: int) -> int:
    """Return the smallest maximum shard size over all contiguous partitions, using dynamic programming."""
    prefix_sums = np.array([0, *accumulate(sizes)])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def get_shard_sizes(rows) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are consecutive from zero."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_assigns_expected_shards_and_slots(corpus):
    documents_df = corpus(*("x" * (size - 8) for size in (70, 20, 50, 100, 80)))
    rows = assign_shards(documents_df, 2, group=col("doc_id")).collect()
    assert sorted(map(tuple, rows)) == [
        (0, 70, 0, 0),
        (1, 20, 0, 1),
        (2, 50, 0, 2),
        (3, 100, 1, 0),
        (4, 80, 1, 1),
    ]


@pytest.mark.parametrize(("n_rows", "n_shards"), [(3, 7), (40, 1), (2500, 24)])
def test_minimises_largest_shard_size(corpus, as_if_large, n_rows, n_shards):
    rng = random.Random(n_rows)
    texts = ["x" * int(rng.paretovariate(1.3) * 10) for _ in range(n_rows)]
    rows = sorted(
        assign_shards(corpus(*texts), n_shards, group=col("doc_id")).collect()
    )
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert set(get_shard_sizes(rows)) == set(range(min(n_rows, n_shards)))
    assert max(get_shard_sizes(rows).values()) == optimal_shard_capacity(
        [len(text) + 8 for text in texts], n_shards
    )


def test_skewed_group_is_not_split_across_shards(corpus, as_if_large):
    rows = assign_shards(
        corpus(*(f"text {i * (i % 3 > 0):4}" for i in range(600))), 8
    ).collect()
    assert len({row.shard for row in rows if row.doc_id % 3 == 0}) == 1
    assert max(get_shard_sizes(rows).values()) == 200 * 17


def test_writes_edge_case_rows_intact_in_slot_order(spark, odd_documents, tmp_path):
    write_shards(odd_documents, f"{tmp_path}/shards", 3)
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    rows = shards_df.select("*", "_metadata.file_name", "_metadata.row_index").collect()
    assert set(shards_df.columns) == set(odd_documents.columns)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in make_edge_case_rows()
    )
    assert all(
        row.size == len((row.text or "").encode()) + 8 and row.group == "theirs"
        for row in rows
    )
    assert set(get_shard_sizes(rows)) <= {0, 1, 2}
    rows_in_file_order = sorted(
        rows, key=lambda row: (row.shard, row.file_name, row.row_index)
    )
    assert rows_in_file_order == sorted(rows, key=lambda row: (row.shard, row.slot))


def test_handles_empty_input_and_rejects_zero_shards(no_documents):
    assert assign_shards(no_documents, 24).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_documents, 0)


def test_shards_are_balanced_on_sample_documents(spark, sample_tables, sample_rows):
    texts = {row["doc_id"]: row["text"].encode() for row in sample_rows("documents")}
    rows = queries.minimax_shards(spark, sample_tables).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    sizes = get_shard_sizes(rows)
    assert (
        set(sizes) == set(range(24)) and max(sizes.values()) < 1.1 * sizes.total() / 24
    )
