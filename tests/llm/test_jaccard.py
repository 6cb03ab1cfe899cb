import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.examples import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words,
)
from wordkin.llm import jaccard, queries
from wordkin.llm.jaccard import SimilarityConfig, drop_near_duplicates, link_documents
from wordkin.llm.prefix_tree import join_tile
from wordkin.plans import bounded
from wordkin.plans.workspace import materialize


def shingles(text: str | None, n_words: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[i : i + n_words])
        for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
    }


def meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    min_size, max_size = sorted([len(left), len(right)])
    if (
        not min_size
        or min_size * threshold.denominator < max_size * threshold.numerator
    ):
        return False
    overlap = len(left & right)
    return (
        overlap * threshold.denominator
        >= (min_size + max_size - overlap) * threshold.numerator
    )


def brute_force_components(rows: list[tuple], config: SimilarityConfig) -> Counter:
    shingle_sets = [shingles(row[1], config.n_words) for row in rows]
    threshold = config.ratio
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for left, right in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right], threshold):
            n_links.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingle_sets[i]), component_ids[i], n_links[i])
        for i, row in enumerate(rows)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([6, 200]),
    st.integers(1, 10),
    st.booleans(),
)
def test_prefix_tree_join_matches_brute_force(
    rng, universe_size, threshold_tenths, two_chunks
):
    base = set(rng.sample(range(universe_size), universe_size * 2 // 3))
    threshold = Fraction(threshold_tenths, 10)
    sets = [
        base ^ set(rng.sample(range(universe_size), rng.randint(0, universe_size // 3)))
        for _ in range(rng.randint(1, 14))
    ]
    chunks = [rng.randint(0, two_chunks) for _ in sets]
    blocks = [[5, *rng.sample([1, 2, 3, 8], rng.randint(0, 1))] for _ in sets]
    rows = [
        {
            "node": i,
            "size": len(sorted_codes),
            "copies": 1,
            "shingles": sorted_codes,
            "frequencies": [code % 7 for code in sorted_codes],
        }
        | {
            "blocks": blocks[i],
            "block": 5,
            "chunk": chunks[i],
            "probing": 0,
            "stored": int(two_chunks),
        }
        for i, sorted_codes in enumerate(
            sorted(codes, key=lambda code: (code % 7, code)) for codes in sets
        )
    ]
    pairs = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if chunks[left] + chunks[right] == two_chunks
        and min(set(blocks[left]) & set(blocks[right])) == 5
        if meets_jaccard_threshold(sets[left], sets[right], threshold)
    ]
    actual = {
        row["node"]: row
        for row in join_tile(pa.Table.from_pylist(rows), threshold).to_pylist()
    }
    assert {node: row["n_links"] for node, row in actual.items()} == Counter(
        node for pair in pairs for node in pair
    )
    assert all(actual[left]["root"] == actual[right]["root"] for left, right in pairs)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.randoms(use_true_random=True),
    st.integers(1, 150),
    st.sampled_from([0.1, 0.5, 0.8, 0.9, 1.0]),
)
def test_similar_sets_meet_minimum_prefix_overlap(rng, size, threshold):
    config = SimilarityConfig(1, threshold)
    tokens = [str(rng.random()) for _ in range(size)]
    overlap = config.least_overlap(size)
    split_index = rng.randint(0, size)
    texts = [
        tokens[:overlap] + tokens[overlap:][:split_index],
        tokens[:overlap] + tokens[overlap:][split_index:],
    ]
    left, right = config.leads(pa.array([" ".join(text) for text in texts])).to_pylist()
    assert len(set(left["lead"]) & set(right["lead"])) >= max(
        left["min_shared"], right["min_shared"]
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_large_components_chains_and_shared_passages_match_brute_force(
    table, as_if_large, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard, "CHUNK_NODES", 4)
    monkeypatch.setattr(jaccard, "FEW_CHUNKS", 1)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 90)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(100)]
        + [original] * 100
        + chain
    )
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(70)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = link_documents(
        table("doc_id long, text string", rows), count_links=count_links
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row[: 3 + count_links]
        for row in brute_force_components(rows, SimilarityConfig())
    )


def test_links_large_near_duplicate_component_with_linear_work(corpus, monkeypatch):
    monkeypatch.setattr(jaccard, "CHUNK_NODES", 16)
    results, join_tiles = [], jaccard._join_tiles
    monkeypatch.setattr(
        jaccard,
        "_join_tiles",
        lambda *args: results.append(join_tiles(*args)) or results[-1],
    )
    monkeypatch.setattr(
        jaccard,
        "materialize_result",
        lambda spark, build, *_, **__: materialize(build()),
    )
    original = generate_text(random.Random(0), 100)
    linked_df = link_documents(
        corpus(*(f"{original} end{i}" for i in range(1000))), count_links=False
    )
    assert {row.component_id for row in linked_df.collect()} == {0}
    # An all-pairs join of the 63 chunks would produce 63 rows per node.
    assert sum(result.count() for result in results) < 3 * 1000


def test_threshold_is_inclusive(corpus):
    tokens = [f"w{i}" for i in range(10)]
    docs = corpus(" ".join(tokens), " ".join(tokens[:9]).upper(), " ".join(tokens[2:]))
    linked_df = link_documents(docs, SimilarityConfig(1, 0.9))
    assert sorted(linked_df.collect()) == [(0, 10, 0, 1), (1, 9, 0, 1), (2, 8, 2, 0)]


def test_edge_case_rows_match_brute_force(odd_documents):
    assert Counter(
        map(tuple, link_documents(odd_documents).collect())
    ) == brute_force_components(make_edge_case_rows(), SimilarityConfig())


def test_deduplication_keeps_one_row_per_component(odd_documents):
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert Counter(row[:5] for row in deduped_df.collect()) == Counter(
        {row for row in make_edge_case_rows() if row[1] != "two words"}
    )


def test_handles_empty_input_and_rejects_zero_threshold(no_documents):
    assert link_documents(no_documents).collect() == []
    with pytest.raises(ValueError):
        link_documents(no_documents, SimilarityConfig(3, 0))


def test_components_match_brute_force_on_sample_documents(
    spark, sample_tables, sample_rows
):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    actual = queries.near_duplicate_groups(spark, sample_tables).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row[:3] for row in brute_force_components(rows, SimilarityConfig(3, 0.9))
    )
