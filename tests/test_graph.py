import heapq
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import naive
from tests.archive import EDGE_CASE_TEXTS, make_topic_texts
from tests.compare import assert_rows
from wordkin.graph.components import connected_components, cluster_words
from wordkin.graph.walks import random_walk, strongest_paths

CHAIN = " ".join(["capital", *(f"far{i}" for i in range(20))])
DIAMOND = ["capital p end", "capital q end"]
CLIQUES = [f"capital {text}" for text in make_topic_texts(30, "ab", 6)]
GRAPH_TEXTS = (EDGE_CASE_TEXTS + [CHAIN, *DIAMOND, "lonely island"]) * 3 + CLIQUES


def build_adjacency(texts) -> dict[str, dict[str, int]]:
    adjacency = defaultdict(dict)
    for (src, dst), count in naive.pair_counts(texts, 1).items():
        if count >= 3:
            adjacency[src][dst] = adjacency[dst][src] = count
    return adjacency


def find_reachable(adjacency, start: str) -> list[str]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            neighbour for word in frontier for neighbour in adjacency[word]
        } - visited
    return sorted(visited)


def occurrences(texts) -> Counter:
    return Counter(word for text in texts for word in naive.words(text))


def reference_pagerank(texts) -> list[tuple]:
    adjacency = build_adjacency(texts)
    node_index = {
        word: i for i, word in enumerate(find_reachable(adjacency, "capital"))
    }
    coefficients = np.eye(len(node_index))
    for word, i in node_index.items():
        counts = np.array(list(adjacency[word].values()))
        coefficients[[node_index[neighbour] for neighbour in adjacency[word]], i] = (
            -0.85 * counts / counts.sum()
        )
    return list(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, [0.15 * (word == "capital") for word in node_index]
            ),
        )
    )


def dijkstra(texts) -> list[tuple]:
    adjacency = build_adjacency(texts)
    counts = occurrences(texts)
    settled, queue = {}, [(0, 0, "", "capital")]
    while queue:
        cost, hops, predecessor, word = heapq.heappop(queue)
        if word not in settled:
            settled[word] = (word, cost, hops, predecessor)
            for neighbour, count in adjacency[word].items():
                heapq.heappush(
                    queue,
                    (
                        cost + (counts[word] + counts[neighbour]) // count,
                        hops + 1,
                        word,
                        neighbour,
                    ),
                )
    return list(settled.values())[1:]


def reference_components(texts) -> list[tuple]:
    counts = occurrences(texts)
    pruned_adjacency = {
        word: [
            neighbour
            for neighbour, count in neighbours.items()
            if 50 * count >= counts[word] + counts[neighbour]
        ]
        for word, neighbours in build_adjacency(texts).items()
    }
    components = {}
    for word in pruned_adjacency:
        if pruned_adjacency[word] and word not in components:
            members = find_reachable(pruned_adjacency, word)
            components.update(
                {member: (member, members[0], len(members)) for member in members}
            )
    return list(components.values())


def test_random_walk_matches_pagerank_including_long_chains(corpus, as_if_large):
    assert_rows(
        random_walk(corpus(*GRAPH_TEXTS), "Capital"),
        reference_pagerank(GRAPH_TEXTS),
        atol=0,
    )


def test_strongest_paths_match_dijkstra_including_ties_and_long_chains(
    corpus, as_if_large
):
    assert_rows(strongest_paths(corpus(*GRAPH_TEXTS), "Capital"), dijkstra(GRAPH_TEXTS))


def test_cluster_words_matches_reference_components(corpus, as_if_large):
    assert_rows(cluster_words(corpus(*GRAPH_TEXTS)), reference_components(GRAPH_TEXTS))


@pytest.mark.parametrize("explore", [random_walk, strongest_paths])
def test_isolated_target_returns_no_rows(corpus, explore):
    assert_rows(explore(corpus("capital once", *["a b"] * 3), "capital"), [])


def test_randomly_ordered_long_chain_forms_one_component(table):
    nodes = random.Random(0).sample(range(1000), 1000)
    edges_df = table(
        "high long, low long",
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
    )
    assert_rows(connected_components(edges_df), [(node, 0, 1000) for node in nodes])
