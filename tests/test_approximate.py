"""Check that approximate queries match brute-force results within their stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import naive
from tests.archive import day, read_rows, read_texts, write_tables
from tests.compare import QUERIES, assert_rows
from wordkin.approximate import similar_words
from wordkin.approximate.sampling import file_position, sample_documents
from wordkin.approximate.sketches import CountMin
from wordkin.sources.tables import read_table


@pytest.fixture(params=["awkward_archive", "sample_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def read_bags_of_words(tables_dir: str) -> list[Counter]:
    return [Counter(naive.words(text)) for text in read_texts(tables_dir)]


def test_sampled_sums_are_within_sampling_error(spark, tables):
    totals = Counter()
    sum_squares = Counter()
    n_docs = Counter()
    for bag in read_bags_of_words(tables):
        n_docs.update(bag.keys() - {"capital"})
        for column in ("occurrences", "co_occurrences")[: 1 + ("capital" in bag)]:
            totals.update({(word, column): count for word, count in bag.items()})
            sum_squares.update(
                {(word, column): count**2 for word, count in bag.items()}
            )
    rows = QUERIES["sampled_cooccurrence"](spark, tables).collect()
    for column in ("occurrences", "co_occurrences"):
        within_bound = [
            abs(r[column] - totals[r.word, column])
            <= 15 * math.sqrt(sum_squares[r.word, column])
            for r in rows
        ]
        assert np.mean(within_bound) >= 0.975
    assert (
        {word for word, count in n_docs.items() if count >= 300}
        <= {row.word for row in rows}
        <= set(n_docs)
    )
    assert_rows(
        QUERIES["sampled_cooccurrence"](spark, tables),
        [(*r[:3], naive.score(r[2], r[1])) for r in rows],
    )


def test_duplicates_are_sampled_independently(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, {"posts": [("id", "same", "c", None, None, day(0))] * 5000}
    )
    assert (
        400
        < sample_documents(
            read_table(spark, tables_dir, "posts"), 0.1, file_position()
        ).count()
        < 600
    )


def test_bootstrap_intervals_match_document_level_resampling(spark, tables):
    documents = read_bags_of_words(tables)
    bootstrap_weights = (
        np.random.default_rng(0).poisson(1, (4000, len(documents))).astype(float)
    )
    has_target = np.array(["capital" in bag for bag in documents])
    intervals = QUERIES["bootstrap_score_intervals"](spark, tables).collect()
    top_words = naive.ranking(read_texts(tables), "capital", k=20)
    assert sorted(row[:2] for row in intervals) == [row[:2] for row in top_words]
    for row in intervals:
        counts = np.array([bag[row.word] for bag in documents])
        scores = list(
            map(
                naive.score,
                bootstrap_weights @ (counts * has_target),
                bootstrap_weights @ counts,
            )
        )
        bounds = np.quantile(scores, [0.003, 0.07, 0.93, 0.997]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
    assert_rows(
        QUERIES["bootstrap_score_intervals"](spark, tables), intervals, rtol=0, atol=0
    )


def test_frequent_pair_counts_are_within_error_bound(spark, tables, as_if_large):
    exact = naive.pair_counts(read_texts(tables), 5)
    max_error = 0.0001 * exact.total()
    estimates = {
        (a, b): count
        for a, b, count in QUERIES["approx_frequent_pairs"](spark, tables).collect()
    }
    assert {pair for pair, count in exact.items() if count >= 2 * max_error} <= set(
        estimates
    )
    assert all(
        exact[pair] >= max_error and abs(count - exact[pair]) <= max_error
        for pair, count in estimates.items()
    )


def test_sketch_never_undercounts_and_is_within_error_bound(spark, tables):
    exact = Counter(word for text in read_texts(tables) for word in naive.words(text))
    estimates = dict(QUERIES["sketch_word_counts"](spark, tables).collect())
    assert set(estimates) == {
        term.lower() for term, _ in read_rows(tables, "watch_terms") if term is not None
    }
    assert all(
        0 <= estimate - exact[word] <= 0.0001 * exact.total()
        for word, estimate in estimates.items()
    )


def test_count_min_sketch_does_not_grow_with_vocabulary(corpus):
    sketch_df = CountMin(depth=3, width=8).summarize(
        corpus(" ".join(f"w{i}" for i in range(1000)))
    )
    assert sketch_df.agg(F.count("*"), F.sum("total")).first() == (24, 3000)


def test_vocabulary_sizes_are_within_error_bound(spark, tables):
    groups = defaultdict(list)
    for text, corpus, board in read_rows(tables, "posts", "text", "corpus", "board"):
        for group in [("all", ""), ("corpus", corpus)] + [("board", board)] * (
            board is not None
        ):
            groups[group].append(naive.words(text))
    rows = QUERIES["approx_vocabulary_size"](spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        tokens = [
            (word, "capital" in vocab)
            for words in groups[row[:2]]
            for vocab in [set(words)]
            for word in words
        ]
        tokens = [pair for pair in tokens if pair[0] != "capital"]
        assert row.n_tokens == len(tokens)
        assert row.n_words == pytest.approx(
            len({word for word, _ in tokens}), rel=0.05, abs=2
        )
        assert row.n_associated == pytest.approx(
            len({word for word, has_target in tokens if has_target}), rel=0.05, abs=2
        )


def test_similar_words_with_small_blocks_and_sketches(spark, tables, monkeypatch):
    monkeypatch.setattr(similar_words, "BLOCK_WORDS", 100)
    monkeypatch.setattr(similar_words, "SKETCH_SIZE", 60)
    contexts, counts = defaultdict(set), Counter()
    for words in map(naive.words, read_texts(tables)):
        counts.update(words)
        for first, second in zip(words, words[1:]):
            contexts[first].add(second)
            contexts[second].add(first)
    frequent_words = [
        word for word, count in counts.items() if count >= 20 and contexts[word]
    ]
    neighbours = defaultdict(list)
    for word, neighbour, similarity in QUERIES["approx_similar_words"](
        spark, tables
    ).collect():
        neighbours[word].append((neighbour, similarity))

    n_hits = n_expected = 0
    for word in frequent_words:
        overlaps = {
            other: len(contexts[word] & contexts[other])
            for other in frequent_words
            if other != word
        }
        jaccard = {
            other: n / (len(contexts[word]) + len(contexts[other]) - n)
            for other, n in overlaps.items()
            if n
        }
        fifth_best = (sorted(jaccard.values(), reverse=True) + [0] * 5)[4]
        assert len(dict(neighbours[word])) == len(neighbours[word]) <= 5
        assert all(
            math.isclose(similarity, jaccard[other])
            for other, similarity in neighbours[word]
        )
        n_hits += sum(
            similarity >= 0.8 * fifth_best for _, similarity in neighbours[word]
        )
        n_expected += min(5, len(jaccard))
    assert set(neighbours) == set(frequent_words) and n_hits >= 0.9 * n_expected
