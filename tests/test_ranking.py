import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests import naive
from tests.archive import EDGE_CASE_TEXTS
from tests.compare import assert_rows
from wordkin import (
    cooccurrence,
    rank_words,
    score_words,
    top_k,
    top_k_per_score,
    word_stats,
)
from wordkin.analysis import curves
from wordkin.functions.weights import function_number, parse_function_number
from wordkin.jobs.index import WordIndex
from wordkin.operators import targets

FRUIT = ["Apple, pear, Plum", "Apple, plum, apple", "Apple, pear, apple"]


@pytest.mark.parametrize(
    ("weight", "apple", "pear"),
    [
        ("presence", 0.795581376086344, 0.0),
        (1, 5.4497091473962005, 0.33302465198892944),
        ("sqrt", 8.235170640926288, 0.33302465198892944),
    ],
)
def test_cooccurrence_matches_known_scores(corpus, weight, apple, pear):
    assert_rows(
        cooccurrence(corpus(*FRUIT), "Plum", weight),
        [(1, "apple", apple), (2, "pear", pear)],
        rtol=1e-12,
    )


def test_score_formula(table):
    cases = [
        (5.0, 24, 0.8685232425595109),
        (16.0, 40, 8.525431090916594),
        (1 + 1 / 2, 1, 0.09998888401272867),
        (1 + 1 / 18, 17, 9.813734954583169e-6),
        (1.0, 1, 0.0),
        (0.0, 7, 0.0),
    ]
    stats = table("weight_sum double, occurrences long", [case[:2] for case in cases])
    assert_rows(score_words(stats), cases, rtol=1e-12, atol=0)


@pytest.mark.parametrize(
    ("limit", "n_tied"), [("none", 150), ("global", 99), ("per_score", 100)]
)
def test_limits_break_ties_alphabetically(corpus, limit, n_tied):
    tied_words = [f"w{number:03}" for number in range(150)]
    ranking = cooccurrence(
        corpus("cat a a", " ".join(reversed(tied_words))), "cat", limit=limit
    )
    assert_rows(ranking.drop("score"), enumerate(["a", *tied_words[:n_tied]], start=1))


@pytest.mark.parametrize("target", ["apple pear", "pl.m", "", " plum"])
def test_non_word_target_gives_zero_scores(corpus, target):
    expected = [(1, "apple", 0.0), (2, "pear", 0.0), (3, "plum", 0.0)]
    assert_rows(cooccurrence(corpus(*FRUIT), target, "inverse"), expected)


@pytest.mark.parametrize(
    "bad",
    [
        {"target": None},
        {"weight": 3},
        {"weight": "log"},
        {"mode": "far"},
        {"limit": "few"},
    ],
)
def test_invalid_parameters_fail_fast(corpus, bad):
    with pytest.raises(ValueError):
        cooccurrence(corpus(*FRUIT), **{"target": "plum", **bad})


def test_function_number_parsing_matches_in_python_and_spark(table):
    cases = [
        ("2", 2),
        ("+1", 1),
        ("-1", -1),
        ("02", 2),
        ("2147483647", 2147483647),
        ("2147483648", 0),
    ]
    cases += [(raw, 0) for raw in (None, "", " 1", "1\n", "1.0", "sqrt", "\u0661")]
    assert [(raw, parse_function_number(raw)) for raw, _ in cases] == cases
    assert_rows(
        table("typed string", cases).withColumn(
            "number", function_number(col("typed"))
        ),
        cases,
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_duplicated_corpus_doubles_sums_regardless_of_partitioning(
    corpus, n_partitions
):
    doubled = corpus(*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS).repartition(n_partitions)
    expected = [
        (word, 2 * total, 2 * count)
        for word, total, count, _ in naive.scored(EDGE_CASE_TEXTS, "capital", 2)
    ]
    assert_rows(word_stats(doubled, "capital", "sqrt"), expected)


def test_ranks_are_correct_across_partitions_with_skewed_groups_and_ties(
    table, as_if_large
):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["big"] * 8 + ["small", None]),
            f"w{n}",
            rng.choice([0.0] * 5 + [1.0, n]),
        )
        for n in range(2000)
    ]
    expected = [
        (rank, *row)
        for group in ("big", "small", None)
        for rank, row in enumerate(
            sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1])),
            start=1,
        )
    ]
    scores = table("part string, word string, score double", rows)
    assert_rows(rank_words(scores, by=["part"]), expected)
    assert_rows(
        top_k(scores, 1200, by=["part"]), [row for row in expected if row[0] <= 1200]
    )


def test_top_k_per_score_ignores_roundoff_and_keeps_null_group(table):
    rows = [
        (None, "b", 0.3),
        (None, "a", 0.1 + 0.2),
        (None, "c", 0.300001),
        ("x", "d", 0.3),
    ]
    result = top_k_per_score(
        table("part string, word string, score double", rows),
        1,
        by=["part"],
        sized=True,
    )
    assert_rows(result.drop("score"), [(None, "a", 2), (None, "c", 1), ("x", "d", 1)])


def test_join_fallback_for_long_term_list_matches_inline_result(
    corpus, table, monkeypatch, as_if_large
):
    documents = corpus(*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS)
    terms = table(
        "target string, term string",
        [("law", "jury"), ("law", "freedom"), ("j", "jury"), ("c", "capital")],
    )
    inline_rows = targets.stats_per_target(documents, terms, "inverse").collect()
    monkeypatch.setattr(targets, "MAX_INLINE_TERMS", 3)
    assert_rows(targets.stats_per_target(documents, terms, "inverse"), inline_rows)


def test_persisted_index_ranks_new_targets_without_corpus(spark, corpus, tmp_path):
    WordIndex.build(corpus(*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS), f"{tmp_path}/index")
    runs = {"Freedom": 1, "x": 2, "absent": 0}
    expected = [
        (t.lower(), *row)
        for t, f in runs.items()
        for row in naive.ranking(EDGE_CASE_TEXTS * 2, t.lower(), f, 12)
    ]
    assert_rows(WordIndex(spark, f"{tmp_path}/index").rank(runs, 12), expected)


def test_curve_ranking_paginates_and_rejects_invalid_curves(corpus, table, monkeypatch):
    monkeypatch.setattr(curves, "CURVES_PER_SCAN", 1)
    rows = [("flat", 1, 1.0), ("double", 0, 2.0), ("low", 1, 2.0), ("low", 9, 0.5)]
    steps = table("curve string, from_distance long, weight double", rows)
    assert_rows(curves.rejected_curves(steps), [("low", 9, 0.5)])
    expected = [
        ("flat", 1, "apple", naive.score(3, 5)),
        ("double", 1, "apple", naive.score(6, 5)),
    ]
    assert_rows(curves.rank_by_curve(corpus(*FRUIT), steps, "plum", k=1), expected)
