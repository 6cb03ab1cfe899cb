from itertools import product

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf, posexplode

from tests import naive
from tests.archive import EDGE_CASE_TEXTS
from tests.compare import assert_rows
from wordkin import target_distances, tokenize, weigh
from wordkin.functions.positions import distance_to_nearest
from wordkin.functions.text import mentions
from wordkin.operators.distances import (
    cursor_distances,
    ngram_distances,
    phrase_distances,
)
from wordkin.operators.tokens import with_hits

ALL_PATTERNS = [
    " ".join(pattern)
    for length in range(1, 12)
    for pattern in product(["cat", "x"], repeat=length)
]

WORKED_DISTANCES = [
    (
        "A grey cat sat down beside a black cat.",
        [2, 1, 1, 2, 3, 2, 1],
        [2, 1, 1, 2, 3, 2, 1],
    ),
    ("cat a cat b cat c", [1, 1, 1], [1, 1, 1]),
    ("cat CAT x", [1], [1]),
    ("cat cat cat x y", [1, 2], [2, 2]),
    ("cat a cat cat x", [1, 1], [1, 2]),
    ("cats cat_ 9cat", [None] * 3, [None] * 3),
    ("écat x", [1], [1]),
    ("café don't cat", [3, 2, 1], [3, 2, 1]),
    ("cat", [], []),
    (None, [], []),
]


@pytest.mark.parametrize(("mode", "column"), [("nearest", 1), ("cursor", 2)])
def test_distances_match_worked_examples(corpus, mode, column):
    distances_df = target_distances(
        corpus(*(case[0] for case in WORKED_DISTANCES)), "Cat", ["doc_id"], mode
    )
    expected = [
        (doc_id, distance)
        for doc_id, case in enumerate(WORKED_DISTANCES)
        for distance in case[column]
    ]
    assert (
        distances_df.orderBy("doc_id", "pos").select("doc_id", "distance").collect()
        == expected
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.text("aAbk_9 .'\né\u212a\u0130\U0001f642", max_size=12),
        min_size=40,
        max_size=60,
    )
)
def test_tokenize_and_mentions_match_reference(corpus, texts):
    texts = texts + EDGE_CASE_TEXTS
    documents_df = corpus(*texts)
    expected_tokens = [
        (doc_id, *token)
        for doc_id, text in enumerate(texts)
        for token in enumerate(naive.words(text))
    ]
    assert_rows(tokenize(documents_df), expected_tokens)
    mentions_df = documents_df.select(
        "doc_id", mentions("text", "K"), mentions("text", "a.b")
    )
    assert_rows(
        mentions_df,
        [
            (doc_id, "k" in naive.words(text), False)
            for doc_id, text in enumerate(texts)
        ],
    )


def test_nearest_distance_matches_reference_on_all_short_patterns(corpus):
    documents_df = corpus(*ALL_PATTERNS)
    expected = [
        (doc_id, *row)
        for doc_id, text in enumerate(ALL_PATTERNS)
        for row in naive.distances(text, "cat")
    ]
    assert_rows(target_distances(documents_df, "cat", ["doc_id"]), expected)
    tokens_df = (
        with_hits(documents_df, "cat", ["doc_id"])
        .select("*", posexplode("words"))
        .where("col != 'cat'")
    )
    distance_col = distance_to_nearest(col("hits"), col("pos")).alias("distance")
    assert_rows(tokens_df.select("doc_id", "pos", "col", distance_col), expected)


def test_cursor_distance_matches_iterative_reference_on_all_short_patterns(corpus):
    expected = []
    for doc_id, text in enumerate(ALL_PATTERNS):
        remaining_hits = [pos for pos, word in enumerate(text.split()) if word == "cat"]
        for pos, word, nearest in naive.distances(text, "cat"):
            distances = [abs(pos - hit) for hit in remaining_hits[:2]]
            remaining_hits = (
                remaining_hits[distances.index(min(distances)) :] if distances else []
            )
            expected.append(
                (
                    doc_id,
                    pos,
                    word,
                    min(distances, default=None),
                    min(distances) - nearest if distances else None,
                )
            )
    assert_rows(cursor_distances(corpus(*ALL_PATTERNS), "cat", ["doc_id"]), expected)


def test_phrase_distances_allow_overlapping_matches_and_keep_unmatched_words(corpus):
    distances_df = phrase_distances(corpus("a b a b a x b", "b a"), ["A", "b", "a"])
    assert_rows(
        distances_df, [(5, "x", 1), (6, "b", 2), (0, "b", None), (1, "a", None)]
    )


def test_ngrams_never_span_the_target(corpus):
    distances_df = ngram_distances(corpus("a b c d cat e f", "g h i", "j"), "cat", 3)
    assert_rows(distances_df, [("a b c", 2), ("b c d", 1), ("g h i", None)])


def test_weigh_accepts_pandas_udf(corpus):
    @pandas_udf("double")
    def square_distance(distance: pd.Series) -> pd.Series:
        return distance**2

    weighted_df = weigh(
        target_distances(corpus("cat a b", "c"), "cat"), square_distance
    )
    assert_rows(
        weighted_df.select("word", "weight"), [("a", 1.0), ("b", 4.0), ("c", 0.0)]
    )


@pytest.mark.parametrize("mode", ["nearest", "cursor"])
def test_large_document_with_many_target_hits_runs_in_linear_time(corpus, mode):
    distances_df = target_distances(corpus("cat x y " * 200_000), "cat", mode=mode)
    assert distances_df.agg(F.sum("distance")).first()[0] == 400_001
