import random
from collections import Counter
from itertools import count

import numpy as np
import pytest

from tests import naive
from tests.archive import EDGE_CASE_TEXTS, read_texts, make_topic_texts
from tests.compare import assert_rows
from wordkin.models import topics
from wordkin.models.embeddings import find_nearest_words, fit_word_vectors
from wordkin.models.presence import predict_presence
from wordkin.models.profiles import latent_associates, target_similarity
from wordkin.models.senses import cluster_senses
from wordkin.models.topics import fit_topics, build_topic_report
from wordkin.operators.targets import targets_from_column
from wordkin.sources.tables import read_corpus


def area_under_curve(predictions) -> float:
    positive = np.array([row.probability for row in predictions if row.has_target])
    negative = np.array([row.probability for row in predictions if not row.has_target])
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def dense_profiles(texts, targets) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the vocabulary and dense target-by-word matrices of weight sums and scores."""
    bags = [Counter(naive.words(text)) for text in texts]
    vocabulary = sorted(set().union(*bags))
    counts = np.zeros((len(bags), len(vocabulary)), np.float32)
    word_index = dict(zip(vocabulary, count()))
    for row, bag in zip(counts, bags):
        row[[word_index[word] for word in bag]] = list(bag.values())
    weight_sums = (
        np.array([[target in bag for bag in bags] for target in targets], np.float32)
        @ counts
    ).astype(float)
    non_target_mask = np.array([word_index.get(target, -1) for target in targets])[
        :, None
    ] != np.arange(len(vocabulary))
    scores = (
        weight_sums
        * np.log(weight_sums.clip(1)) ** 3
        / counts.sum(axis=0)
        * non_target_mask
    )
    return vocabulary, weight_sums, scores


def dense_suggestions(texts, targets) -> list[tuple]:
    vocabulary, weight_sums, scores = dense_profiles(texts, targets)
    u, singular_values, vt = np.linalg.svd(np.log1p(scores), full_matrices=False)
    expected = []
    for target, target_weights, row in zip(
        targets, weight_sums, u[:, :5] * singular_values[:5] @ vt[:5]
    ):
        candidates = [
            (vocabulary[i], row[i])
            for i in np.flatnonzero((row >= 0.001) & (target_weights == 0))
        ]
        candidates.sort(key=lambda pair: -round(float(pair[1]), 6))
        expected += [
            (target, rank, *pair) for rank, pair in enumerate(candidates[:10], start=1)
        ]
    return expected


def test_profiles_match_dense_reference_for_2500_targets(corpus, table):
    rng = random.Random(0)
    targets = [f"t{i:04}" for i in range(2500)]
    groups = [targets[start : start + 50] for start in range(0, 2500, 50)]
    texts = [" ".join(group[i : i + 2] * 2) for group in groups for i in range(49)]
    texts += [
        " ".join(rng.sample(group, 8) * (20 + 9 * i))
        for i, group in enumerate(groups[:5])
        for _ in range(30)
    ]
    documents_df = corpus(*texts)
    terms = targets_from_column(table("term string", zip(targets)))
    assert_rows(
        latent_associates(documents_df, terms),
        dense_suggestions(texts, targets),
        rtol=1e-5,
        atol=1e-6,
    )

    scores = dense_profiles(texts, targets)[2]
    unit_vectors, (row_idx, col_idx) = scores / np.linalg.norm(
        scores, axis=1, keepdims=True
    ), np.triu_indices(2500, 1)
    pairs = target_similarity(documents_df, terms).toArrow()
    pairs = pairs.sort_by([("target_a", "ascending"), ("target_b", "ascending")])
    for name, matrix in {
        "cosine": unit_vectors @ unit_vectors.T,
        "score_ab": scores,
        "score_ba": scores.T,
    }.items():
        np.testing.assert_allclose(
            pairs[name].to_numpy(), matrix[row_idx, col_idx], rtol=1e-9, atol=1e-12
        )


def test_synthetic_topic_predicts_target_on_held_out_texts(corpus):
    texts = [
        f"{text} {'Capital' * (i % 3 == 0)}"
        for i, text in enumerate(make_topic_texts(300))
    ]
    assert (
        area_under_curve(
            predict_presence(corpus(*texts, *EDGE_CASE_TEXTS), "capital").collect()
        )
        > 0.95
    )


def test_target_and_held_out_texts_do_not_leak_into_training(corpus):
    texts = [f"{'capital' * (i % 2)} unique{i} the" for i in range(200)]
    predictions = predict_presence(corpus(*texts, *texts, None), "capital").collect()
    assert len(predictions) == sum(naive.md5(text) < "4" for text in texts)
    assert np.ptp([row.probability for row in predictions]) < 1e-9


def test_single_class_training_set_gives_constant_probability(corpus):
    predictions = predict_presence(
        corpus(*EDGE_CASE_TEXTS, *make_topic_texts(20)), "absent"
    ).collect()
    assert predictions and all(
        0 < row.probability < 0.1 and not row.has_target for row in predictions
    )


def test_clustering_separates_synthetic_senses(corpus):
    texts = [
        f"capital everywhere {text}"
        for text in make_topic_texts(120, "pq", n_words=300, length=25)
    ]
    edge_cases = ["everywhere else", "Capital everywhere", None, texts[0]]
    senses = dict(cluster_senses(corpus(*texts, *edge_cases), "capital").collect())
    assert set(senses) == {naive.md5(text) for text in texts}
    agreement = np.mean(
        [senses[naive.md5(text)] == i % 2 for i, text in enumerate(texts)]
    )
    assert max(agreement, 1 - agreement) > 0.97


def test_nearest_words_share_synthetic_topic_with_target(corpus, table):
    vectors_df = fit_word_vectors(
        corpus(*make_topic_texts(150, "pqr"), *EDGE_CASE_TEXTS), n_dimensions=12
    )
    assert np.allclose([np.linalg.norm(row.vector) for row in vectors_df.collect()], 1)
    targets = targets_from_column(
        table("term string", [("P1",), ("q2",), ("r3",), ("absent",), (None,)])
    )
    rows = find_nearest_words(vectors_df, targets).collect()
    assert Counter(row.target for row in rows) == {"p1": 10, "q2": 10, "r3": 10}
    assert all(row.word[0] == row.target[0] and row.word != row.target for row in rows)


def test_all_sample_words_with_neighbours_have_vectors(spark, sample_tables):
    vectors = dict(
        fit_word_vectors(
            read_corpus(spark, sample_tables), n_dimensions=4, n_steps=2
        ).collect()
    )
    word_sets = [set(naive.words(text)) for text in read_texts(sample_tables)]
    assert set(vectors) == {
        word for word_set in word_sets if len(word_set) > 1 for word in word_set
    }
    assert np.allclose(np.linalg.norm(list(vectors.values()), axis=1), 1)


def test_topic_model_covers_all_words_and_documents(corpus, monkeypatch):
    monkeypatch.setattr(topics, "ENTRIES_PER_BLOCK", 30_000)
    texts = [
        " ".join(["all", *(f"w{i}" for i in range(start, start + 100))])
        for start in range(0, 70_000, 100)
    ]
    doc_freq = {
        word: sum(counts)
        for word, counts in fit_topics(
            corpus(*texts, None, ""), 4, n_passes=2
        ).collect()
    }
    assert doc_freq.pop("all") == pytest.approx(700) and len(doc_freq) == 70_000
    assert np.allclose(list(doc_freq.values()), 1)


def test_common_words_are_not_shuffled_once_per_block(
    corpus, monkeypatch, shuffled_bytes
):
    documents_df = corpus(*make_topic_texts(600, "p", n_words=300, length=100))
    monkeypatch.setattr(topics, "ENTRIES_PER_BLOCK", 12_000)
    baseline_bytes = shuffled_bytes(lambda: fit_topics(documents_df, 24, n_passes=2))
    monkeypatch.setattr(topics, "ENTRIES_PER_BLOCK", 1_200)
    assert (
        shuffled_bytes(lambda: fit_topics(documents_df, 24, n_passes=2))
        < 1.5 * baseline_bytes
    )


def test_topics_are_independent_of_broadcast_threshold(corpus, monkeypatch):
    documents_df = corpus(*make_topic_texts(90, "pqr"), *EDGE_CASE_TEXTS)
    expected = dict(fit_topics(documents_df, 4, n_passes=3).collect())
    monkeypatch.setattr(topics, "ENTRIES_PER_BLOCK", 60)
    monkeypatch.setattr(topics, "MAX_BROADCAST_COUNTS", 4 * 30)
    actual = sorted(fit_topics(documents_df, 4, n_passes=3).collect())
    assert [row.word for row in actual] == sorted(expected)
    np.testing.assert_allclose(
        [row.counts for row in actual],
        [expected[row.word] for row in actual],
        rtol=1e-9,
    )


@pytest.mark.parametrize("texts", [[], [None, "", "?!"]])
def test_texts_without_words_give_an_empty_topic_model(corpus, texts):
    assert fit_topics(corpus(*texts), 2, n_passes=1).collect() == []


def test_topic_report_separates_topics_in_small_corpus(corpus, table):
    targets = targets_from_column(table("term string", [("p1",), ("q1",)]))
    rows = build_topic_report(
        corpus(*make_topic_texts(20, "pq")), targets, n_topics=2, topics_per_target=1
    ).collect()
    assert len(rows) == 22 and len({(row.topic, row.word[0]) for row in rows}) == 2


def test_target_terms_are_assigned_to_their_synthetic_topic(corpus, table):
    prefixes = "mnopqrsu"
    targets = targets_from_column(
        table("term string", [(f"{prefix}1",) for prefix in prefixes] + [("absent",)])
    )
    documents_df = corpus(*make_topic_texts(400, prefixes), *EDGE_CASE_TEXTS)
    rows = build_topic_report(
        documents_df, targets, n_topics=16, words_per_topic=40
    ).collect()
    top_words = {(row.topic, row.word) for row in rows if row.kind == "leading_word"}
    dominant_topics = {
        (row.topic, row.word)
        for row in rows
        if row.kind == "watched_term" and row.rank == 1
    }
    assert len(dominant_topics) == len(prefixes) and dominant_topics <= top_words
    assert len({topic for topic, _ in dominant_topics}) >= 6
