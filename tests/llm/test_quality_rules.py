import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import when

from tests.llm.examples import junk, make_edge_case_rows, generate_text, words
from wordkin.llm import queries
from wordkin.llm.quality_rules import BAD, GOOD, RULES, fit_label_model, score_quality

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force(corpus):
    rng = random.Random(0)
    example = "a b c <d>\n\na b c <d>\n \né a b c"
    texts = [
        example,
        *(
            "".join(rng.choices(["a ", "b ", "é", "#", "\n", "\r", " "], k=size))
            for size in range(300)
        ),
    ]
    rows = sorted(score_quality(corpus(*texts))[0].select(COUNT_COLUMNS).collect())
    assert rows[0] == (0, 12, 16, 4, 1, 11, True)
    assert rows == [reference_counts(*row) for row in enumerate(texts)]


def test_recovers_rule_accuracies_without_labels(table):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(
        table("votes array<int>", [(row,) for row in votes.tolist()]), 5
    )
    np.testing.assert_allclose(
        model.accuracies, np.column_stack([accuracies, accuracies]), atol=0.03
    )
    assert model.prior == pytest.approx(np.log(0.7 / 0.3), abs=0.1)


def test_filters_only_low_quality_documents_despite_noisy_rule(corpus):
    rng = random.Random(1)
    texts = [
        junk(rng, 100 + i) if i % 5 == 0 else generate_text(rng, 100 + i)
        for i in range(300)
    ]
    rules = {**RULES, "erratic": lambda signals: when(signals["n_words"] % 3 == 0, BAD)}
    rows = score_quality(corpus(*texts), rules)[0].collect()
    assert all(row.kept == (row.doc_id % 5 > 0) for row in rows)
    assert any(row.kept and BAD in row.votes for row in rows)


def test_keeps_all_documents_in_clean_corpus(corpus):
    rng = random.Random(2)
    assert all(
        row.kept
        for row in score_quality(
            corpus(*(generate_text(rng, 60 + i) for i in range(100)))
        )[0].collect()
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    scored_df, _ = score_quality(odd_documents)
    assert Counter(scored_df.select(COUNT_COLUMNS).collect()) == Counter(
        reference_counts(*row[:2]) for row in make_edge_case_rows()
    )
    assert scored_df.filter("base_failed AND kept").isEmpty()
    assert score_quality(no_documents)[0].collect() == []


def test_counts_and_accuracy_on_sample_documents(spark, sample_tables, sample_rows):
    rows = {
        row.doc_id: row
        for row in queries.quality_by_rules(spark, sample_tables).collect()
    }
    assert all(
        rows[row["doc_id"]][:7] == reference_counts(row["doc_id"], row["text"])
        for row in sample_rows("documents")
    )
    labels = [
        label
        for label in sample_rows("labels")
        if not rows[label["doc_id"]].base_failed
    ]
    assert (
        np.mean([rows[label["doc_id"]].kept == label["quality"] for label in labels])
        > 0.98
    )
