"""Tests for ordinal regression and the toxicity and quality models built on it. The insults are synthetic test data."""

import random
import string
from collections import Counter

import numpy as np
import pytest

from tests.llm.examples import (
    junk,
    make_edge_case_rows,
    generate_text,
    insert_randomly,
    words,
)
from wordkin.llm import queries
from wordkin.llm.optimize import minimise
from wordkin.llm.ordinal import Likelihood
from wordkin.llm.quality_grades import fit_quality, grade_quality, ratings_from_flags
from wordkin.llm.sampling import SampleSize
from wordkin.llm.toxicity import fit_severity, fit_severity_from_flags, score_toxicity

GRADES_SCHEMA = "doc_id long, grade int"
FLAGS_SCHEMA = "doc_id long, quality int, toxic int"
INSULTS = [
    [],
    ["dolt", "Dolts,"],
    ["blockhead", "BLOCKHEADED"],
    ["vermin!", "verminous"],
]


def simulate_likelihood(
    n_rows: int, weights: np.ndarray, thresholds: list[float]
) -> Likelihood:
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((n_rows, len(weights)))
    levels = np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=n_rows))
    return Likelihood(
        *np.indices(matrix.shape).reshape(2, -1),
        matrix.ravel(),
        len(weights),
        levels,
        np.ones(n_rows),
    )


def test_gradient_matches_finite_differences():
    likelihood = simulate_likelihood(200, np.array([1.0, -2.0]), [-1, 0.5, 2])
    params = np.array([0.3, -0.4, -1, 0.2, -0.1])
    numeric_grad = [
        (likelihood.loss(params + step)[0] - likelihood.loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    np.testing.assert_allclose(likelihood.loss(params)[1], numeric_grad, rtol=1e-5)


def test_recovers_true_weights_and_thresholds():
    likelihood = simulate_likelihood(20_000, np.array([1.0, -2.0, 0.0]), [-1, 0.5, 2])
    l1 = np.repeat([100.0, 0.0], 3)
    weights, thresholds = likelihood.unpack(
        minimise(likelihood.loss, np.zeros(6), 100, l1)
    )
    np.testing.assert_allclose(
        [*weights, *thresholds], [1, -2, 0, -1, 0.5, 2], atol=0.15
    )
    assert weights[2] == 0
    assert minimise(likelihood.loss, np.zeros(6), 100, l1, non_negative=True)[1] == 0


def test_predicts_held_out_severity_and_detects_toxicity_at_end_of_long_text(
    corpus, table
):
    rng = random.Random(0)
    texts = [
        insert_randomly(rng, generate_text(rng, rng.randint(20, 200)), INSULTS[i % 4])
        for i in range(400)
    ]
    documents_df = corpus(
        *texts,
        generate_text(rng, 200_000) + " verminous vermin",
        generate_text(rng, 200_000),
    )
    model = fit_severity(
        documents_df, table(GRADES_SCHEMA, [(i, i % 4) for i in range(300)])
    )
    *rows, long_toxic, long_clean = (
        score_toxicity(documents_df.filter("doc_id >= 300"), model)
        .sort("doc_id")
        .collect()
    )
    assert (
        list(model.thresholds) == sorted(model.thresholds)
        and len(model.thresholds) == 3
    )
    assert all(
        round(row.expected_severity) == row.doc_id % 4
        and row.toxic == (row.doc_id % 4 > 0)
        for row in rows
    )
    assert long_toxic.expected_severity > 2.5 and not long_clean.toxic


def test_severity_from_binary_flags_increases_with_insult_count(corpus, table):
    rng = random.Random(1)
    insults = ["dolt", "blockhead", "vermin", "nitwit", "lout", "oaf"]
    texts = [
        insert_randomly(
            rng, generate_text(rng, 60), rng.sample(insults, [0, 0, 1, 3, 6][i % 5])
        )
        for i in range(500)
    ]
    model = fit_severity_from_flags(
        corpus(*texts),
        table(FLAGS_SCHEMA, [(i, 1, int(i % 5 > 1)) for i in range(400)]),
    )
    rows = score_toxicity(corpus(*texts[400:]), model).collect()
    means = [
        np.mean([row.expected_severity for row in rows if row.doc_id % 5 == group])
        for group in range(5)
    ]
    np.testing.assert_allclose(means, [0, 0, 1, 2, 3], atol=0.3)


def test_learns_thousands_of_rare_insults(corpus, table):
    rng = random.Random(3)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(3500)]
    documents_df = corpus(*insults, *map(str, range(3500)))
    grades_df = table(GRADES_SCHEMA, [(i, int(i < 3500)) for i in range(7000)])
    model = fit_severity(
        documents_df, grades_df, SampleSize(n_texts=8192, n_bytes=1 << 20)
    )
    assert {
        row.doc_id
        for row in score_toxicity(documents_df, model).filter("toxic").collect()
    } == set(range(3500))


def test_predicts_held_out_quality_grades(corpus, table):
    rng = random.Random(2)
    texts = [
        f"{junk(rng, 120 - 60 * (i % 3))} {generate_text(rng, 60 * (i % 3))}"
        for i in range(450)
    ]
    model = fit_quality(
        corpus(*texts), table(GRADES_SCHEMA, [(i, 1 + 2 * (i % 3)) for i in range(360)])
    )
    rows = grade_quality(corpus(*texts[360:]), model, min_grade=5).collect()
    assert (
        np.mean([abs(row.expected_grade - 1 - 2 * (row.doc_id % 3)) for row in rows])
        < 0.2
    )
    assert all(
        row.kept == (row.doc_id % 3 == 2)
        and row.tail_probability == row.grade_chances[2]
        for row in rows
    )


def test_converts_flags_to_ratings(table):
    flags = [(0, 0, 1), (1, 1, 1), (2, 1, 0), (3, 0, None), (4, 1, None), (5, None, 0)]
    assert [
        row.grade for row in ratings_from_flags(table(FLAGS_SCHEMA, flags)).collect()
    ] == [0, 1, 2, 0, None, None]


@pytest.mark.parametrize(
    ("fit", "apply"), [(fit_severity, score_toxicity), (fit_quality, grade_quality)]
)
def test_handles_edge_case_rows_and_labels(
    odd_documents, no_documents, table, fit, apply
):
    labels = [(i, i % 3) for i in range(12)] + [
        (3, 0),
        (3, 2),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    model = fit(odd_documents, table(GRADES_SCHEMA, labels))
    rows = apply(odd_documents, model).collect()
    assert Counter(row[:5] for row in rows) == Counter(make_edge_case_rows())
    assert all(
        sum(row.grade_chances) == pytest.approx(1) and min(row.grade_chances) >= 0
        for row in rows
    )
    assert not any(row.kept is True for row in rows if not words(row.text))
    assert apply(no_documents, model).collect() == []


def test_handles_fewer_than_two_distinct_grades(corpus, no_documents, table):
    documents_df = corpus("some text", None)
    untrained = fit_severity_from_flags(no_documents, table(FLAGS_SCHEMA, []))
    assert set(
        score_toxicity(documents_df, untrained)
        .select("expected_severity", "toxic")
        .collect()
    ) == {(0.0, False)}
    graded_df = grade_quality(
        documents_df, fit_quality(documents_df, table(GRADES_SCHEMA, [(0, 4)]))
    )
    assert graded_df.select("expected_grade", "kept").collect() == [
        (4.0, True),
        (4.0, False),
    ]


def test_held_out_accuracy_on_sample_documents(
    spark, sample_tables, sample_rows, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    labels_df.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    toxic_by_id = {
        row.doc_id: row.toxic
        for row in queries.toxicity_severity(spark, str(tmp_path)).collect()
    }
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_by_ratings(spark, str(tmp_path)).collect()
    }
    held_out = [row for row in sample_rows("labels") if row["doc_id"] % 4 == 0]
    assert len(toxic_by_id) == len(kept_by_id) == len(sample_rows("documents"))
    assert (
        np.mean([toxic_by_id[row["doc_id"]] == row["toxic"] for row in held_out]) > 0.92
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] == row["quality"] for row in held_out])
        > 0.95
    )
