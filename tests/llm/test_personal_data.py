"""Tests for PII detection and redaction. All names, addresses, numbers and passwords are synthetic."""

import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.examples import make_edge_case_rows, generate_text, insert_randomly
from wordkin.llm import queries
from wordkin.llm.mentions import find_mentions
from wordkin.llm.personal_data import (
    find_personal_data,
    fit_annotated,
    fit_from_cues,
    redact,
)
from wordkin.llm.personal_patterns import HIGH_CONFIDENCE_PATTERNS, match_patterns
from wordkin.llm.skip_chain import BeliefPropagation
from wordkin.plans.bounded import create_local_relation

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, matched_text: str) -> bool:
    digits = re.findall("[0-9]", matched_text)
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    valid = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(valid, key=lambda span: span[1])


def make_text_with_repeated_name(rng: random.Random) -> tuple[str, str]:
    """Return (text, name), where the name appears once with a title and again much later without one."""
    name = "".join(rng.choices(["ka", "ri", "to", "mu", "sen", "ya"], k=4)).capitalize()
    opening, closing = (
        insert_randomly(rng, generate_text(rng, 30), [mention])
        for mention in (f"Dr. {name} said", name)
    )
    return f"{opening} {generate_text(rng, 60)} {closing}", name


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [make_text_with_repeated_name(rng)[0] for _ in range(150)] + [
        f"{generate_text(rng, 100)} version {i % 9}.0" for i in range(150)
    ]
    texts += [
        insert_randomly(
            rng, generate_text(rng, 50), [f"password={rng.getrandbits(64):x}"]
        )
        for _ in range(40)
    ]
    return fit_from_cues(
        create_local_relation(spark, [(text,) for text in texts], "text string")
    )


FRAGMENTS = [
    *"a@.-+ ()é🙂\n019",
    "x.y",
    "255",
    "256",
    "007",
    "1.2.3",
    "+1 (555) 010",
    "4111 1111 1111 1111",
    "@b.c",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_patterns_match_reference_regexes(text):
    assert sorted(
        match_patterns(pa.array(["", text]), HIGH_CONFIDENCE_PATTERNS).get(1, [])
    ) == sorted(reference_spans(text))


def test_pattern_matching_scales_linearly_on_repeated_characters():
    text = f"{'a' * 500_000} {'1' * 500_000} {'0' * 9_000}1.2.3.4 me@example.org"
    assert sorted(
        span.kind
        for span in match_patterns(pa.array([text]), HIGH_CONFIDENCE_PATTERNS)[0]
    ) == ["email", "ip"]


@pytest.mark.parametrize(
    ("skip", "tolerance"), [(([1], [4]), 1e-3), (([0, 1], [3, 4]), 0.03)]
)
def test_marginals_are_exact_on_trees_and_approximate_on_loopy_graphs(skip, tolerance):
    rng = np.random.default_rng(0)
    chain = ([0, 1, 3], [1, 2, 4])
    scores = rng.standard_normal((3, 5))
    pair_scores = rng.standard_normal((2, 3, 3))
    labellings = np.array(list(product(range(3), repeat=5)))
    energies = scores[labellings, range(5)].sum(axis=1)
    for edge_scores, (src, dst) in zip(pair_scores, (chain, skip)):
        energies += edge_scores[labellings[:, src], labellings[:, dst]].sum(axis=1)
    exact = [
        np.average(labellings == label, axis=0, weights=np.exp(energies))
        for label in range(3)
    ]
    beliefs = BeliefPropagation(scores, (np.array(chain), np.array(skip)), pair_scores)
    np.testing.assert_allclose(beliefs.marginals, exact, atol=tolerance)
    assert beliefs.summary()[0] == pytest.approx(
        np.log(np.exp(energies).sum()), abs=tolerance
    )


def test_skip_edges_connect_similar_tokens_within_a_document():
    texts = ["Zoé 555-0142 met ZOé, then 555.0142 and Zoé", "Zoé"]
    mentions = find_mentions(pa.array(texts))
    tokens = [texts[0][start:end] for start, end in zip(mentions.starts, mentions.ends)]
    skip_edges = {(tokens[src], tokens[dst]) for src, dst in zip(*mentions.graph.skip)}
    assert skip_edges == {("Zoé", "ZOé"), ("ZOé", "Zoé"), ("555-0142", "555.0142")}


@pytest.mark.parametrize(
    ("text", "nodes", "joined"),
    [
        ("ask Dr. Wu if Wu is 1 in 1", ["Dr", "Wu", "Wu", "1", "1"], [(1, 2)]),
        ("ééé ééé ééé password: swordfish or not", ["swordfish"], []),
        (
            "password=swordfish and again swordfish",
            ["swordfish", "swordfish"],
            [(0, 1)],
        ),
    ],
)
def test_graph_includes_short_names_and_lowercase_secrets(text, nodes, joined):
    mentions = find_mentions(pa.array([text, "", "a swordfish"]))
    assert [
        text[start:end] for start, end in zip(mentions.starts, mentions.ends)
    ] == nodes
    assert list(zip(*mentions.graph.skip)) == joined


def test_redacts_all_mentions_of_short_names_and_lowercase_secrets(corpus):
    rng = random.Random(4)

    def make_text(name: str, secret: str) -> str:
        return f"{generate_text(rng, 20)} ask Dr. {name} for password: {secret} {generate_text(rng, 20)} so {name} has {secret} now"

    def generate_word(length: int) -> str:
        return "".join(rng.choices("bcdfghjqvwxz", k=length))

    fitted_model = fit_from_cues(
        corpus(
            *(
                make_text(generate_word(3).capitalize(), generate_word(9))
                for _ in range(80)
            )
        )
    )
    text = make_text("Lee", "swordfish")
    assert redact(corpus(text), fitted_model).first().text == text.replace(
        "Lee", "[PERSON]"
    ).replace("swordfish", "[SECRET]")


def test_skip_edges_propagate_labels_to_distant_mentions(corpus, model):
    rng = random.Random(1)
    texts, names = zip(*(make_text_with_repeated_name(rng) for _ in range(60)))

    def compute_redaction_rate(pii_model) -> float:
        return np.mean(
            [
                names[row.doc_id] not in row.text
                for row in redact(corpus(*texts), pii_model).collect()
            ]
        )

    assert compute_redaction_rate(model) > 0.9
    assert (
        compute_redaction_rate(
            model._replace(pair_scores=model.pair_scores * [[[1]], [[0]]])
        )
        < 0.5
    )


def test_evidence_propagates_across_long_mention_chain():
    scores, nodes = np.zeros((2, 600)), np.arange(600)
    scores[1, 300] = 10
    beliefs = BeliefPropagation(
        scores, ((nodes[:-1], nodes[1:]),), 12 * np.eye(2)[None]
    )
    assert beliefs.marginals[1].min() > 0.99


def test_scan_matches_sequential_message_passing(monkeypatch):
    rng = np.random.default_rng(1)
    nodes = rng.permutation(300)
    edge_indices = np.setdiff1d(np.arange(299), [3, 90, 200])
    graph = (
        rng.standard_normal((3, 300)),
        ((nodes[edge_indices], nodes[edge_indices + 1]),),
        3 * rng.standard_normal((1, 3, 3)),
    )
    monkeypatch.setattr("wordkin.llm.skip_chain._EDGES_PER_SCAN", 37)
    scan_marginals = BeliefPropagation(*graph).marginals
    monkeypatch.setattr("wordkin.llm.skip_chain._WALKED_EDGES", 300)
    np.testing.assert_allclose(
        scan_marginals, BeliefPropagation(*graph).marginals, atol=1e-3
    )


def test_redacts_hundreds_of_name_mentions_from_single_cue(corpus, model):
    rng = random.Random(5)
    cue_text, name = make_text_with_repeated_name(rng)
    repeats = [f"{generate_text(rng, 20)} and {name} left." for _ in range(400)]
    text = " ".join([*repeats[:100], cue_text, *repeats[100:]])
    assert redact(corpus(text), model).first().text == text.replace(name, "[PERSON]")


def test_redaction_masks_only_personal_data(corpus, model):
    rng = random.Random(2)
    clean_texts = [f"{generate_text(rng, 200)} version 3.0" for _ in range(50)]
    pii_text = "é🙂 a.b@example.org 10.0.0.1: 4111-1111-1111-1111 or +1 (555) 010-0199, password=9f86d081884c7d65"
    masked_text = "é🙂 [EMAIL] [IP]: [CARD] or [PHONE], password=[SECRET]"
    padding = "words " * 400_000
    rows = (
        redact(
            corpus(*clean_texts, pii_text, padding + pii_text, "1.2.3.4@example.org"),
            model,
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        *clean_texts,
        masked_text,
        padding + masked_text,
        "[EMAIL]",
    ]


def test_detects_repeats_of_high_confidence_matches_without_training_data(
    corpus, no_documents
):
    text = "call +1 (555) 010-0199 or, as I said, 0100199"
    spans = find_personal_data(corpus(text), fit_from_cues(no_documents)).first().spans
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        ("phone", "+1 (555) 010-0199"),
        ("contact", "0100199"),
    ]


def test_learns_rare_entity_type_in_large_corpus(spark, corpus):
    rng = random.Random(6)
    secrets_df = spark.range(200_000).selectExpr(
        "concat('Use password=', hex(xxhash64(id)), ' now') AS text"
    )
    texts, names = zip(*(make_text_with_repeated_name(rng) for _ in range(20)))
    fitted_model = fit_from_cues(secrets_df.union(corpus(*texts).select("text")))
    assert all(
        names[row.doc_id] not in row.text
        for row in redact(corpus(*texts), fitted_model).collect()
    )


def test_learns_new_cue_from_custom_annotations(corpus, table):
    rng = random.Random(3)
    badge_span = {"kind": "account", "start": 6, "end": 12}
    rows = [
        (f"badge B{i:05} {generate_text(rng, 20)} in {1900 + i}", [badge_span])
        for i in range(40)
    ]
    annotated_df = table(
        "text string, spans array<struct<kind: string, start: int, end: int>>",
        [*rows, ("Plain", None)],
    )
    redacted_df = redact(
        corpus("In 2001 badge B77777 left"), fit_annotated(annotated_df)
    )
    assert redacted_df.first().text == "In 2001 badge [ACCOUNT] left"


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    fitted_model = fit_from_cues(odd_documents)
    rows = find_personal_data(odd_documents, fitted_model).collect()
    assert Counter(row[:5] for row in rows) == Counter(make_edge_case_rows()) and all(
        row.spans == [] for row in rows
    )
    assert Counter(redact(odd_documents, fitted_model).collect()) == Counter(
        odd_documents.collect()
    )
    assert find_personal_data(no_documents, fitted_model).collect() == []


def test_spans_match_reference_on_sample_documents(spark, sample_tables, sample_rows):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    rows = queries.personal_data_spans(spark, sample_tables).collect()
    assert len(rows) == len(texts) and any("secret" in row.spans for row in rows)
    for row in rows:
        expected_spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])


def test_training_graph_is_not_loaded_on_driver(spark):
    texts = [
        f"Dr. Quill{row} met " + " ".join(f"Name{row}x{i}" for i in range(1000))
        for row in range(60)
    ]
    spans = [{"kind": "person", "start": 4, "end": 10}]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    annotated_df = spark.createDataFrame([(text, spans) for text in texts], schema)
    tracemalloc.start()
    try:
        model = fit_annotated(annotated_df)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.weights.any() and peak < 8 * model.weights.nbytes
