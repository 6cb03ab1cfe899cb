import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.examples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_edge_case_rows,
    generate_text,
)
from wordkin.llm import queries
from wordkin.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_confidence,
)
from wordkin.plans.bounded import create_local_relation

EXAMPLES = [
    (language, generate_text(random.Random(seed), 60, language))
    for language in SYLLABLES
    for seed in range(8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "x"), ("zz", None), ("zz", "")]
    return fit_languages(
        create_local_relation(
            spark, EXAMPLES + invalid_rows, "lang string, text string"
        )
    )


def contexts(text: str, order: int):
    """Yield each byte with its preceding contexts, longest first."""
    symbols = ("start",) * order + tuple(text.encode())
    for i in range(order, len(symbols)):
        yield symbols[i], [symbols[i - length : i] for length in range(order, -1, -1)]


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the PPM code length in bits, byte by byte, using escape method C and an explicit exclusion set."""
    counts_by_context = defaultdict(Counter)
    for example in training_texts:
        for byte, byte_contexts in contexts(example, order):
            for context in byte_contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, byte_contexts in contexts(text, order):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, byte_contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model):
    texts = (
        [text[:300] for text in EDGE_CASE_TEXTS[1:]]
        + [generate_text(random.Random(99), 40, language) for language in SYLLABLES]
        + [""]
    )
    training_sets = [
        [example for label, example in EXAMPLES if label == language]
        for language in model.trees
    ]
    expected = [
        [reference_ppm_bits(examples, text, 3) for examples in training_sets]
        for text in texts
    ]
    np.testing.assert_allclose(
        model.code_lengths(pa.array(texts)), expected, rtol=1e-10
    )


def test_code_lengths_match_hand_computed_example(table):
    model = fit_languages(table("lang string, text string", [("xx", "aab")]), order=0)
    # The counts are a: 2, b: 1 and escape: 2, with 254 byte values remaining after an escape.
    np.testing.assert_allclose(
        2 ** -model.code_lengths(pa.array(["a", "b", "c"]))[:, 0],
        [2 / 5, 1 / 5, 2 / 5 / 254],
    )


def test_prediction_uses_full_text(corpus, model):
    rng = random.Random(1)
    mixed_text = (
        generate_text(rng, 2_000, "ka") + " " + generate_text(rng, 200_000, "vo")
    )
    assert identify_languages(corpus(mixed_text), model).first().lang_pred == "vo"


def test_breaks_ties_alphabetically(table, corpus):
    tied_model = fit_languages(
        table("lang string, text string", [("b", "same"), ("a", "same")])
    )
    assert identify_languages(corpus("same"), tied_model).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)


def test_preserves_and_classifies_edge_case_rows(odd_documents, model):
    rows = identify_languages(odd_documents, model).collect()
    assert Counter(row[:5] for row in rows) == Counter(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_handles_empty_input_and_empty_training_set(no_documents, corpus, model):
    assert identify_languages(no_documents, model).collect() == []
    assert (
        identify_languages(corpus("text"), fit_languages(no_documents))
        .first()
        .lang_pred
        == "und"
    )


def test_filter_keeps_only_known_languages(corpus, model):
    docs = corpus(
        generate_text(random.Random(5), 30, "ul"),
        None,
        "123 ...",
        "日本語のテキストです",
    )
    assert [
        row.doc_id for row in filter_by_language_confidence(docs, model).collect()
    ] == [0]


def test_held_out_accuracy_on_sample_documents(spark, sample_tables, sample_rows):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    rows = queries.document_languages(spark, sample_tables).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
