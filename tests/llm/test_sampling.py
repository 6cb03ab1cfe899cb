from collections import Counter

import pytest

from wordkin.llm import sampling
from wordkin.llm.sampling import SampleSize, bounded_sample, labelled_sample


def test_sample_is_bounded_per_label_and_independent_of_partitioning(table):
    rows = (
        [("common", f"text {i}") for i in range(5000)]
        + [("rare", "twice")] * 2
        + [("rare", None), (None, "x")]
    )
    examples_df = table("label string, text string", rows)
    size = SampleSize(n_texts=640, n_bytes=1 << 20)
    sample = sorted(bounded_sample(examples_df, "label", size).collect())
    label_counts = Counter(row.label for row in sample)
    assert (
        480 < label_counts["common"] <= 640
        and label_counts["rare"] == 1
        and len(label_counts) == 2
    )
    assert {(row.label, row.weight) for row in sample} == {
        ("common", 5000 / 640),
        ("rare", 1.0),
    }
    assert (
        sorted(bounded_sample(examples_df.repartition(7), "label", size).collect())
        == sample
    )


def test_respects_byte_limit_without_truncating_texts(corpus, table):
    documents_df = corpus(*(f"{i:{1000 if i % 10 else 9000}}" for i in range(2000)))
    labels_df = table("doc_id long, grade int", [(i, 1) for i in range(2000)])
    sample = labelled_sample(
        documents_df, labels_df, "grade", SampleSize(n_texts=10_000, n_bytes=128_000)
    ).collect()
    assert [len(row.text) for row in sample] == [1000] * 128


def test_deduplicates_identical_texts_with_different_ids(corpus, table):
    labels_df = table("doc_id long, grade int", [(i, 1) for i in range(50)])
    assert (
        labelled_sample(
            corpus(*["same"] * 50), labels_df, "grade", SampleSize(640, 1 << 20)
        ).count()
        == 1
    )


def test_rejects_too_many_labels(corpus, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_LABELS", 2)
    with pytest.raises(ValueError, match="doc_id"):
        bounded_sample(corpus("a", "b", "c"), "doc_id", SampleSize(10, 10))
