from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.examples import make_edge_case_rows
from wordkin.llm import mixing, queries
from wordkin.llm.mixing import apply_schedule, schedule_mix, source_sizes
from wordkin.llm.pfair import pfair_slots, to_integer_shares

WEIGHTS = {"web": 0.5, "books": 0.3, "code": 0.2}


def max_share_deviation(order: list, weights: dict) -> float:
    """Return the maximum absolute lag between any source's actual and target counts over all prefixes of `order`."""
    virtual_time = np.arange(1, len(order) + 1) / sum(weights.values())
    lags = [
        np.cumsum([source == name for source in order]) - weight * virtual_time
        for name, weight in weights.items()
    ]
    return np.abs(lags).max()


@pytest.fixture
def documents(table):
    sources = ["web"] * 700 + ["books"] * 270 + ["code"] * 25 + ["spam"] * 5
    return table("doc_id long, source string", enumerate(sources))


def test_shares_and_schedule_match_hand_computed_example():
    assert to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_shares([1e9, 1]) == [10**9, 1]
    assert [source for _, source, _ in pfair_slots([5, 3, 2], 0, 10)] == [
        0,
        1,
        0,
        2,
        0,
        1,
        0,
        1,
        0,
        2,
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=12).filter(any))
def test_source_lag_stays_below_one_block(shares):
    order = [source for _, source, _ in pfair_slots(shares, 0, 2 * sum(shares))]
    assert max_share_deviation(order, dict(enumerate(shares))) < 1 - 1e-9


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 500), min_size=1, max_size=12).filter(
        any
    ),
    st.integers(0, 2000),
)
def test_slot_range_matches_slice_of_full_schedule(shares, start):
    assert (
        list(pfair_slots(shares, start, start + 300))
        == list(pfair_slots(shares, 0, start + 300))[start:]
    )


def test_irrational_weights_do_not_drift_after_trillion_blocks():
    weights = [size**0.5 for size in (70_000, 20_000, 9_000, 7_000, 300)]
    shares = [Fraction(weight) / sum(map(Fraction, weights)) for weight in weights]
    for slot, source, block in pfair_slots(
        to_integer_shares(weights), 10**12, 10**12 + 5000
    ):
        assert (
            abs(block - shares[source] * slot) < 1
            and abs(block + 1 - shares[source] * (slot + 1)) < 1
        )


def test_weighting_by_size_uses_each_document_once():
    sizes = [170_003, 90_001, 4_999, 7]
    slot_counts = Counter(
        source for _, source, _ in pfair_slots(to_integer_shares(sizes), 0, sum(sizes))
    )
    assert slot_counts == dict(enumerate(sizes))


def test_splits_heavily_upsampled_document_without_losing_epochs(
    table, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "EPOCHS_PER_LANE", 4)
    docs = table("doc_id long, source string", enumerate(["gem"] + ["web"] * 99))
    rows = schedule_mix(docs, {"gem": 1, "web": 1}).collect()
    assert sorted(row.epoch for row in rows if row.doc_id == 0) == list(range(50))
    assert Counter(row.position for row in rows) == Counter([*range(100), *[None] * 49])


@pytest.mark.parametrize("block_size", [1, 7])
def test_mix_upsamples_and_downsamples_to_match_weights(
    documents, as_if_large, block_size
):
    rows = schedule_mix(
        documents, {**WEIGHTS, "absent": 9}, block_size=block_size
    ).collect()
    scheduled = sorted(
        (row for row in rows if row.position is not None), key=lambda row: row.position
    )
    assert [row.position for row in scheduled] == list(range(1000))
    assert len({(row.slot, row.source) for row in scheduled}) == len(
        scheduled[::block_size]
    )
    assert (
        max_share_deviation([row.source for row in scheduled[::block_size]], WEIGHTS)
        < 1
    )
    assert {row.doc_id for row in rows} == set(range(1000))
    doc_counts = Counter(row.doc_id for row in scheduled)
    assert {doc_counts[i] for i in range(700)} == {0, 1} and {
        doc_counts[i] for i in range(700, 970)
    } == {1, 2}
    assert len({(row.doc_id, row.epoch) for row in scheduled}) == 1000


def test_order_depends_on_seed_not_partitioning(documents):
    def get_mixed_doc_ids(df, seed):
        schedule_df = schedule_mix(df, WEIGHTS, 200, repeat=False, seed=seed)
        return [row.doc_id for row in apply_schedule(df, schedule_df).collect()]

    baseline_ids = get_mixed_doc_ids(documents, 0)
    assert len(baseline_ids) == len(set(baseline_ids)) == 100 + 60 + 25
    assert (
        baseline_ids
        == get_mixed_doc_ids(documents.repartition(5), 0)
        != get_mixed_doc_ids(documents, 1)
    )


def test_counts_all_sources_and_caps_large_sources(documents):
    sizes_df = source_sizes(documents)
    assert dict(sizes_df.collect()) == {"web": 700, "books": 270, "code": 25, "spam": 5}
    capped_df = mixing.capped_sizes(sizes_df, times_mean=1.5)
    assert dict(capped_df.collect()) == {
        "web": 375,
        "books": 270,
        "code": 25,
        "spam": 5,
    }


def test_slot_counts_are_exact_for_highly_skewed_sources():
    sizes = [2_500_000, 1]
    slot_counts = Counter(
        source for _, source, _ in pfair_slots(to_integer_shares(sizes), 0, sum(sizes))
    )
    assert slot_counts == dict(enumerate(sizes))


def test_mix_maintains_target_shares_with_many_sources(spark, table, tmp_path):
    sizes = {f"s{i}": 8 + i % 7 for i in range(1300)} | {None: 40, "": 7, "web": 900}
    table(
        "doc_id long, source string", enumerate(Counter(sizes).elements())
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    scheduled = sorted(
        (row for row in rows if row.position is not None), key=lambda row: row.position
    )
    assert (
        [row.position for row in scheduled]
        == sorted({row.doc_id for row in rows})
        == list(range(sum(sizes.values())))
    )
    assert len({(row.doc_id, row.epoch) for row in scheduled}) == len(scheduled)
    weights = {name: size**0.5 for name, size in sizes.items()}
    assert max_share_deviation([row.source for row in scheduled[::4]], weights) < 1


def test_mix_preserves_edge_case_rows(odd_documents):
    sizes = Counter(
        source for _, source in {(row[0], row[3]) for row in make_edge_case_rows()}
    )
    mixed_df = apply_schedule(odd_documents, schedule_mix(odd_documents, sizes))
    assert mixed_df.columns == odd_documents.columns
    assert Counter(row[:5] for row in mixed_df.collect()) == Counter(
        make_edge_case_rows()
    )


def test_handles_empty_input_and_rejects_invalid_weights(no_documents, documents):
    assert (
        apply_schedule(
            no_documents, schedule_mix(no_documents, source_sizes(no_documents))
        ).collect()
        == []
    )
    for weights in ({"web": -1}, {"web": float("nan")}, {"absent": 1}):
        with pytest.raises(ValueError):
            schedule_mix(documents, weights)


def test_mix_maintains_target_shares_on_sample_documents(
    spark, sample_tables, sample_rows
):
    sizes = Counter(row["source"] for row in sample_rows("documents"))
    scheduled = (
        queries.source_mix(spark, sample_tables)
        .dropna(subset="position")
        .sort("position")
        .collect()
    )
    assert [row.position for row in scheduled] == list(range(sizes.total()))
    assert (
        max_share_deviation(
            [row.source for row in scheduled[::4]],
            {name: size**0.5 for name, size in sizes.items()},
        )
        < 1
    )
