import sys
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.examples import make_edge_case_rows
from wordkin.llm import bpe, queries
from wordkin.llm.batches import to_binary_array, text_bytes
from wordkin.llm.pretokenizer import Pretokenizer

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TRICKY_TEXTS = st.lists(
    st.text("''  \n\t\xa0\x1cstrevmldS1²!é語🙂́", max_size=24), max_size=4
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def expected(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@settings(max_examples=2000, deadline=None, database=None)
@given(TRICKY_TEXTS)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    pieces = to_binary_array(
        data, pretokenizer.piece_offsets(data, offsets)
    ).to_pylist()
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    TRICKY_TEXTS
    | st.lists(st.text(max_size=80) | st.text("ab=", max_size=200), max_size=4)
)
def test_token_ids_match_tiktoken(encoder, expected, texts):
    assert encoder.encode_checked(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected, texts)
    )


def test_character_classes_match_tiktoken_for_all_code_points(pretokenizer):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for prefix, class_pattern in (("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")):
        matcher = tiktoken.Encoding(
            "class",
            pat_str=class_pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        data, offsets = text_bytes(
            pa.array([prefix + character for character in characters])
        )
        is_single_piece = (
            np.diff(np.searchsorted(pretokenizer.piece_offsets(data, offsets), offsets))
            == 1
        )
        matched_chars = "".join(characters[i] for i in np.flatnonzero(is_single_piece))
        assert matched_chars == matcher.decode(
            matcher.encode_ordinary("".join(characters))
        )


def test_merge_matches_hand_computed_example():
    vocabulary = bpe.Vocabulary(
        [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"aa", b"abc"]
    )
    pieces = pa.array([b"abc", b"aaa", b"abab", b"abc" * 20, b"x"], pa.large_binary())
    assert vocabulary.merge(pieces).to_pylist() == [
        [259],
        [258, 97],
        [257, 257],
        [259] * 20,
        [120],
    ]
    with pytest.raises(ValueError):
        bpe.Vocabulary([b"a"])


def test_edge_case_rows_round_trip_with_offsets(odd_documents, vocabulary, expected):
    rows = bpe.decode(
        bpe.encode_with_offsets(odd_documents, vocabulary), vocabulary
    ).collect()
    tokens = vocabulary.tokens.to_pylist()
    assert Counter(row[:5] for row in rows) == Counter(make_edge_case_rows())
    for row in rows:
        raw_bytes = (row.text or "").encode()
        assert row.token_ids == expected(row.text or "") and row.decoded == raw_bytes
        token_slices = [
            raw_bytes[start:end]
            for start, end in zip(row.token_offsets, [*row.token_offsets[1:], None])
        ]
        assert token_slices == [tokens[token_id] for token_id in row.token_ids]


def test_encodes_special_tokens_as_plain_text_and_handles_empty_input(
    corpus, no_documents, vocabulary, expected
):
    assert bpe.encode(
        corpus("<|endoftext|>"), vocabulary
    ).first().token_ids == expected("<|endoftext|>")
    assert bpe.encode(no_documents, vocabulary, verify=True).collect() == []


def test_replaces_invalid_utf8_bytes(spark, vocabulary, expected):
    # Deliberately malformed: 0xFF is not valid UTF-8.
    malformed_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert bpe.encode(malformed_df, vocabulary).select("token_ids").first()[
        0
    ] == expected("a\ufffdb")


@pytest.mark.parametrize("bad", [-1, 10**6, None])
def test_decode_rejects_unknown_token_ids(vocabulary, bad):
    with pytest.raises(ValueError):
        vocabulary.decode(pa.array([None, [1, bad]], pa.list_(pa.int32())))


def test_token_digests_match_tiktoken_on_sample_documents(
    spark, sample_tables, sample_rows, expected
):
    def compute_digests(text: str) -> tuple:
        token_ids = np.array(expected(text), "<u4")
        return (
            len(token_ids),
            sha256(token_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected_rows = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in sample_rows("documents")
    ]
    assert sorted(queries.token_digests(spark, sample_tables).collect()) == sorted(
        expected_rows
    )
