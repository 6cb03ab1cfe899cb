"""Extract candidate entity tokens from texts and build the graph for a skip-chain model.

A token is a run of letters and digits, optionally joined by single punctuation characters such as `.`, `@` and `-`.
Plain lowercase words are candidates only if they follow `=`, fall within a cue span, or match another candidate
in the same text. The rest are always treated as non-entities and only provide context.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordkin.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)
from wordkin.llm.personal_patterns import CUE_PATTERNS, match_patterns
from wordkin.llm.skip_chain import N_FEATURES, Edges, Graph
from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Bit flags for byte classes. A token's shape is the bitwise OR of its bytes' flags.
_LOWER, _UPPER, _DIGIT, _NON_ASCII, _NOT_HEX, _AT, _DOT, _DASH = (
    1 << bit for bit in range(8)
)
_BYTE_CLASS_MEMBERS = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _NON_ASCII: bytes(range(0x80, 0x100)),
    _NOT_HEX: "".join(set(string.ascii_letters) - set(string.hexdigits)).encode(),
    _AT: b"@",
    _DOT: b".",
    _DASH: b"-_+%",
}
_BYTE_CLASSES = np.array(
    [
        sum(bit for bit, members in _BYTE_CLASS_MEMBERS.items() if byte in members)
        for byte in range(256)
    ],
    np.uint8,
)
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT | _NON_ASCII

# Shorter numbers, such as the 1 in a dialling code, repeat by chance, so they are not linked by skip edges.
_MIN_NUMBER_BYTES = 4
_PREFILTER_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWERCASE_MASK = np.uint64(0x2020202020202020)
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Mentions(NamedTuple):
    """The graph, each node's row index and span, and each text's start. Offsets are code points from the batch start."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    graph: Graph


def _combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    combined = np.zeros(1, np.uint64)
    for part in parts:
        combined = (
            combined ^ combined >> np.uint64(29) ^ np.asarray(part).astype(np.uint64)
        ) * _MULTIPLIER
    return combined


def _token_bounds(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_token = (classes & _ALPHANUMERIC) != 0
    in_token[1:-1] |= (classes[1:-1] != 0) & in_token[:-2] & in_token[2:]
    boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def _hash_tokens(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Hash each token with its row index, ignoring ASCII case and punctuation, so mentions within a text match."""
    token_bytes = data[concat_ranges(starts, ends - starts)]
    is_alnum = (_BYTE_CLASSES[token_bytes] & _ALPHANUMERIC) != 0
    offsets = lengths_to_offsets(is_alnum)[lengths_to_offsets(ends - starts)]
    byte_hashes = _combine_hashes(
        concat_ranges(np.ones(len(starts), np.int64), np.diff(offsets)),
        token_bytes[is_alnum] | 0x20,
        0,
    )
    return _combine_hashes(np.add.reduceat(byte_hashes, offsets[:-1]), rows)


def _expand_to_all_mentions(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rows: np.ndarray,
    is_candidate: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and hashes of all mentions of the candidates. A first/last-byte prefilter rejects most tokens."""
    buckets = _combine_hashes(
        rows, data[starts] | 0x20, data[ends - 1] | 0x20
    ) >> np.uint64(64 - _PREFILTER_BITS)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[buckets[is_candidate]] = True
    hits = np.flatnonzero(prefilter[buckets])
    hashes = _hash_tokens(data, starts[hits], ends[hits], rows[hits])
    is_match = pc.is_in(
        pa.array(hashes), pa.array(hashes[is_candidate[hits]])
    ).to_numpy(zero_copy_only=False)
    return hits[is_match], hashes[is_match]


def _cue_byte_offsets(
    texts: pa.Array, text_starts: np.ndarray, continuations: np.ndarray
) -> np.ndarray:
    """Return the start and end offsets of the cue pattern spans, in bytes from the batch start."""
    matches = [
        (row, span.start, span.end)
        for row, spans in match_patterns(texts, CUE_PATTERNS).items()
        for span in spans
    ]
    rows, *bounds = np.array(matches, np.int64).reshape(-1, 3).T
    code_points = text_starts[rows] + bounds
    return code_points + np.searchsorted(
        continuations - np.arange(len(continuations)), code_points, "right"
    )


def _skip_edges(nodes: np.ndarray, keys: np.ndarray) -> Edges:
    """Connect each node to the next one with the same key, keeping the edge count linear in the number of mentions."""
    order = np.argsort(keys, kind="stable")
    repeat_indices = np.flatnonzero(keys[order[:-1]] == keys[order[1:]])
    return nodes[order[repeat_indices]], nodes[order[repeat_indices + 1]]


def find_mentions(texts: pa.Array) -> Mentions:
    data, text_offsets = text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    data = np.pad(data, (0, 8))
    classes = _BYTE_CLASSES.take(data)
    all_starts, all_ends = _token_bounds(classes)
    all_shapes = np.bitwise_or.reduceat(
        classes, np.column_stack([all_starts, all_ends]).ravel()
    )[::2]
    tokens_with_separators = to_binary_array(
        data, np.append(all_starts, len(data))
    ).view(pa.large_string())
    is_plain_word = pc.utf8_is_lower(tokens_with_separators).to_numpy(
        zero_copy_only=False
    ) & (all_shapes & (_DIGIT | _AT) == 0)
    all_rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(all_starts, text_offsets))
    )
    continuations = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    text_starts = to_code_point_offsets(text_offsets[:-1])
    cue_starts, cue_ends = _cue_byte_offsets(texts, text_starts, continuations)
    first_cue_tokens = np.searchsorted(all_ends, cue_starts, "right")
    is_candidate = ~is_plain_word | (data[all_starts - 1] == ord("="))
    is_candidate[
        concat_ranges(
            first_cue_tokens, np.searchsorted(all_starts, cue_ends) - first_cue_tokens
        )
    ] = True
    tokens, token_hashes = _expand_to_all_mentions(
        data, all_starts, all_ends, all_rows, is_candidate
    )

    starts = all_starts[tokens]
    ends = all_ends[tokens]
    rows = all_rows[tokens]
    prev_tokens = np.maximum(tokens - 1, 0)
    next_tokens = np.minimum(tokens + 1, len(all_starts) - 1)
    has_prev = (prev_tokens < tokens) & (all_starts[prev_tokens] >= text_offsets[rows])
    has_next = (next_tokens > tokens) & (
        all_starts[next_tokens] < text_offsets[rows + 1]
    )
    byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def get_prefix(token_indices: np.ndarray, n_bytes: int) -> np.ndarray:
        length = np.minimum(
            all_ends[token_indices] - all_starts[token_indices], n_bytes
        )
        return (
            byte_windows[all_starts[token_indices]] | _LOWERCASE_MASK
        ) & _PREFIX_MASKS[length]

    def get_separator(offsets: np.ndarray) -> np.ndarray:
        return data[offsets] * (
            (classes[offsets] & _ALPHANUMERIC == 0) & (offsets >= text_offsets[rows])
        )

    shape = _combine_hashes(all_shapes[tokens], classes[starts] & _UPPER)
    prev_prefix = get_prefix(prev_tokens, 8) * has_prev
    templates = [
        (shape,),
        (shape, np.minimum(ends - starts, 40)),
        (shape, get_separator(starts - 2), get_separator(starts - 1)),
        (shape, get_separator(ends)),
        (shape, all_shapes[prev_tokens] * has_prev),
        (shape, all_shapes[next_tokens] * has_next),
        (shape, prev_prefix),
        (prev_prefix, get_separator(starts - 1)),
        (get_prefix(tokens, 4),),
    ]
    feature_hashes = np.array(
        [
            _combine_hashes(template_id, *parts)
            for template_id, parts in enumerate(templates, 1)
        ]
    )
    features = ((feature_hashes >> np.uint64(32)) % N_FEATURES).astype(np.intp)
    adjacent = np.flatnonzero((np.diff(tokens) == 1) & (np.diff(rows) == 0))
    has_letters = all_shapes[tokens] & (_LOWER | _UPPER | _NON_ASCII) != 0
    skip_edge_nodes = np.flatnonzero(has_letters | (ends - starts >= _MIN_NUMBER_BYTES))
    graph = Graph(
        features,
        (adjacent, adjacent + 1),
        _skip_edges(skip_edge_nodes, token_hashes[skip_edge_nodes]),
    )
    return Mentions(
        rows,
        to_code_point_offsets(starts),
        to_code_point_offsets(ends),
        text_starts,
        graph,
    )
