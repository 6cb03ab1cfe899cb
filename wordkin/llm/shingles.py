"""Convert texts to sets of word shingles, each encoded as a 63-bit integer."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wordkin.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    row_offsets,
    split_words,
)
from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = 57
_LONGEST = 63


def compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle codes, and the per-text offsets into it.

    Only ASCII letters are lowercased. A text shorter than `n_words` words yields one shingle, or none if it has no
    words. Codes store the inverted byte length above the hash bits, so longer (usually rarer) shingles sort first.
    """
    words = split_words(pc.ascii_lower(texts))
    word_offsets = row_offsets(words.rows, len(texts))
    n = len(words.rows)
    words_remaining = word_offsets[1:][words.rows] - np.arange(n)
    hashes = np.pad(hash_strings(words.vocabulary)[words.codes], (0, n_words))
    lengths = np.pad(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes], (0, n_words)
    )
    combined = np.zeros(n, np.uint64)
    n_bytes = np.zeros(n, np.int64)
    for shift in range(n_words):
        in_bounds = words_remaining > shift
        combined = combined * _MULTIPLIER + hashes[shift : shift + n] * in_bounds
        n_bytes += lengths[shift : shift + n] * in_bounds
    codes = np.maximum(_LONGEST - n_bytes, 0) << _HASH_BITS | (
        combined >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)

    is_shingle_start = words_remaining >= n_words
    is_shingle_start[word_offsets[word_offsets < n]] = True
    codes = codes[is_shingle_start]
    offsets = lengths_to_offsets(is_shingle_start)[word_offsets]
    for start, stop in pairwise(offsets.tolist()):
        codes[start:stop].sort()
    is_first_occurrence = codes != np.roll(codes, 1)
    is_first_occurrence[offsets[offsets < len(codes)]] = True
    return codes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def compute_fingerprints(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit hash of each shingle set."""
    digests = [
        xxhash.xxh3_128_digest(codes[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    return pa.array(digests, pa.binary())
