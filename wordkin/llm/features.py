"""Sparse document-level text features using feature hashing."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordkin.llm.batches import (
    Words,
    to_list_array,
    to_struct_array,
    hash_strings,
    row_offsets,
    split_words,
    text_bytes,
)
from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Models store only the hashes they use, so the hash space can be large enough to make collisions very rare.
_HASH_BITS = 40
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEM_LENGTHS = (3, 4, 5, 6)
_PUNCTUATION_BYTES = np.array(
    [byte * (chr(byte) in string.punctuation) for byte in range(256)], np.uint64
)

# A dictionary-encoded word feature: an array of feature codes, and an index into it for each word occurrence.
View = tuple[np.ndarray, np.ndarray]


def _normalize_vocabulary(words: Words) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))


def wording(words: Words) -> Iterator[View]:
    """Yield lexical features: each word, lowercased and trimmed of punctuation, plus prefixes to cover unseen inflections."""
    normalized = _normalize_vocabulary(words)
    for form in (
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in _STEM_LENGTHS),
    ):
        encoded = form.dictionary_encode()
        yield hash_strings(encoded.dictionary)[encoded.indices.to_numpy()], words.codes


def style(words: Words) -> Iterator[View]:
    """Yield style features: normalized word, casing, leading and trailing punctuation, and consecutive repetition."""
    yield hash_strings(_normalize_vocabulary(words)), words.codes
    case_checks = (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title)
    case_flags = sum(
        check(words.vocabulary).to_numpy(zero_copy_only=False) << bit
        for bit, check in enumerate(case_checks)
    )
    yield case_flags.astype(np.uint64), words.codes
    data, offsets = text_bytes(words.vocabulary)
    punctuation = _PUNCTUATION_BYTES[np.append(data, 0)]
    yield punctuation[offsets[:-1]], words.codes
    yield punctuation[offsets[1:] - 1], words.codes
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    yield np.arange(2, dtype=np.uint64), is_repeat.astype(np.intp)


class Features(NamedTuple):
    """A hashing vectorizer: `views` extracts the word features and `relative` selects their weighting.

    If `relative`, a feature's value is sqrt(count / number of words), which normalizes for text length.
    Otherwise it is 1 for a single occurrence and saturates toward 2, regardless of text length.
    """

    views: Callable[[Words], Iterator[View]]
    relative: bool

    def entries(
        self, texts: pa.Array, only: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, hash and value of each nonzero feature, sorted by row. `only` is an allowlist of hashes."""
        words, keys = split_words(texts), []
        for view_index, (codes, code_indices) in enumerate(self.views(words)):
            salted = (codes + np.uint64(view_index << 32)) * _MULTIPLIER
            hashes = (salted >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
            selected = slice(None)
            if only is not None:
                selected = pc.is_in(hashes, pa.array(only)).to_numpy(
                    zero_copy_only=False
                )[code_indices]
            keys.append(
                words.rows[selected] << _HASH_BITS | hashes[code_indices[selected]]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> _HASH_BITS
        values = (
            np.sqrt(counts / np.bincount(words.rows)[rows])
            if self.relative
            else 2 * counts / (counts + 1)
        )
        return rows, keys & ((1 << _HASH_BITS) - 1), values

    def vectors(self, texts: pa.Array) -> pa.Array:
        rows, hashes, values = self.entries(texts)
        return to_list_array(
            row_offsets(rows, len(texts)), to_struct_array(feature=hashes, value=values)
        )
