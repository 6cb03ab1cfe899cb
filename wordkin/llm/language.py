"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language whose
tree encodes it in the fewest bits. Escapes follow method C with exclusion (Moffat, "Implementing the PPM
Data Compression Scheme", 1990). The model is static: counts are not updated while a text is encoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.llm.batches import (
    to_struct_array,
    find_sorted,
    apply_text_udf,
    text_bytes,
    iter_text_slices,
    with_text_columns,
)
from wordkin.llm.sampling import SampleSize, bounded_sample
from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

UNDETERMINED = "und"
MAX_ORDER = 6
SAMPLE_PER_LANGUAGE = SampleSize(n_texts=4096, n_bytes=8 << 20)

# An n-gram is packed into an integer, with its last byte in the low bits. A symbol is a byte or the start-of-text marker.
_SYMBOL_BITS = 9
_TEXT_START = 256
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def _last_symbols(ngrams: np.ndarray, n_symbols: int) -> np.ndarray:
    return ngrams & ((1 << _SYMBOL_BITS * n_symbols) - 1)


def _extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in the texts and the index of the n-gram ending at each byte."""
    starts = offsets[offsets < len(data)]
    ngrams = data.astype(np.int64)
    prev_symbols = data.astype(np.uint16)
    for distance in range(1, order + 1):
        prev_symbols = np.roll(prev_symbols, 1)
        prev_symbols[starts] = _TEXT_START
        ngrams |= np.left_shift(prev_symbols, _SYMBOL_BITS * distance, dtype=np.int64)
    encoded = pa.array(ngrams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                ngrams, ngram_indices = _extract_ngrams(*text_bytes(texts), order)
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams,
                    np.bincount(ngram_indices),
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])


class _ContextLevel(NamedTuple):
    """Statistics for the contexts of one length and the n-grams that extend them by a byte, both sorted ascending."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total count, in the next shorter context, of the bytes seen in each context. Excluded after an escape.
    exclusions: np.ndarray


class ContextTree:
    """A static PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(self, full_ngrams: np.ndarray, full_counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            ngrams, ngram_indices = np.unique(
                _last_symbols(full_ngrams, length + 1), return_inverse=True
            )
            counts = np.bincount(ngram_indices, full_counts)
            contexts, context_indices = np.unique(
                ngrams >> _SYMBOL_BITS, return_inverse=True
            )
            backoff_counts = np.zeros(len(ngrams))
            if self._levels:
                backoff_level = self._levels[-1]
                backoff_counts = backoff_level.counts[
                    np.searchsorted(backoff_level.grams, _last_symbols(ngrams, length))
                ]
            context_stats = (
                np.bincount(context_indices, weights)
                for weights in (counts, None, backoff_counts)
            )
            self._levels.append(_ContextLevel(ngrams, counts, contexts, *context_stats))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, escaping to shorter contexts until the byte is found."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_symbols(ngrams[pending], length + 1)
            context_indices, has_context = find_sorted(
                level.contexts, suffixes >> _SYMBOL_BITS
            )
            ngram_indices, has_ngram = find_sorted(level.grams, suffixes)
            mass = (
                level.totals[context_indices]
                - excluded
                + level.escapes[context_indices]
            )
            bits[pending] += has_context * np.log2(
                mass
                / np.where(
                    has_ngram,
                    level.counts[ngram_indices],
                    level.escapes[context_indices],
                )
            )
            pending = pending[~has_ngram]
            excluded = (has_context * level.exclusions[context_indices])[~has_ngram]
        bits[pending] += np.log2(max(256 - len(self._levels[0].grams), 1))
        return bits


class LanguageModel(NamedTuple):
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text under each language's tree."""
        data, offsets = text_bytes(texts)
        ngrams, ngram_indices = _extract_ngrams(data, offsets, self.order)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        lengths = np.zeros((len(texts), len(self.trees)))
        for lang_index, tree in enumerate(self.trees.values()):
            lengths[non_empty_rows, lang_index] = np.add.reduceat(
                tree.bits(ngrams)[ngram_indices], offsets[non_empty_rows]
            )
        return lengths

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self.trees, UNDETERMINED])
        label_indices = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if self.trees:
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            lengths = self.code_lengths(texts)[has_letters]
            min_lengths = lengths.min(axis=1)
            label_indices[has_letters] = lengths.argmin(axis=1)
            score[has_letters] = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
            bits_per_byte[has_letters] = (
                min_lengths / pc.binary_length(texts).to_numpy()[has_letters]
            )
        return to_struct_array(
            lang_pred=labels.take(label_indices),
            score=score,
            bits_per_byte=pa.array(bits_per_byte, mask=np.isnan(bits_per_byte)),
        )


def fit_languages(
    examples: DataFrame, order: int = 3, sample_size: SampleSize = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Fit a PPM model on the `text` of each `lang`, using contexts of up to `order` bytes.

    Rows with a null in either column are ignored. `sample_size` limits the training text per language, which
    bounds the size of the trees sent to every task.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    counts = (
        bounded_sample(examples.select("lang", "text"), "lang", sample_size)
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, n long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["n"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score` under a uniform prior, and its `bits_per_byte`.

    Only `text` is read, without truncation. If a text is null or has no letters, or the model has no languages,
    the result is `und` with a score of 0 and null `bits_per_byte`. Ties go to the language that sorts first.
    Duplicate rows are preserved, empty input gives empty output, and existing output columns are replaced.
    """
    return with_text_columns(documents, model.predict, _PREDICTION_SCHEMA)


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows, unchanged, whose text is confidently identified as one of the model's languages.

    A row is dropped if its text has no letters, no language reaches `min_score`, or the best language exceeds
    `max_bits_per_byte`. The default of 8 is the uncompressed size, which only unknown scripts and noise exceed.
    """
    prediction = apply_text_udf(documents, model.predict, _PREDICTION_SCHEMA)
    return documents.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )
