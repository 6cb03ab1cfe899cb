"""Helpers for running vectorised text functions on slices of Arrow batches inside Spark tasks.

Texts are never split across slices, so a task's working memory scales with `SLICE_BYTES` or its longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import StructType

from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

SLICE_BYTES = 1 << 20
# Lower than Spark's 64 MiB default because each task holds several times the batch size off-heap.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[pa.Array], pa.Array]


class Words(NamedTuple):
    """Dictionary-encoded tokens in text order: token `i` is `vocabulary[codes[i]]` and belongs to text `rows[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_offsets(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the offsets of each row's entries in an ascending array of row indices."""
    return np.searchsorted(row_indices, np.arange(n_rows + 1))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the ascending, non-empty `keys` for `values`, returning in-bounds indices and a match mask."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an array of numeric lists. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `SLICE_BYTES`, or a single oversized text. Nulls become empty strings."""
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1,
        )
        yield texts[start:stop]
        start = stop


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace: the space and the characters from tab to carriage return."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    rows = pc.list_parent_indices(token_lists).to_numpy()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word].astype(np.intp),
        rows[is_word],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def apply_text_udf(
    documents: DataFrame,
    fn: TextFunction,
    return_type: StructType | str,
    once: bool = False,
) -> Column:
    """Apply `fn` to slices of the `text` column as an Arrow UDF. Invalid UTF-8 is replaced with U+FFFD.

    `once` marks the UDF as nondeterministic, so the optimizer cannot inline it into a later filter and
    evaluate it twice. Sets the session's Arrow batch size to `BATCH_BYTES` if it is not already configured.
    """
    if documents.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        documents.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(fn, iter_text_slices(texts))
        pa.default_memory_pool().release_unused()

    apply.__name__ = getattr(fn, "__name__", apply.__name__)
    udf = arrow_udf(apply, return_type)
    return (udf.asNondeterministic() if once else udf)(make_valid_utf8("text"))


def with_text_columns(documents: DataFrame, fn: TextFunction, schema: str) -> DataFrame:
    """Apply `fn` to the `text` column and add each field of the resulting struct as a column."""
    struct_type = StructType.fromDDL(schema)
    temp_col = f"_{uuid4().hex}"
    result_df = documents.withColumn(
        temp_col, apply_text_udf(documents, fn, struct_type, once=True)
    )
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in struct_type.names}
    ).drop(temp_col)
