"""Byte-level byte-pair encoding (BPE) and decoding using a token rank file."""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wordkin.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    find_sorted,
    flatten_lists,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    row_offsets,
    text_bytes,
    with_text_columns,
)
from wordkin.llm.pretokenizer import Pretokenizer
from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

CACHE_BYTES = 3 << 20

_LONG_PIECE_THRESHOLD = 48
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary of byte tokens. A token's id is its rank, and the lowest-ranked merge is applied first."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(ranks) < len(tokens) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError("tokens must be distinct and include every single byte")
        self.tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([(-1, _NO_MERGE), *merges]).T.copy()
        self._byte_merges = self._merge_of(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a file on the submitting machine, with one base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranked_tokens = sorted((int(rank), b64decode(token)) for token, rank in lines)
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"the ranks in {path} must count up from 0")
        return cls([token for _, token in ranked_tokens])

    @cached_property
    def _merges(self) -> dict[int, int]:
        """The merge table as a dict. Built lazily, as it is much larger than the arrays and only long pieces need it."""
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices, found = find_sorted(self._pairs, left.astype(np.int64) << 32 | right)
        return np.where(found, self._merged[indices], _NO_MERGE)

    def _merge_short(self, pieces: pa.Array) -> pa.Array:
        """Apply vectorized BPE to short pieces. Each pass applies the lowest-ranked merge in every unfinished piece."""
        data, offsets = text_bytes(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        rows = np.arange(len(pieces))
        merges = self._byte_merges[data.astype(np.intp) << 8 | np.roll(data, -1)]
        finished_ids = [ids[:0]]
        finished_rows = [rows[:0]]
        while len(rows):
            offsets = lengths_to_offsets(lengths)
            merges[offsets[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                merges << 32 | np.arange(len(ids)), offsets[:-1]
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            finished_ids.append(ids[~keep_mask])
            finished_rows.append(np.repeat(rows[~has_merge], lengths[~has_merge]))

            positions = best_merges[has_merge] & 0xFFFFFFFF
            ids[positions], keep_mask[positions + 1] = merges[positions], False
            ids = ids[keep_mask]
            merges = merges[keep_mask]
            lengths = lengths[has_merge] - 1
            rows = rows[has_merge]
            positions += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            changed = np.concatenate([positions - 1, positions])
            merges[changed] = self._merge_of(
                ids[changed], ids.take(changed + 1, mode="wrap")
            )
        rows = np.concatenate(finished_rows)
        order = np.argsort(rows, kind="stable")
        return to_list_array(
            row_offsets(rows[order], len(pieces)), np.concatenate(finished_ids)[order]
        )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE to one long piece in O(n log n) time, using a heap over a linked list."""
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def get_merge_rank(pos: int) -> int | None:
            if ids[pos] is None or ids[next_pos[pos]] is None:
                return None
            return self._merges.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(len(piece))
            if (rank := get_merge_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_merge_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = rank, None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_merge_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [token for token in ids if token is not None]

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Apply BPE merges to each non-empty piece and return its token ids. Ties go to the leftmost pair."""
        is_long = pc.binary_length(pieces).to_numpy() > _LONG_PIECE_THRESHOLD
        long_ids = pa.array(
            map(self._merge_long, pieces.filter(is_long).to_pylist()),
            pa.list_(pa.int32()),
        )
        all_ids = pa.concat_arrays(
            [self._merge_short(pieces.filter(~is_long)), long_ids]
        )
        return all_ids.take(np.argsort(np.argsort(is_long, kind="stable")))

    def token_offsets(self, token_ids: pa.Array) -> pa.Array:
        """Return each token's starting byte offset in the decoded text, for each list of ids."""
        ids, offsets = flatten_lists(token_ids)
        starts = lengths_to_offsets(pc.binary_length(self.tokens).to_numpy()[ids])
        return to_list_array(
            offsets,
            (starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))).astype(
                np.int32
            ),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. A null list is treated as empty; a null or unknown id raises `ValueError`."""
        ids, offsets = flatten_lists(token_ids)
        if not ((ids >= 0) & (ids < len(self.tokens))).all():
            raise ValueError("a token id is null or outside the vocabulary")
        data, token_offsets = text_bytes(self.tokens.take(ids))
        return to_binary_array(data, token_offsets[offsets]).cast(pa.binary())


class Encoder:
    """Encodes batches of texts within one task, caching the token ids of up to `CACHE_BYTES` of pieces.

    The cache is seeded with the vocabulary, so a piece that is already a token skips merging. Frequent pieces
    tend to appear early, so a full cache stops growing and nothing is evicted.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pretokenizer = Pretokenizer()
        n_tokens = len(vocabulary.tokens)
        self._pieces = vocabulary.tokens
        self._piece_ids = to_list_array(
            np.arange(n_tokens + 1), np.arange(n_tokens, dtype=np.int32)
        )

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the pieces and each piece's offset into them."""
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        piece_ids = pa.concat_arrays(
            [self._piece_ids, self._vocabulary.merge(encoded.dictionary[n_cached:])]
        )
        if encoded.dictionary.nbytes <= CACHE_BYTES:
            self._pieces, self._piece_ids = encoded.dictionary, piece_ids
        piece_indices = encoded.indices.to_numpy()[n_cached:]
        ids, offsets = flatten_lists(piece_ids)
        lengths = np.diff(offsets)[piece_indices]
        return ids[concat_ranges(offsets[piece_indices], lengths)], lengths_to_offsets(
            lengths
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = text_bytes(texts)
        piece_offsets = self._pretokenizer.piece_offsets(data, text_offsets)
        ids, id_offsets = self._look_up(to_binary_array(data, piece_offsets))
        return to_list_array(
            id_offsets[np.searchsorted(piece_offsets, text_offsets)], ids
        )

    def encode_checked(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode(texts)
        if not self._vocabulary.decode(token_ids).equals(texts.cast(pa.binary())):
            raise RuntimeError("token ids do not decode to their text")
        return token_ids

    def encode_with_offsets(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode(texts)
        return to_struct_array(
            token_ids=token_ids, token_offsets=self._vocabulary.token_offsets(token_ids)
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Tokenize `text` into `token_ids`, without truncation or special tokens. `verify` enables a round-trip check.

    Null or empty text produces no tokens. Duplicate rows are preserved, empty input gives empty output, and an
    existing `token_ids` column is replaced.
    """
    encoder = Encoder(vocabulary)
    encode_fn = encoder.encode_checked if verify else encoder.encode
    return documents.withColumn(
        "token_ids", apply_text_udf(documents, encode_fn, "array<int>")
    )


def encode_with_offsets(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize like `encode` and also add `token_offsets`, each token's starting byte offset in the text."""
    schema = "token_ids array<int>, token_offsets array<int>"
    return with_text_columns(documents, Encoder(vocabulary).encode_with_offsets, schema)


def decode(tokenized: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded`, the bytes of each row's `token_ids`. They are valid UTF-8 unless the ids split a character."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    return tokenized.withColumn(
        "decoded", arrow_udf(decode_batches, "binary")("token_ids")
    )
