"""Task-local Jaccard similarity join, using a prefix tree of ordered sets that all probe sets traverse as a batch."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wordkin.llm.batches import flatten_lists, lengths_to_offsets
from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_ALL_BITS = (1 << 64) - 1


def _to_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each array of small integers as a bitset, stored as one row of 64-bit words."""
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    bitsets = np.zeros((len(sets), values.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (rows, values >> 6), np.uint64(1) << (values & 63).astype(np.uint64)
    )
    return bitsets


def _count_bits(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


class PrefixTree:
    """A path-compressed trie over the sets from index `first_stored` onward, which must be sorted lexicographically.

    Each node covers a range of those sets, and its edge holds their common prefix beyond the parent's.
    `paths` holds the ascending ranks of each set's elements, excluding elements that occur in no other set in the
    tile; `sizes` holds the full set sizes. Pairs whose `earlier_blocks` bitsets intersect are compared by another task.
    """

    def __init__(
        self,
        paths: list[np.ndarray],
        sizes: np.ndarray,
        earlier_blocks: np.ndarray,
        first_stored: int,
    ):
        self._paths = paths
        self._sizes = sizes
        self._settled = earlier_blocks
        self._first_stored = first_stored
        self._bits = _to_bitsets(paths)
        self._lengths = np.array([len(path) for path in paths])
        self._shared_with_next = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
        )

    def _along_edge(
        self, probes: np.ndarray, set_idx: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count each probe's elements that match an edge of set `set_idx`, and those consumed by traversing it."""
        path = self._paths[set_idx]
        min_rank = int(path[start - 1]) + 1 if start else 0
        max_rank = int(path[stop - 1])
        word_slice = slice(min_rank >> 6, (max_rank >> 6) + 1)
        consumed = self._bits[probes, word_slice]
        consumed[:, 0] &= np.uint64(_ALL_BITS << (min_rank & 63) & _ALL_BITS)
        consumed[:, -1] &= np.uint64(_ALL_BITS >> 63 - (max_rank & 63))
        return _count_bits(consumed & self._bits[set_idx, word_slice]), _count_bits(
            consumed
        )

    def links(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matched stored set with the lower-indexed probes whose similarity to it is at least `threshold`.

        A probe's overlap with an edge is computed once for the whole subtree. The probe is pruned from a subtree as
        soon as it cannot reach the threshold, even if the shorter of the two remaining suffixes matches entirely.
        """
        numerator, denominator = threshold.as_integer_ratio()
        stack = [
            (
                self._first_stored,
                len(self._paths),
                0,
                probes,
                np.zeros_like(probes),
                self._lengths[probes],
            )
        ]
        while stack:
            low, high, parent_depth, probes, overlap, remaining = stack.pop()
            prefix_lengths = self._shared_with_next[low : high - 1]
            depth = prefix_lengths.min(initial=self._lengths[low])
            if depth > parent_depth:
                matched, consumed = self._along_edge(probes, low, parent_depth, depth)
                overlap = overlap + matched
                remaining = remaining - consumed
            max_overlap = overlap + np.minimum(
                remaining, self._lengths[low:high].max() - depth
            )
            is_candidate = max_overlap * (denominator + numerator) >= numerator * (
                self._sizes[probes] + self._sizes[low:high].min()
            )
            is_candidate &= probes < high - 1
            is_candidate &= ~(
                self._settled[probes] & np.bitwise_and.reduce(self._settled[low:high])
            ).any(axis=1)
            if not is_candidate.any():
                continue
            if high - low == 1:
                yield low, probes[is_candidate]
                continue
            state = probes[is_candidate], overlap[is_candidate], remaining[is_candidate]
            children = pairwise(
                [low, *(low + 1 + np.flatnonzero(prefix_lengths == depth)), high]
            )
            stack.extend((*child, depth, *state) for child in children)


def _filter_and_split(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> list[np.ndarray]:
    return np.split(values[mask], lengths_to_offsets(mask)[offsets[1:-1]])


def _ranked_paths(tile: pa.Table) -> list[np.ndarray]:
    """Encode each set as dense ranks in global order (rarest first), dropping shingles that occur once in the tile."""
    codes, offsets = flatten_lists(tile["shingles"])
    _, first_indices, inverse, counts = np.unique(
        codes, return_index=True, return_inverse=True, return_counts=True
    )
    order = np.lexsort(
        [flatten_lists(tile["frequencies"])[0][first_indices], counts == 1]
    )
    return _filter_and_split(np.argsort(order)[inverse], offsets, counts[inverse] > 1)


def _earlier_blocks(tile: pa.Table, block: int) -> list[np.ndarray]:
    blocks, offsets = flatten_lists(tile["blocks"])
    return _filter_and_split(
        np.unique(blocks, return_inverse=True)[1], offsets, blocks < block
    )


def join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Join two chunks of a block, or self-join one, returning one row per matched `node` rather than per pair.

    `n_links` sums the `copies` of the node's matches, and `root` is the smallest node in its connected component
    within the tile. Sets that share several blocks are compared only in the first, to avoid double-counting links.
    Each input row's `shingles` must be sorted in the global order: by `frequencies`, then by code.
    """
    block, probe_chunk, stored_chunk = (
        tile[name][0].as_py() for name in ("block", "probing", "stored")
    )
    paths, chunks = _ranked_paths(tile), tile["chunk"].to_numpy()
    order = sorted(
        range(len(paths)), key=lambda i: (chunks[i], paths[i].astype(">u4").tobytes())
    )
    nodes, sizes, copies, chunks = (
        tile[name].to_numpy()[order] for name in ("node", "size", "copies", "chunk")
    )
    roots = nodes.copy()
    n_links = np.zeros_like(nodes)
    if len(nodes) > 1 and chunks[-1] == stored_chunk:
        earlier_blocks = _to_bitsets(_earlier_blocks(tile, block))[order]
        tree = PrefixTree(
            [paths[i] for i in order],
            sizes,
            earlier_blocks,
            np.searchsorted(chunks, stored_chunk),
        )
        for leaf, matches in tree.links(
            np.flatnonzero(chunks == probe_chunk), threshold
        ):
            n_links[leaf] += copies[matches].sum()
            n_links[matches] += copies[leaf]
            if (roots[matches] != roots[leaf]).any():
                roots_to_merge = np.unique(np.append(roots[matches], roots[leaf]))
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
