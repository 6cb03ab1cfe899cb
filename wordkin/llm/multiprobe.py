"""P-stable locality-sensitive hashing (Datar et al., 2004) with query-directed multi-probing (Lv et al., 2007).

Each hash quantises a Gaussian projection into equal-width slots, and a table's bucket combines the slots of several
hashes. Vectors are normalised to unit length before hashing, so Euclidean and cosine nearest neighbours coincide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wordkin.llm.batches import find_sorted, flatten_lists, concat_ranges
from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_MAX_PROBES_PER_TABLE = 48
_QUERY_BATCH_SIZE = 64
_TUNING_QUERIES = 256
_WIDENING_FACTOR = 1.15


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to zero-padded rows. Each is scaled by a power of two, which is exact and prevents overflow."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


class HashFamily(NamedTuple):
    """LSH parameters: arrays indexed by table and hash, the slot `width`, and probes per query across all tables."""

    projections: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    width: float
    n_probes: int

    @classmethod
    def draw(
        cls, dimension: int, n_tables: int, n_hashes: int, seed: int
    ) -> HashFamily:
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_hashes)
        multipliers = rng.integers(np.iinfo(np.int64).max, size=shape) | 1
        n_probes = n_tables * _MAX_PROBES_PER_TABLE
        return cls(
            rng.standard_normal((dimension, *shape)),
            rng.random(shape),
            multipliers,
            1.0,
            n_probes,
        )

    def _locate(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's bucket per table and fractional offset per slot. A bucket id is linear in its slots."""
        projected = np.tensordot(matrix / lengths(matrix)[:, None], self.projections, 1)
        slots, fractions = np.divmod(projected / self.width + self.shifts, 1)
        return (slots.astype(np.int64) * self.multipliers).sum(axis=2) + np.arange(
            len(self.shifts)
        ), fractions

    def buckets(self, matrix: np.ndarray) -> np.ndarray:
        return self._locate(matrix)[0]

    def _probe(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's probe sequence, ordered by the sum of squared distances to the slot boundaries crossed.

        The higher this cost, the less likely a bucket is to contain a neighbour. The cost never decreases as hashes
        are perturbed one at a time, so pruning to the best partial perturbations is exact.
        """
        buckets, fractions = self._locate(matrix)
        buckets, costs = buckets[:, :, None], np.zeros((*buckets.shape, 1))
        for step, fraction in zip(
            self.multipliers.T[:, :, None], np.moveaxis(fractions, 2, 0)[:, :, :, None]
        ):
            buckets = np.concatenate([buckets, buckets - step, buckets + step], axis=2)
            costs = np.concatenate(
                [costs, costs + fraction**2, costs + (1 - fraction) ** 2], axis=2
            )
            if costs.shape[2] > _MAX_PROBES_PER_TABLE:
                best = np.argpartition(costs, _MAX_PROBES_PER_TABLE, axis=2)[
                    :, :, :_MAX_PROBES_PER_TABLE
                ]
                buckets = np.take_along_axis(buckets, best, 2)
                costs = np.take_along_axis(costs, best, 2)
        order = np.argsort(costs.reshape(len(matrix), -1), axis=1)[:, : self.n_probes]
        return np.take_along_axis(buckets.reshape(len(matrix), -1), order, 1)

    def probes(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the buckets to probe for each row across all tables, lowest cost first."""
        for start in range(0, len(matrix), _QUERY_BATCH_SIZE):
            yield from self._probe(matrix[start : start + _QUERY_BATCH_SIZE])

    def tuned(self, sample: np.ndarray, k: int, recall: float) -> HashFamily:
        """Return the family with the narrowest slots, then the fewest probes, that achieves `recall` on the sample.

        Neighbours in the full table are at least as close as those in a sample, so they are at least as easy to find.
        """
        k = min(k, len(sample) - 1)
        if k < 1:
            return self
        unit_vectors = sample / lengths(sample)[:, None]
        queries = unit_vectors[:_TUNING_QUERIES]
        cosines = queries @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        distances = np.sqrt(
            np.maximum(2 - 2 * np.take_along_axis(cosines, nearest, 1), 0)
        )
        family = self._replace(width=max(2 * float(np.quantile(distances, 0.9)), 0.01))
        while True:
            buckets = family.buckets(unit_vectors)
            probes_needed = []
            for probes, neighbours in zip(family.probes(queries), nearest):
                order = np.argsort(probes)
                indices, found = find_sorted(probes[order], buckets[neighbours])
                probes_needed.append(
                    np.where(found, order[indices], self.n_probes).min(axis=1) + 1
                )
            n_probes = int(np.quantile(probes_needed, recall, method="higher"))
            if n_probes <= self.n_probes:
                return family._replace(n_probes=max(n_probes, len(self.shifts)))
            family = family._replace(width=family.width * _WIDENING_FACTOR)


class HashTables:
    """The hash tables of one index shard, built from each row's buckets."""

    def __init__(self, buckets: np.ndarray):
        self._n_rows, n_tables = buckets.shape
        self._rows = np.argsort(buckets, axis=None) // n_tables
        self._buckets, self._sizes = np.unique(buckets, return_counts=True)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct indices of the rows in the probed buckets. Buckets are never truncated."""
        indices, found = find_sorted(self._buckets, probes)
        is_candidate = np.zeros(self._n_rows, bool)
        is_candidate[
            self._rows[
                concat_ranges(self._starts[indices[found]], self._sizes[indices[found]])
            ]
        ] = True
        return np.flatnonzero(is_candidate)
