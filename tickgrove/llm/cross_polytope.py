"""Multiprobe cross-polytope LSH for cosine similarity (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each polytope hashes a vector to the nearest signed axis after a pseudo-random rotation. A hash table combines several
polytope hashes into a bucket id, and each vector *probes* its closest buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# A full polytope has this many axes and twice as many vertices. Shorter vectors are zero-padded.
AXES = 64

_TRIAL_PAIRS = 4_000


@dataclass(frozen=True)
class HashFamily:
    """A family of ``tables`` independent hash functions, each combining polytopes with the dimensions in ``axes``."""

    axes: tuple[int, ...]
    tables: int
    probes: int
    seed: int

    @classmethod
    def sized(
        cls, num_buckets: float, probes: int, cosine: float, recall: float, seed: int
    ) -> HashFamily:
        """Create a family with about ``num_buckets`` per table and enough tables to reach ``recall`` at ``cosine``.

        After a random rotation, the collision probability depends only on the angle between two vectors, so the
        per-table estimate from Gaussian pairs holds for any data. More similar pairs have higher recall.
        """
        bits = math.ceil(math.log2(max(num_buckets, 2 * AXES)))
        polytope_bits = AXES.bit_length()
        axes = tuple(
            2 ** (min(polytope_bits, bits - used_bits) - 1)
            for used_bits in range(0, bits, polytope_bits)
        )
        left, noise = np.random.default_rng(seed).standard_normal(
            (2, sum(axes), _TRIAL_PAIRS)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        probe_buckets = (
            _select_probe_buckets(np.split(side, np.cumsum(axes)[:-1]), probes)
            for side in (left, right)
        )
        miss_rate = (np.count_nonzero(~probes_collide(*probe_buckets)) + 1) / (
            _TRIAL_PAIRS + 2
        )
        return cls(
            axes, math.ceil(math.log(1 - recall) / math.log(miss_rate)), probes, seed
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each row of ``vectors`` and each table, primary bucket first."""
        columns = np.zeros(
            (max(AXES, 1 << (vectors.shape[1] - 1).bit_length()), len(vectors)),
            np.float32,
        )
        columns[: vectors.shape[1]] = vectors.T
        table_buckets = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table])
            table_buckets.append(
                _select_probe_buckets(
                    (apply_random_rotation(columns, rng)[:axes] for axes in self.axes),
                    self.probes,
                )
            )
        return np.stack(table_buckets, axis=1)


def probes_collide(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether either vector probes the other's primary bucket, given their probes along the last axis."""
    return (left[..., :1] == right).any(axis=-1) | (right[..., :1] == left).any(axis=-1)


def apply_random_rotation(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply three rounds of random sign flips and fast Hadamard transforms. Column length must be a power of two."""
    dim = len(columns)
    for _ in range(3):
        columns = columns * (rng.choice([-1, 1], (dim, 1)) / math.sqrt(dim)).astype(
            columns.dtype
        )
        for level in range(dim.bit_length() - 1):
            low, high = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
            low[:], high[:] = low + high, low - high
    return columns


def _select_probe_buckets(polytopes: Iterable[np.ndarray], probes: int) -> np.ndarray:
    """Return the ``probes`` lowest-cost buckets, each a combination of one vertex per polytope.

    A vertex's cost is the squared difference between its score and that of the nearest vertex.
    """
    buckets = np.zeros((1, 1), np.int64)
    costs = np.zeros((1, 1))
    for coordinates in polytopes:
        scores = np.hstack([coordinates.T, -coordinates.T])
        rows = np.arange(len(scores))
        max_scores = scores.max(axis=1)
        candidates = []
        for _ in range(min(probes, scores.shape[1])):
            vertex = scores.argmax(axis=1)
            cost = (max_scores - scores[rows, vertex]) ** 2
            candidates.append(
                (buckets * scores.shape[1] + vertex[:, None], costs + cost[:, None])
            )
            scores[rows, vertex] = -np.inf
        buckets, costs = map(np.hstack, zip(*candidates))
        best = np.argsort(costs, axis=1, kind="stable")[:, :probes]
        buckets = np.take_along_axis(buckets, best, 1)
        costs = np.take_along_axis(costs, best, 1)
    return buckets
