"""Multi-probe locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Each hash table randomly projects a vector onto a few eight-dimensional blocks, shifts them and
quantizes each to its nearest E8 point (Conway and Sloane, "Fast Quantizing and Decoding Algorithms
for Lattice Quantizers and Codes", 1982). Together, these points identify a cell. A vector also probes
the neighbouring cells across its nearest boundaries, which lie along the lattice's 240 shortest
vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import product

import numpy as np

from opslake.llm.words import mix64

# E8 roots: vectors of squared norm 2 with integer coordinates, or half-integers with an even sum.
ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if point.count(0) == 6]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)

# Standard deviation, per lattice coordinate, of the difference between two vectors at the threshold.
_SPREAD = 0.15
_TRIALS = 4000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each of ``points``. The last axis holds the eight coordinates."""
    integer_points = _nearest_even_sum_points(points)
    half_integer_points = _nearest_even_sum_points(points - 0.5) + 0.5
    sq_distances = [
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integer_points, half_integer_points)
    ]
    return np.where(
        sq_distances[0] <= sq_distances[1], integer_points, half_integer_points
    )


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    """Round each point. If its sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(axis=-1, keepdims=True) == np.arange(8)
    parity = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + is_max_error * parity * np.where(error < 0, -1, 1)


@dataclass(frozen=True)
class LatticeIndex:
    """An LSH index of ``tables`` hash tables, each with ``blocks`` lattices and ``probes`` probes."""

    scale: float
    blocks: int
    probes: int
    tables: int
    seed: int

    @classmethod
    def for_cosine(
        cls, cosine: float, recall: float, blocks: int, probes: int = 4, seed: int = 0
    ) -> LatticeIndex:
        """Build an index with enough tables for a pair at ``cosine`` to collide with probability ``recall``.

        Under Gaussian projections the collision probability depends only on the pair's distance, so
        a Monte Carlo estimate from random offsets holds for any dataset.
        """
        scale = _SPREAD / math.sqrt(max(2 - 2 * cosine, 1e-6))
        single_table = cls(scale, blocks, probes, 1, seed)
        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (_TRIALS * blocks, 1, blocks, 8))
        perturbed = points + rng.normal(0, _SPREAD, points.shape)
        n_collisions = single_table.first_shared(
            single_table._cells(points), single_table._cells(perturbed)
        )[1].sum()
        collision_prob = (n_collisions - 2 * math.sqrt(n_collisions)) / len(points)
        if collision_prob <= 0:
            raise ValueError(
                f"Similar vectors hardly ever share a cell of {blocks} blocks."
            )
        return replace(
            single_table,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hashes of the cells each vector probes, with shape (vectors, tables, probes)."""
        directions, shifts = _random_projection(
            unit_vectors.shape[1], self.tables * self.blocks * 8, self.seed
        )
        # Unlike a BLAS product, einsum rounds a vector's result identically in every batch.
        points = self.scale * np.einsum("nd,kd->nk", unit_vectors, directions) + shifts
        return self._cells(points.reshape(-1, self.tables, self.blocks, 8))

    def first_shared(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For paired :meth:`cells` results, return the minimum shared hash and whether one exists."""
        is_shared = (left[..., :, None] == right[..., None, :]).any(axis=-1)
        min_shared = left.min(
            axis=(1, 2), where=is_shared, initial=np.iinfo(left.dtype).max
        )
        return min_shared, is_shared.any(axis=(1, 2))

    def _cells(self, points: np.ndarray) -> np.ndarray:
        """Hash the cell containing each point and its nearest neighbouring cells.

        Before mixing, the hash is linear in the lattice point, so moving to a neighbour adds a constant.
        """
        weights = mix64(np.arange(1, 8 * self.blocks + 1, dtype=np.uint64)).view(
            np.int64
        )
        weights = weights.reshape(self.blocks, 8)
        hash_deltas = (weights @ (2 * ROOTS.T).astype(np.int64)).ravel()
        nearest = nearest_points(points)
        base_hashes = ((2 * nearest).astype(np.int64) * weights).sum(axis=(2, 3))
        # Quantize the residuals so the dot products are exact regardless of summation order.
        residual = np.rint((points - nearest).reshape(-1, 8) * 4096).astype(np.float32)
        probe_scores = (residual @ ROOTS.T.astype(np.float32)).reshape(
            base_hashes.size, -1
        )
        cells = [base_hashes]
        for _ in range(self.probes - 1):
            best_probe = probe_scores.argmax(axis=1)
            probe_scores[np.arange(base_hashes.size), best_probe] = -np.inf
            cells.append(
                base_hashes + hash_deltas[best_probe].reshape(base_hashes.shape)
            )
        return mix64(np.stack(cells, axis=2).view(np.uint64)).view(np.int64)


@lru_cache(8)
def _random_projection(
    dimensions: int, outputs: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([seed, dimensions])
    return rng.normal(size=(outputs, dimensions)), rng.uniform(0, 2, outputs)
