"""Locality-sensitive hashing of unit vectors using the Voronoi cells of the E8 lattice.

E8 is the set of 8-dimensional points whose coordinates are all integers or all half-integers and
have an even sum. Its cells are much closer to spherical than hypercubes, so they separate fewer
nearby pairs at the same volume (Jégou et al., 2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

from changeloom.llm.ragged import mix64, odd_constants


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each point. The last axis holds the eight coordinates."""
    ints = _nearest_even_sum(points)
    half_ints = _nearest_even_sum(points - 0.5) + 0.5
    errors = [
        ((points - candidate) ** 2).sum(axis=-1, keepdims=True)
        for candidate in (ints, half_ints)
    ]
    return np.where(errors[0] <= errors[1], ints, half_ints)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each coordinate. If the sum is odd, round the one with most error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(axis=-1, keepdims=True) == np.arange(8)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + is_odd * is_max_error * np.where(error < 0, -1, 1)


def _shortest_vectors() -> np.ndarray:
    points = np.array([*product([-1, 0, 1], repeat=8), *product([-0.5, 0.5], repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# The 240 offsets from a lattice point to the neighbors whose cells share a facet with its own.
NEIGHBOR_STEPS = _shortest_vectors()


@dataclass(frozen=True)
class LatticeTables:
    """Multi-probe LSH tables. Each table randomly projects a vector onto ``lattices`` times eight
    coordinates and divides by ``cell_width``. The vector is assigned to its own cell and to the
    ``probes`` neighboring cells with the nearest boundaries. The defaults target a cosine
    similarity of 0.98; for a lower threshold, scale ``cell_width`` in proportion to the angle.
    """

    tables: int = 16
    lattices: int = 3
    probes: int = 3
    cell_width: float = 1.5
    seed: int = 0

    @property
    def cells_each(self) -> int:
        return self.tables * (self.probes + 1)

    def cells_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row per unit vector with the keys of all cells it is assigned to."""
        shape = (self.tables, self.lattices, 8)
        projection = np.random.default_rng(self.seed).normal(
            size=(unit_vectors.shape[1], np.prod(shape))
        )
        points = (unit_vectors @ projection / self.cell_width).reshape(-1, *shape)
        centers = nearest_e8(points)

        # Keys are linear in the coordinates, so a neighbor's key differs by a constant offset.
        factors = odd_constants(np.prod(shape)).reshape(shape)
        base_keys = (_to_doubled_coordinates(centers) * factors).sum(
            axis=(2, 3)
        ) + mix64(factors[:, 0, 0])
        key_offsets = (factors @ _to_doubled_coordinates(NEIGHBOR_STEPS).T).reshape(
            1, self.tables, -1
        )
        scores = ((points - centers).reshape(-1, 8) @ NEIGHBOR_STEPS.T).reshape(
            *base_keys.shape, -1
        )
        keys = [base_keys]
        for _ in range(self.probes):
            nearest_facet = scores.argmax(axis=2, keepdims=True)
            keys.append(
                base_keys
                + np.take_along_axis(key_offsets, nearest_facet, axis=2)[..., 0]
            )
            np.put_along_axis(scores, nearest_facet, -np.inf, axis=2)
        return np.concatenate(keys, axis=1)


def _to_doubled_coordinates(lattice_points: np.ndarray) -> np.ndarray:
    return (2 * lattice_points).astype(np.int64).view(np.uint64)
