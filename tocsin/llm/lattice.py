"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice.

E8 is the set of 8-dimensional points whose coordinates are all integers or all half-integers and
have an even sum. Its Voronoi cells are the most spherical known in eight dimensions, so nearby
vectors fall into different cells less often than on a grid with the same cell volume.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

from tocsin.llm.batches import mix64

RANK = 8


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Decode the last axis to the closest lattice point (Conway and Sloane, 1982)."""
    integer = _nearest_even(points)
    half_integer = _nearest_even(points - 0.5) + 0.5
    errors = [
        np.square(points - p).sum(axis=-1, keepdims=True)
        for p in (integer, half_integer)
    ]
    return np.where(errors[0] <= errors[1], integer, half_integer)


def neighbour_steps() -> np.ndarray:
    """Return the 240 shortest lattice vectors, the offsets from a cell to its neighbours."""
    steps = np.array(
        [*product((-1, 0, 1), repeat=RANK), *product((-0.5, 0.5), repeat=RANK)]
    )
    return steps[(np.square(steps).sum(axis=1) == 2) & (steps.sum(axis=1) % 2 == 0)]


@dataclass(frozen=True)
class LatticeHash:
    """A multi-probe LSH family. Each table randomly projects into ``lattices`` copies of E8.

    A vector hashes to one home cell per table and probes the ``probes`` nearest neighbouring cells.
    ``spread`` is the projected distance, per coordinate and in lattice units, between two vectors
    at the cosine threshold. A lower spread improves recall; more lattices reduce random collisions.
    """

    tables: int = 10
    lattices: int = 2
    probes: int = 3
    spread: float = 0.15
    seed: int = 42


class CellFinder:
    """Computes :class:`LatticeHash` cell keys for a given dimension and cosine threshold."""

    def __init__(self, family: LatticeHash, dimension: int, threshold: float):
        rng = np.random.default_rng([family.seed, dimension])
        shape = (family.tables, family.lattices, RANK)
        scale = family.spread / np.sqrt(max(2 - 2 * threshold, 1e-12))
        self._probes = family.probes
        self._projection = rng.standard_normal((dimension, np.prod(shape))) * scale
        self._shift = rng.uniform(0, 2, shape)
        self._steps = neighbour_steps()
        # Cell keys are linear in the coordinates, so a neighbour's key takes only one addition.
        self._factors = rng.integers(0, 2**64, shape, np.uint64)
        self._table_keys = rng.integers(0, 2**64, family.tables, np.uint64)
        self._step_keys = (self._factors @ _doubled(self._steps).T).reshape(
            family.tables, -1
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell keys indexed by (vector, table, probe). Probe 0 is the vector's home cell."""
        points = (unit_vectors @ self._projection).reshape(
            -1, *self._shift.shape
        ) + self._shift
        centres = nearest_point(points)
        home_keys = (_doubled(centres) * self._factors).sum(
            axis=(2, 3)
        ) + self._table_keys
        probe_scores = ((points - centres).reshape(-1, RANK) @ self._steps.T).reshape(
            *home_keys.shape, -1
        )
        keys = [home_keys]
        for _ in range(self._probes):
            best_step = probe_scores.argmax(axis=2)
            keys.append(
                home_keys + self._step_keys[np.arange(home_keys.shape[1]), best_step]
            )
            np.put_along_axis(probe_scores, best_step[..., None], -np.inf, axis=2)
        return mix64(np.stack(keys, axis=2)).view(np.int64)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Round to the nearest integer points with an even coordinate sum.

    If the sum is odd, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(RANK) == np.abs(error).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & is_odd) * np.where(error < 0, -1, 1)


def _doubled(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64).view(np.uint64)
