"""Epsilon grid order (EGO) similarity join of two intervals of vectors, run within a single task.

The vectors are sorted in grid order, so each interval has a small bounding box. The join recursively splits the longer
interval in half. A pair of intervals is pruned if its bounding boxes or spheres are too far apart for any match, and is
linked without comparison if its spheres are close enough that every pair matches. Only the remaining leaf intervals are
compared by matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Well above the floating-point error in a distance between unit vectors.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Grid:
    """Orthonormal ``axes``, one per column, and the minimum cosine similarity for linking two vectors."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        """The cell width, a strict upper bound on the distance between linked unit vectors."""
        return (2 - 2 * self.min_cosine) ** 0.5 + _TOLERANCE

    def positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors of equal dimension onto the grid axes. The projection never increases distances."""
        shared_dims = min(unit_vectors.shape[1], len(self.axes))
        return unit_vectors[:, :shared_dims] @ self.axes[:shared_dims]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, preserving cosines and keeping squared norms in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _Bounds(NamedTuple):
    """The bounding box of an interval's grid positions and the bounding sphere of its unit vectors."""

    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    radius: float


class IntervalJoin:
    """Counts each vector's links and clusters linked vectors with union-find, without materializing the pairs.

    Attributes:
        links: For each vector, the sum of ``copies`` over all other vectors linked to it.
        compared: The number of cosine similarities computed.
    """

    def __init__(
        self, vectors: np.ndarray, copies: np.ndarray, grid: Grid, leaf_rows: int = 512
    ) -> None:
        self._vectors = rescale_vectors(vectors)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._rough_units = (self._vectors / self._norms[:, None]).astype(np.float32)
        self._rough_cosine = grid.min_cosine - (vectors.shape[1] + 4) * float(
            np.finfo(np.float32).eps
        )
        self._copies = copies
        self._grid = grid
        self._leaf_rows = leaf_rows
        self._parents = np.arange(len(vectors))
        self._known_bounds: dict[range, _Bounds] = {}
        self.links = np.zeros(len(vectors), np.int64)
        self.compared = 0

    def join(self, left: range, right: range) -> None:
        """Find the links between two disjoint intervals, or self-join an interval passed as both arguments."""
        a, b = self._bounds(left), self._bounds(right)
        box_gap = np.linalg.norm(np.maximum(a.low - b.high, b.low - a.high).clip(0))
        centre_distance = np.linalg.norm(a.centre - b.centre)
        radius_sum = a.radius + b.radius
        if max(box_gap, centre_distance - radius_sum) > self._grid.epsilon:
            return
        if centre_distance + radius_sum < self._grid.epsilon - 2 * _TOLERANCE:
            self._link_all(left, right)
        elif max(len(left), len(right)) <= self._leaf_rows:
            self._compare(left, right)
        elif left == right:
            first, second = _split_range(left)
            for pair in ((first, first), (first, second), (second, second)):
                self.join(*pair)
        else:
            shorter, longer = sorted([left, right], key=len)
            for half in _split_range(longer):
                self.join(shorter, half)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's union-find root, the lowest row index in its connected component."""
        parents = self._parents
        while not np.array_equal(ancestors := parents[parents[rows]], parents[rows]):
            parents[rows] = ancestors
        return ancestors

    def _bounds(self, rows: range) -> _Bounds:
        if rows not in self._known_bounds:
            unit_vectors = self._vectors[_slice(rows)] / self._norms[_slice(rows), None]
            positions = self._grid.positions(unit_vectors)
            centre = unit_vectors.mean(axis=0)
            radius = np.linalg.norm(unit_vectors - centre, axis=1).max()
            self._known_bounds[rows] = _Bounds(
                positions.min(axis=0), positions.max(axis=0), centre, radius
            )
        return self._known_bounds[rows]

    def _link_all(self, left: range, right: range) -> None:
        for source, target in {(left, right), (right, left)}:
            rows = np.arange(source.start, source.stop)
            self.links[rows] += self._copies[_slice(target)].sum() - self._copies[
                rows
            ] * (source == target)
            self._merge(rows, np.full(len(rows), target.start))

    def _compare(self, left: range, right: range) -> None:
        """Select candidates in float32 with a margin for rounding error, then verify and link them in float64."""
        self.compared += len(left) * len(right)
        approx = self._rough_units[_slice(left)] @ self._rough_units[_slice(right)].T
        if left == right:
            np.fill_diagonal(approx, -np.inf)
        candidates = np.flatnonzero(approx.max(axis=1) >= self._rough_cosine)
        if not len(candidates):
            return
        rows = candidates + left.start
        columns = (
            np.flatnonzero(approx[candidates].max(axis=0) >= self._rough_cosine)
            + right.start
        )
        cosines = (
            self._vectors[rows]
            @ self._vectors[columns].T
            / np.outer(self._norms[rows], self._norms[columns])
        )
        is_link = cosines >= self._grid.min_cosine
        if left == right:
            is_link &= rows[:, None] < columns
        self.links[rows] += is_link @ self._copies[columns]
        self.links[columns] += self._copies[rows] @ is_link
        # Merging each row and column with one neighbour at least halves the number of components left to merge.
        while (
            is_link := is_link & (self.roots(rows)[:, None] != self.roots(columns))
        ).any():
            row_has_link = is_link.any(axis=1)
            column_has_link = is_link.any(axis=0)
            self._merge(
                rows[row_has_link], columns[is_link.argmax(axis=1)[row_has_link]]
            )
            self._merge(
                rows[is_link.argmax(axis=0)[column_has_link]], columns[column_has_link]
            )

    def _merge(self, rows: np.ndarray, neighbours: np.ndarray) -> None:
        root_pairs = self.roots(np.stack([rows, neighbours]))
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self._parents, root_pairs.max(axis=0), root_pairs.min(axis=0))
            root_pairs = self.roots(root_pairs)


def _split_range(rows: range) -> tuple[range, range]:
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def _slice(rows: range) -> slice:
    return slice(rows.start, rows.stop)
