"""Approximate nearest-neighbour search with a kd-tree over Gaussian projections (Sun et al., 2014).

Gaussian projections are 2-stable: a projected squared distance is the true one times a chi-square
variable with one degree of freedom per projection. Points are visited in order of projected
distance and verified on the full vectors. A search terminates early when the current projected
distance would be improbably large for any point nearer than the k-th best so far.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from hexmill.llm.arrays import lengths_to_offsets

_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 64
# Prevents rounding errors from excluding identical vectors, whose distance is 0.
_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` for ``dof`` degrees of freedom."""

    def cdf(value: float) -> float:
        shapes = (dof / 2 + term for term in range(4 * dof + 300))
        half = value / 2
        return sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 4.0 * dof + 100
    while high - low > _TOLERANCE:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, so the highest cosine similarity is the smallest distance."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def squared_box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point (row) to each bounding box (column)."""
    distances = np.zeros((len(points), len(lows)))
    for coords, low, high in zip(points.T, lows.T, highs.T):
        distances += (coords[:, None] - coords[:, None].clip(low, high)) ** 2
    return distances


class KdTree:
    """A balanced kd-tree with up to ``depth`` levels of median splits on the highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int):
        self.lows = np.full((1, points.shape[1]), -np.inf)
        self.highs = -self.lows
        self.leaves = [np.arange(len(points))]
        self._levels = []
        for _ in range(min(depth, len(points).bit_length() - 1)):
            axes, splits, children = [], [], []
            for members in self.leaves:
                axis = points[members].var(axis=0).argmax()
                sorted_members = members[points[members, axis].argsort(kind="stable")]
                children += np.array_split(sorted_members, 2)
                axes.append(axis)
                splits.append(points[children[-1][0], axis])
            self.leaves = children
            self.lows, self.highs = self.lows.repeat(2, axis=0), self.highs.repeat(
                2, axis=0
            )
            left_children = 2 * np.arange(len(axes))
            self.highs[left_children, axes] = self.lows[left_children + 1, axes] = (
                splits
            )
            self._levels.append((np.array(axes), np.array(splits)))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(points), np.int64)
        for axes, splits in self._levels:
            leaves = 2 * leaves + (
                points[np.arange(len(points)), axes[leaves]] >= splits[leaves]
            )
        return leaves


@dataclass(frozen=True)
class Projection:
    """The projection matrix and the chi-square quantile used for early termination."""

    matrix: np.ndarray
    quantile: float

    def reach(self, cosines: np.ndarray) -> np.ndarray:
        """Return the projected squared distance beyond which a more similar point is unlikely."""
        return self.quantile * (2 - 2 * cosines + _TOLERANCE)


class CellSearch:
    """Batched kd-tree search over the unit vectors of one cell."""

    def __init__(
        self, ids: np.ndarray, unit_vectors: np.ndarray, projection: Projection
    ):
        self._projection = projection
        points = unit_vectors @ projection.matrix
        leaves = KdTree(points, math.ceil(math.log2(len(ids) / _LEAF_SIZE))).leaves
        order = np.concatenate(leaves)
        self._offsets = lengths_to_offsets(list(map(len, leaves)))
        self._ids = ids[order]
        self._units = unit_vectors[order]
        self._points = points[order]
        self._lows = np.minimum.reduceat(self._points, self._offsets[:-1])
        self._highs = np.maximum.reduceat(self._points, self._offsets[:-1])

    def nearest(
        self, ids: np.ndarray, unit_vectors: np.ndarray, min_cosines: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of up to k neighbours per query.

        Missing neighbours have cosine -inf. ``min_cosines`` holds the k-th best cosine that each
        query has already found in other cells.
        """
        batches = (
            slice(i, i + _QUERY_BATCH_SIZE)
            for i in range(0, len(ids), _QUERY_BATCH_SIZE)
        )
        neighbour_ids, cosines = zip(
            *(
                self._search(ids[batch], unit_vectors[batch], min_cosines[batch], k)
                for batch in batches
            )
        )
        return np.concatenate(neighbour_ids), np.concatenate(cosines)

    def _search(
        self, ids: np.ndarray, unit_vectors: np.ndarray, min_cosines: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        points = unit_vectors @ self._projection.matrix
        distances = squared_box_distances(points, self._lows, self._highs)
        neighbour_ids = np.zeros((len(ids), k), np.int64)
        cosines = np.full((len(ids), k), -np.inf)
        slots = np.arange(np.diff(self._offsets).max())
        for leaves in distances.argsort(axis=1).T:
            max_distances = self._projection.reach(
                np.maximum(min_cosines, cosines[:, -1])
            )
            active = np.flatnonzero(
                distances[np.arange(len(ids)), leaves] <= max_distances
            )
            if not len(active):
                break
            members = self._offsets[leaves[active], None] + slots
            is_valid = members < self._offsets[leaves[active] + 1, None]
            members *= is_valid
            deltas = self._points.take(members, axis=0) - points[active, None]
            in_range = (
                np.einsum("qpa,qpa->qp", deltas, deltas) <= max_distances[active, None]
            )
            row, slot = np.nonzero(
                is_valid & in_range & (self._ids[members] != ids[active, None])
            )

            exact_cosines = np.full(members.shape, -np.inf)
            pairs = self._units.take(members[row, slot], axis=0), unit_vectors.take(
                active[row], axis=0
            )
            exact_cosines[row, slot] = np.einsum("pa,pa->p", *pairs)
            needs_update = exact_cosines.max(axis=1) >= cosines[active, -1]
            update_rows = active[needs_update]
            merged_ids = np.hstack(
                [neighbour_ids[update_rows], self._ids[members[needs_update]]]
            )
            merged_cosines = np.hstack(
                [cosines[update_rows], exact_cosines[needs_update]]
            )
            top_k = np.lexsort((merged_ids, -merged_cosines))[:, :k]
            neighbour_ids[update_rows] = np.take_along_axis(merged_ids, top_k, axis=1)
            cosines[update_rows] = np.take_along_axis(merged_cosines, top_k, axis=1)
        return neighbour_ids, cosines
