"""K-d trees over NumPy arrays, used to partition a table into cells and to index the points in each cell."""

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

_LEAF_SIZE = 48
_IGNORED_EXTREMES = 3
_QUERY_BATCH_SIZE = 16_384
# Prevents rounding error in the distance to a bounding box from pruning a point on its boundary.
_TOLERANCE_FACTOR = 1 + 1e-12

# (axis, split value, tie-breaker id). Points equal to the split value go right if their id >= the tie-breaker.
_Split = tuple[int, float, int]


def _is_right_of_split(
    values: np.ndarray, ids: np.ndarray, cut: np.ndarray, cut_id: np.ndarray
) -> np.ndarray:
    return (values > cut) | ((values == cut) & (ids >= cut_id))


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as parallel arrays with one entry per node.

    ``links`` holds the index of a node's left child (the right child follows it), or ``~leaf_index`` for a leaf.
    """

    axes: np.ndarray
    cuts: np.ndarray
    cut_ids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, points: np.ndarray, depth: int) -> Self:
        """Build a balanced tree of the given ``depth``, splitting each node at the median of its widest axis."""

        def split_at_median(rows: np.ndarray, level: int) -> _Split | None:
            if level == depth:
                return None
            node_points = points[rows]
            axis = np.abs(node_points - node_points.mean(axis=0)).sum(axis=0).argmax()
            median_row = rows[
                np.lexsort((ids[rows], node_points[:, axis]))[len(rows) // 2]
            ]
            return axis, points[median_row, axis], ids[median_row]

        return cls._grow(ids, points, split_at_median)

    @classmethod
    def fit_compact(cls, ids: np.ndarray, points: np.ndarray, leaf_points: int) -> Self:
        """Build a tree of compact boxes, splitting nodes above ``leaf_points`` at their widest axis's midpoint.

        Median splits would repeatedly divide a dense cluster, leaving all its points near boundaries.
        Midpoint splits isolate the cluster instead (Maneewongvatana and Mount 1999).
        """

        def split_at_midpoint(rows: np.ndarray, _level: int) -> _Split | None:
            if len(rows) <= max(leaf_points, 2 * _IGNORED_EXTREMES):
                return None
            low, high = np.sort(points[rows], axis=0)[
                [_IGNORED_EXTREMES, -1 - _IGNORED_EXTREMES]
            ]
            axis = (high - low).argmax()
            midpoint = max(
                low[axis] / 2 + high[axis] / 2, np.nextafter(low[axis], np.inf)
            )
            return (axis, midpoint, ids[rows].min()) if low[axis] < high[axis] else None

        return cls._grow(ids, points, split_at_midpoint)

    @classmethod
    def _grow(
        cls,
        ids: np.ndarray,
        points: np.ndarray,
        choose_split: Callable[[np.ndarray, int], _Split | None],
    ) -> Self:
        queue = deque([(np.argsort(ids), 0)])
        nodes = []
        num_leaves = 0
        while queue:
            rows, level = queue.popleft()
            if split := choose_split(rows, level):
                axis, value, cut_id = split
                is_right = _is_right_of_split(
                    points[rows, axis], ids[rows], value, cut_id
                )
                nodes.append((*split, len(nodes) + len(queue) + 1))
                queue.extend(
                    [(rows[~is_right], level + 1), (rows[is_right], level + 1)]
                )
            else:
                nodes.append((0, 0.0, 0, ~num_leaves))
                num_leaves += 1
        return cls(*map(np.array, zip(*nodes)))

    def grafted(self, subtrees: Mapping[int, Self]) -> Self:
        """Return a copy with leaves replaced by ``subtrees``, keyed by leaf index. All leaves are renumbered."""
        trees = [self, *subtrees.values()]
        offsets = np.cumsum([0, *(len(tree.links) for tree in trees)])
        axes, cuts, cut_ids, links = map(
            np.concatenate, zip(*(vars(tree).values() for tree in trees))
        )
        links = np.where(
            links >= 0, links + np.repeat(offsets[:-1], np.diff(offsets)), -1
        )
        replaced_nodes = np.flatnonzero(self.links < 0)[list(subtrees)]
        roots = offsets[1:-1]
        for values in (axes, cuts, cut_ids, links):
            values[replaced_nodes] = values[roots]
        links[links < 0] = ~np.arange((links < 0).sum())
        return type(self)(axes, cuts, cut_ids, links)

    def leaf_of(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        current_nodes = np.zeros(len(ids), np.int64)
        while len(rows := np.flatnonzero(self.links[current_nodes] >= 0)):
            node = current_nodes[rows]
            is_right = _is_right_of_split(
                points[rows, self.axes[node]],
                ids[rows],
                self.cuts[node],
                self.cut_ids[node],
            )
            current_nodes[rows] = self.links[node] + is_right
        return ~self.links[current_nodes]

    def leaves_near(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point row, leaf) pairs where the leaf's bounding box is within the point's radius."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        box_offsets, pairs = np.zeros_like(points), []
        while len(rows):
            is_internal = self.links[node] >= 0
            pairs.append((rows[~is_internal], ~self.links[node[~is_internal]]))
            rows = rows[is_internal]
            node = node[is_internal]
            box_offsets = box_offsets[is_internal]

            axis = self.axes[node]
            left_child = self.links[node]
            offset = points[rows, axis] - self.cuts[node]
            near_child = left_child + (offset >= 0)
            far_child = left_child + (offset < 0)
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(rows)), axis] = offset
            in_radius = (
                np.sqrt(np.einsum("ij,ij->i", far_offsets, far_offsets))
                <= radius[rows] * _TOLERANCE_FACTOR
            )
            rows = np.concatenate([rows, rows[in_radius]])
            node = np.concatenate([near_child, far_child[in_radius]])
            box_offsets = np.concatenate([box_offsets, far_offsets[in_radius]])
        return tuple(map(np.concatenate, zip(*pairs)))


def _max_depth(num_points: int, leaf_points: int) -> int:
    """Return the maximum depth at which every leaf has at least ``leaf_points`` points."""
    return max(num_points // leaf_points, 1).bit_length() - 1


def _group_by_label(
    values: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(values[order], starts[1:]))


def _distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances, summing axis by axis so a pair gets the same value in any batch."""
    squared_distances = np.zeros((len(queries), len(points)))
    for axis in range(points.shape[1]):
        squared_distances += np.square(queries[:, axis, None] - points[None, :, axis])
    return np.sqrt(squared_distances)


class PointIndex:
    """A spatial index over the points of one cell, for k-nearest-neighbour queries."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int) -> None:
        self.ids, self.points, self.k = ids, points, k
        self.tree = KdTree.fit(
            ids, points, _max_depth(len(ids), max(_LEAF_SIZE, k + 1))
        )
        self.members = dict(
            _group_by_label(np.arange(len(ids)), self.tree.leaf_of(ids, points))
        )

    def leaf_radius(self) -> np.ndarray:
        """Return an upper bound on each point's k-th nearest neighbour distance, using only its own leaf."""
        radius = np.full(len(self.ids), np.inf)
        for rows in self.members.values():
            if len(rows) > self.k:
                distances = _distances(self.points[rows], self.points[rows])
                radius[rows] = np.partition(distances, self.k, axis=1)[:, self.k]
        return radius

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, radius: np.ndarray, reach: float
    ) -> tuple[np.ndarray, ...]:
        """Find up to ``k`` nearest neighbours within each query's radius, excluding self-matches.

        Returns (query row, id, distance) arrays sorted by query, distance and id. Leaves farther than
        ``reach * radius`` are pruned.
        """
        batch_results = []
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows, leaves = self.tree.leaves_near(queries[batch], reach * radius[batch])
            candidates = []
            for leaf, query_rows in _group_by_label(rows + start, leaves):
                members = self.members[leaf]
                distances = _distances(queries[query_rows], self.points[members])
                query, member = np.nonzero(distances <= radius[query_rows, None])
                candidates.append(
                    (
                        query_rows[query],
                        self.ids[members[member]],
                        distances[query, member],
                    )
                )
            batch_results.append(
                self._best(ids, *map(np.concatenate, zip(*candidates)))
            )
        return tuple(map(np.concatenate, zip(*batch_results)))

    def _best(
        self,
        query_ids: np.ndarray,
        rows: np.ndarray,
        found: np.ndarray,
        distances: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((found, distances, rows))
        order = order[found[order] != query_ids[rows[order]]]
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[rank < self.k]
        return rows[top_k], found[top_k], distances[top_k]
