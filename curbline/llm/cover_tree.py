"""A cover tree (Beygelzimer, Kakade and Langford, 2006) for maximum inner product search within a score range.

Each vector is augmented with one extra component so that all vectors share the maximum norm. On that sphere,
distances satisfy the triangle inequality and inner products with queries are preserved. A level-i node covers its
vectors within BASE ** i of its centre. Its first child has the same centre, and its children's centres are more than
BASE ** (i - 1) apart. The angle between a query and a centre, plus or minus the node's angular radius, gives lower
and upper bounds on every inner product in the node.
"""

import heapq
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import count
from math import ceil, log

import numpy as np

BASE = 1.3
LEAF_SIZE = 64
# Maximum fan-out. A node that reaches it defers the rest of its level's covering to its children.
MAX_CHILDREN = 16

# Well above the floating-point error of a cosine or a distance on the unit sphere.
_TOLERANCE = 1e-6
_MIN_SCORE = np.iinfo(np.int64).min


@dataclass
class Node:
    """A tree node: its member vector indices, centre first, and their maximum distance from the centre."""

    members: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)

    @property
    def level(self) -> int:
        """The lowest level whose covering radius contains all members."""
        return ceil(log(max(self.radius, _TOLERANCE), BASE))


class CoverTree:
    """An index over integer vectors. ``n_verified`` counts the exact inner products computed across all searches."""

    def __init__(self, vectors: np.ndarray):
        self._vectors, self.n_verified = vectors, 0
        sq_norms = np.square(vectors).sum(axis=1)
        max_sq_norm = max(sq_norms.max(), 1)
        self._length = np.sqrt(max_sq_norm)
        self.points = (
            np.column_stack([vectors, np.sqrt(max_sq_norm - sq_norms)]) / self._length
        )
        self.root = self._node(np.arange(len(vectors)))
        stack = [self.root]
        while stack:
            if len((node := stack.pop()).members) > LEAF_SIZE:
                node.children = [self._node(members) for members in self._split(node)]
                stack += node.children

    def search(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector index and score of each query's top k vectors within its score range.

        Ties go to the lower vector index. ``pair_filter`` returns a mask of the eligible (query, vector) index pairs.
        Each query first descends greedily to a leaf via its nearest centres, then backtracks best-first by upper bound.
        """
        norms = np.sqrt(np.maximum(np.square(queries).sum(axis=1), 1))
        unit_queries = queries / norms[:, None]
        scales = norms * self._length
        # float64 multiplication is much faster, and is exact as long as every sum fits in 53 bits.
        operands = queries.astype(
            np.float64 if scales.max(initial=0) < 2**52 else np.int64
        )
        top_k = _TopK(min_scores, k)
        heap = [(False, 0.0, 0, self.root, np.arange(len(queries)), np.inf)]
        counter = count(1)
        while heap:
            is_backtrack, _, _, node, active, bounds = heapq.heappop(heap)
            if not (
                active := active[bounds * scales[active] >= top_k.floors[active]]
            ).size:
                continue
            if not node.children:
                scores = (
                    operands[active]
                    @ self._vectors[node.members].astype(operands.dtype).T
                ).astype(np.int64)
                rows, cols = np.nonzero(
                    (scores >= top_k.floors[active, None])
                    & (scores <= max_scores[active, None])
                )
                is_eligible = pair_filter(active[rows], node.members[cols])
                rows, cols = rows[is_eligible], cols[is_eligible]
                top_k.offer(active[rows], node.members[cols], scores[rows, cols])
                self.n_verified += scores.size
                continue
            cosines, lower, upper = self._bounds(unit_queries[active], node.children)
            in_range = (upper * scales[active] >= top_k.floors[active]) & (
                lower * scales[active] <= max_scores[active]
            )
            nearest = (
                np.full(len(active), -1)
                if is_backtrack
                else np.where(in_range, cosines, -2).argmax(axis=0)
            )
            for i, child in enumerate(node.children):
                for backtrack in (False, True):
                    if (
                        subset := np.flatnonzero(
                            in_range[i] & ((nearest != i) == backtrack)
                        )
                    ).size:
                        bounds = upper[i, subset]
                        heapq.heappush(
                            heap,
                            (
                                backtrack,
                                -bounds.max(),
                                -next(counter),
                                child,
                                active[subset],
                                bounds,
                            ),
                        )
        rows, ranks = np.nonzero(top_k.scores != _MIN_SCORE)
        return rows, top_k.members[rows, ranks], top_k.scores[rows, ranks]

    def _node(self, members: np.ndarray) -> Node:
        return Node(members, float(_distances(self.points[members], 0).max()))

    def _split(self, node: Node) -> list[np.ndarray]:
        """Pick centres farthest-first until the next level covers all members, and group members by nearest centre."""
        max_children = min(ceil(2 * len(node.members) / LEAF_SIZE), MAX_CHILDREN)
        if node.radius <= _TOLERANCE:
            return np.array_split(node.members, max_children)
        points = self.points[node.members]
        centres = [0]
        min_dists = _distances(points, 0)
        assignments = np.zeros(len(points), np.intp)
        while (
            len(centres) < 2
            or len(centres) < max_children
            and min_dists.max() > BASE ** (node.level - 1)
        ):
            centres.append(min_dists.argmax())
            dists = _distances(points, centres[-1])
            assignments[dists < min_dists], min_dists = centres[-1], np.minimum(
                min_dists, dists
            )
        assignments[centres] = -1
        return [
            np.append(node.members[centre], node.members[assignments == centre])
            for centre in centres
        ]

    def _bounds(
        self, unit_queries: np.ndarray, nodes: list[Node]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per node and query, the cosine to the centre and lower and upper bounds on any member's cosine."""
        cosines = self.points[[node.members[0] for node in nodes], :-1] @ unit_queries.T
        half_angles = 2 * np.arcsin(
            np.minimum([[node.radius / 2] for node in nodes], 1)
        )
        cos_term = cosines * np.cos(half_angles)
        sin_term = np.sqrt(np.maximum(1 - cosines**2, 0)) * np.sin(half_angles)
        lower = np.where(cosines <= -np.cos(half_angles), -1, cos_term - sin_term)
        upper = np.where(cosines >= np.cos(half_angles), 1, cos_term + sin_term)
        return cosines, lower - _TOLERANCE, upper + _TOLERANCE


class _TopK:
    """The running top k vectors per query. ``floors`` holds the minimum score a new candidate must reach."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), _MIN_SCORE)
        self.members = np.zeros((len(min_scores), k), np.intp)

    def offer(
        self, query_indices: np.ndarray, members: np.ndarray, scores: np.ndarray
    ) -> None:
        updated = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.append(query_indices, np.repeat(updated, k))
        members = np.append(members, self.members[updated])
        scores = np.append(scores, self.scores[updated])
        order = np.lexsort((members, ~scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated)[:, None] + np.arange(k)
        ]
        self.members[updated], self.scores[updated] = (
            members[top_indices],
            scores[top_indices],
        )
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )


def _distances(points: np.ndarray, centre: int) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points @ points[centre]), 0))
