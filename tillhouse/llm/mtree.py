"""M-tree for maximum inner product search over one index shard (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with one coordinate that makes its norm
equal to the maximum norm. Queries use zero for that coordinate. The squared Euclidean distance from
a query to a vector is then a constant minus twice their inner product, so the nearest vectors have
the highest scores.
"""

from collections import deque
from heapq import heappop, heappush
from math import ceil, inf, sqrt
from typing import NamedTuple, Self

import numpy as np

# Relative tolerance added to distance bounds so that floating-point rounding never prunes a result.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Entry i is `vectors[i]`, at distance `parent_distances[i]` from the parent routing entry.

    In a leaf, `targets[i]` is the vector's id. In an internal node, it is the index of a child page
    whose subtree lies within the covering radius `radii[i]` of the entry.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class SearchResult(NamedTuple):
    """The top `ids` and `scores` in descending score order, and the number of inner products `computed`."""

    ids: np.ndarray
    scores: np.ndarray
    computed: int


class MTree(NamedTuple):
    """An M-tree stored as `pages`, root first. `sphere` is the maximum squared norm of its vectors."""

    pages: list[Page]
    sphere: float

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> Self:
        """Bulk-load integer `vectors`, clustering top-down until every cluster fits in a page."""
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages = []
        queue = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
        while queue:
            members, parent_distances = queue.popleft()
            if len(members) <= page_size:
                pages.append(
                    Page(
                        True,
                        ids[members],
                        vectors[members],
                        np.zeros(len(members)),
                        parent_distances,
                    )
                )
                continue
            first_child = len(pages) + len(queue) + 1
            routing_indices = []
            radii = []
            for cluster in _cluster_points(points[members], page_size):
                cluster_points = points[members[cluster]]
                centre = np.argmax(cluster_points @ cluster_points.mean(axis=0))
                distances = np.linalg.norm(
                    cluster_points - cluster_points[centre], axis=1
                )
                queue.append((members[cluster], distances))
                routing_indices.append(cluster[centre])
                radii.append(distances.max())
            children = first_child + np.arange(len(routing_indices))
            pages.append(
                Page(
                    False,
                    children,
                    vectors[members[routing_indices]],
                    np.array(radii),
                    parent_distances[routing_indices],
                )
            )
        return cls(pages, float(squared_norms.max()))

    def search(self, query: np.ndarray, k: int) -> SearchResult:
        """Return the top `k` matches by inner product with `query`, breaking ties by smaller id.

        Pages are visited in order of their distance lower bound until it exceeds the search radius,
        the distance to the current k-th best match. Entries that the stored parent distance already
        places outside the radius are pruned without computing their inner product.
        """
        query_squared_norm = float(np.square(query, dtype=float).sum())
        if query_squared_norm * self.sphere >= 2.0**126:
            raise OverflowError(
                "inner products of these vectors may not fit 64 bits; quantize them more coarsely"
            )
        squared_norm_sum = query_squared_norm + self.sphere
        ids = scores = np.empty(0, np.int64)
        queue = [(0.0, 0, 0.0)]
        search_radius = inf
        num_computed = 0
        while queue and queue[0][0] <= search_radius:
            _, page_index, parent_distance = heappop(queue)
            page = self.pages[page_index]
            (candidates,) = (
                np.abs(page.parent_distances - parent_distance) - page.radii
                <= search_radius
            ).nonzero()
            products = page.vectors.take(candidates, axis=0) @ query
            num_computed += len(candidates)
            if not page.is_leaf:
                distances = np.sqrt(np.maximum(squared_norm_sum - 2.0 * products, 0))
                lower_bounds = distances - page.radii[candidates]
                for entry in zip(
                    lower_bounds.tolist(),
                    page.targets[candidates].tolist(),
                    distances.tolist(),
                ):
                    heappush(queue, entry)
            elif len(ids) < k or (products >= scores[-1]).any():
                ids = np.append(ids, page.targets[candidates])
                scores = np.append(scores, products)
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(ids) == k:
                    search_radius = sqrt(
                        max(squared_norm_sum - 2.0 * scores[-1], 0)
                    ) + _TOLERANCE * sqrt(squared_norm_sum)
        return SearchResult(ids, scores, num_computed)


def _cluster_points(points: np.ndarray, page_size: int) -> list[np.ndarray]:
    """Group points on a sphere into at most `page_size` clusters by nearest randomly sampled pivot.

    A cluster with over half the points (e.g. from duplicate vectors) is split in two to keep the tree shallow.
    """
    num_pivots = min(page_size - 1, ceil(2 * len(points) / page_size))
    pivots = np.random.default_rng(0).choice(points, num_pivots, replace=False)
    nearest = np.concatenate(
        [
            np.argmax(chunk @ pivots.T, axis=1)
            for chunk in np.array_split(points, num_pivots)
        ]
    )
    clusters = (np.flatnonzero(nearest == pivot) for pivot in np.unique(nearest))
    return [
        part
        for cluster in clusters
        for part in np.array_split(cluster, 1 + (2 * len(cluster) > len(points)))
    ]
