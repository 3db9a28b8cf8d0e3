"""An M-tree (Ciaccia, Patella and Zezula, 1997) over the integer vectors of one task.

The inner product is not a metric, so maximum inner product search is reduced to nearest-neighbour
search (Bachrach et al., 2014). Each vector ``x`` gets an extra coordinate that places it on a sphere
of radius ``M``, and each query ``q`` is padded with a zero. Their squared distance is then
``|q|^2 + M^2 - 2 dot(q, x)``, so the nearest vectors have the highest inner products. Distances
only guide the search; results are ranked by exact integer inner product.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max
# Pruning tolerance as a fraction of the maximum possible distance, well above rounding error.
_EPSILON = 1e-6
# Number of bands for quantizing lower bounds. Queries in the same band read a page as one batch.
_BANDS = 24


class Page(NamedTuple):
    """An M-tree node. ``targets`` holds vector ids in a leaf, and child page indices otherwise.

    Each entry stores the covering radius of its subtree and its distance to the parent routing
    entry. Page 0 is the root.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors, dtype=np.float64).sum(1)


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Build the tree's pages top-down by assigning each vector to its nearest pivot."""
    sq_norms = squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])

    def pivot_distances(members: np.ndarray, pivot: int | None) -> np.ndarray:
        if pivot is None:
            return np.zeros(len(members))
        return np.linalg.norm(points[members] - points[pivot], axis=1)

    pages, pending = [], [(np.arange(len(ids)), None)]
    while len(pages) < len(pending):
        members, parent = pending[len(pages)]
        if len(members) <= page_size:
            is_leaf = True
            entries = members
            targets = ids[members]
            radii = np.zeros(len(members))
        else:
            clusters = _cluster_points(points, members, page_size)
            is_leaf = False
            entries = np.array([pivot for _, pivot in clusters])
            targets = len(pending) + np.arange(len(clusters))
            radii = np.array([pivot_distances(*cluster).max() for cluster in clusters])
            pending += clusters
        pages.append(
            Page(
                is_leaf,
                targets,
                vectors[entries],
                radii,
                pivot_distances(entries, parent),
            )
        )
    return pages


def _cluster_points(
    points: np.ndarray, members: np.ndarray, max_clusters: int
) -> list[tuple[np.ndarray, int]]:
    """Partition the members into two to ``max_clusters`` clusters, each paired with its pivot."""
    n_clusters = min(max_clusters, -(-2 * len(members) // max_clusters))
    pivots = np.random.default_rng(len(members)).choice(
        members, n_clusters, replace=False
    )
    similarities = points[members] @ points[pivots].T
    labels = similarities.argmax(1)
    if np.bincount(labels).max() > 0.9 * len(members):
        # Duplicates all map to one pivot. Split evenly by pivot distance to keep the tree shallow.
        splits = np.array_split(
            members[np.argsort(-similarities[:, 0], kind="stable")], n_clusters
        )
        return [(split, split[0]) for split in splits]
    return [(members[labels == label], pivots[label]) for label in np.unique(labels)]


class BestFirstSearch:
    """Best-first search for the top ``k`` ``scores`` and ``ids`` of each query in a batch.

    Each query visits pages in order of their distance lower bounds, and prunes a page once its
    bound exceeds the query's k-th nearest distance. Vectors with the query's own id are excluded.
    ``products`` counts the inner products computed.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, sphere: float
    ):
        self.query_ids, self.k = query_ids, k
        self.offsets = squared_norms(queries) + sphere
        # Floating point is much faster, and is exact as long as every sum stays below 2**53.
        self.queries = queries.astype(
            np.float64 if self.offsets.max() < 2**53 else np.int64
        )
        self.farthest = np.sqrt(2 * self.offsets) + 1
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.full((len(queries), k), _NO_ID)
        self.reach = np.full(len(queries), np.inf)
        self.products = 0
        self._queue: list[tuple[int, int]] = []
        self._waiting: dict[tuple[int, int], list[tuple]] = defaultdict(list)

    def run(self, pages: Sequence[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the tree and return the query index, vector id and score of each result."""
        all_queries = np.arange(len(self.queries))
        zeros = np.zeros(len(self.queries))
        self._enqueue(0, all_queries, zeros, zeros)
        while self._queue:
            key = heapq.heappop(self._queue)
            query_idx, dist_to_parent, lower_bounds = map(
                np.concatenate, zip(*self._waiting.pop(key))
            )
            in_range = lower_bounds <= self.reach[query_idx]
            self._read(pages[key[1]], query_idx[in_range], dist_to_parent[in_range])
        has_result = self.scores != _NO_SCORE
        return np.nonzero(has_result)[0], self.ids[has_result], self.scores[has_result]

    def _read(
        self, page: Page, query_idx: np.ndarray, dist_to_parent: np.ndarray
    ) -> None:
        # Prune with the triangle inequality on stored distances before computing inner products.
        lower_bounds = (
            np.abs(dist_to_parent[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = lower_bounds <= self.reach[query_idx, None]
        query_idx = query_idx[is_candidate.any(1)]
        entries = np.flatnonzero(is_candidate.any(0))
        scores = (self.queries[query_idx] @ page.vectors[entries].T).astype(np.int64)
        self.products += scores.size
        if page.is_leaf:
            self._offer(query_idx, page.targets[entries], scores)
            return
        for entry, entry_scores in zip(entries, scores.T):
            distances = self._distances(query_idx, entry_scores)
            lower_bounds = distances - page.radii[entry]
            in_range = lower_bounds <= self.reach[query_idx]
            self._enqueue(
                int(page.targets[entry]),
                query_idx[in_range],
                distances[in_range],
                lower_bounds[in_range],
            )

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores[self.query_ids[query_idx, None] == ids] = _NO_SCORE
        can_improve = (scores >= self.scores[query_idx, -1:]).any(1)
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self.k]
        self.ids[query_idx] = np.take_along_axis(ids, top_k, 1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k, 1)
        self.reach[query_idx] = (
            self._distances(query_idx, self.scores[query_idx, -1])
            + _EPSILON * self.farthest[query_idx]
        )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.offsets[query_idx] - 2.0 * scores, 0))

    def _enqueue(
        self,
        page_idx: int,
        query_idx: np.ndarray,
        distances: np.ndarray,
        lower_bounds: np.ndarray,
    ):
        bands = np.floor(_BANDS * lower_bounds / self.farthest[query_idx]).astype(int)
        for band in set(bands.tolist()):
            if (band, page_idx) not in self._waiting:
                heapq.heappush(self._queue, (band, page_idx))
            in_band = bands == band
            self._waiting[band, page_idx].append(
                (query_idx[in_band], distances[in_band], lower_bounds[in_band])
            )
