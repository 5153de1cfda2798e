"""A KD-tree with best-first search over the integer vectors of one shard.

Each query has its own frontier, but queries advance in vectorized batches. Queries that reach the
same leaf in an iteration are scored against it with a single matrix multiplication.
"""

import numpy as np

from hearthwatt.llm.words import flag_changes

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"
LEAF_SIZE = 256
QUERY_BATCH_SIZE = 4096
_INT64_MAX = np.iinfo(np.int64).max
# Sentinel (distance, id) that sorts after every real pair.
UNBOUNDED_DISTANCE = (_INT64_MAX, _INT64_MAX)
# float64 multiplies much faster than int64, and represents all integers below this exactly.
_MAX_EXACT_FLOAT64_INT = 2**53
_NO_CHILD = -1


class KDTree:
    """A KD-tree with median splits on the widest dimension and a tight bounding box per node.

    *Distance* is the squared Euclidean distance or the negated inner product, so lower is better
    for both metrics. Ties go to the smaller id. Requires at least one vector, and unique ids.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, metric: str, leaf: int = LEAF_SIZE
    ):
        self._ids = ids.copy()
        self._vectors = vectors.copy()
        self._metric = metric
        self.leaves_opened = 0
        ranges, nodes = [(0, len(ids))], []
        for start, end in ranges:
            node_ids = self._ids[start:end]
            node_vectors = self._vectors[start:end]
            low = node_vectors.min(axis=0)
            high = node_vectors.max(axis=0)
            children = (_NO_CHILD, _NO_CHILD)
            if end - start > leaf:
                order = np.lexsort((node_ids, node_vectors[:, (high - low).argmax()]))
                node_ids[:], node_vectors[:] = node_ids[order], node_vectors[order]
                children = (len(ranges), len(ranges) + 1)
                middle = (start + end) // 2
                ranges += [(start, middle), (middle, end)]
            nodes.append((node_ids.min(), low, high, children))
        self._ranges = ranges
        self._least_ids, self._lows, self._highs, self._halves = map(
            np.array, zip(*nodes, strict=True)
        )
        # Order frontier slots by each node's minimum id, so argmin breaks ties on the smaller id.
        self._node_at = np.argsort(self._least_ids, kind="stable")
        self._place_of = np.argsort(self._node_at)

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        limits: np.ndarray | tuple[int, int] = UNBOUNDED_DISTANCE,
        skip: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each query's ``k`` nearest neighbours as sorted (query index, distance, id) rows.

        Args:
            limits: exclusive (distance, id) upper bound on results, per query or shared by all.
            skip: an id to exclude from the results, per query.
        """
        max_magnitude = int(np.abs(self._vectors).max()) + int(
            np.abs(queries).max(initial=0)
        )
        fits_float64 = max_magnitude**2 * queries.shape[1] < _MAX_EXACT_FLOAT64_INT
        vectors = self._vectors.astype(np.float64 if fits_float64 else np.int64)
        top_k = _Best(np.broadcast_to(limits, (len(queries), 2)), k, skip)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            query_idx = np.arange(start, min(start + QUERY_BATCH_SIZE, len(queries)))
            self._walk(vectors, queries, query_idx, top_k)
        return top_k.rows()

    def _walk(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        top_k: "_Best",
    ) -> None:
        """Expand each query's lowest-bound node until it cannot beat the query's kth result.

        Comparing ids as well as distances allows early termination among duplicate vectors.
        """
        frontiers = np.full((len(query_idx), len(self._ranges)), _INT64_MAX)
        frontiers[:, self._place_of[0]] = -_INT64_MAX
        while len(query_idx):
            min_slots = np.arange(len(query_idx)), frontiers.argmin(axis=1)
            bounds, nodes = frontiers[min_slots], self._node_at[min_slots[1]]
            frontiers[min_slots] = _INT64_MAX
            active = (bounds < _INT64_MAX) & top_k.admits(
                query_idx, bounds, self._least_ids[nodes]
            )
            if not active.all():
                query_idx, nodes, frontiers = (
                    query_idx[active],
                    nodes[active],
                    frontiers[active],
                )

            is_leaf = self._halves[nodes, 0] == _NO_CHILD
            internal = np.flatnonzero(~is_leaf)
            for children in self._halves[nodes[internal]].T:
                frontiers[internal, self._place_of[children]] = self._bounds(
                    children, queries[query_idx[internal]]
                )
            hits = [
                self._open(leaf, vectors, queries, query_idx[nodes == leaf], top_k)
                for leaf in np.unique(nodes[is_leaf]).tolist()
            ]
            if hits:
                top_k.add(*map(np.concatenate, zip(*hits, strict=True)))

    def _bounds(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the minimum distance from each query to its node's bounding box."""
        lows = self._lows[nodes]
        highs = self._highs[nodes]
        if self._metric == INNER_PRODUCT:
            return -np.maximum(lows * queries, highs * queries).sum(axis=1)
        return np.square(np.clip(queries, lows, highs) - queries).sum(axis=1)

    def _open(
        self,
        leaf: int,
        vectors: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        top_k: "_Best",
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan a leaf and return the query indices, distances and ids of its top-k candidates."""
        self.leaves_opened += len(query_idx)
        start, end = self._ranges[leaf]
        leaf_vectors = vectors[start:end]
        query_vectors = queries[query_idx].astype(vectors.dtype)
        distances = -query_vectors @ leaf_vectors.T
        if self._metric == EUCLIDEAN:
            distances = 2 * distances + np.square(leaf_vectors).sum(axis=1)
            distances += np.square(query_vectors).sum(axis=1, keepdims=True)
        candidates = np.flatnonzero(
            distances <= top_k.distances[query_idx, -1:].astype(vectors.dtype)
        )
        if len(candidates) > 2 * top_k.k * len(query_idx):
            # Keep k + 1 candidates, since one may be the query's excluded id.
            cutoffs = np.partition(distances, top_k.k, axis=1)[:, top_k.k, None]
            candidates = np.flatnonzero(distances <= cutoffs)
        rows, columns = np.divmod(candidates, end - start)
        return (
            query_idx[rows],
            distances[rows, columns].astype(np.int64),
            self._ids[start + columns],
        )


class _Best:
    """The sorted running top ``k`` for each query. Empty slots hold the query's upper bound."""

    def __init__(self, limits: np.ndarray, k: int, skip: np.ndarray | None):
        self.k, self._limits, self._skip = k, limits, skip
        self.distances, self._ids = (
            np.repeat(column[:, None], k, axis=1) for column in limits.T
        )

    def admits(
        self, query_idx: np.ndarray, distances: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Check whether each (distance, id) ranks before its query's current kth result."""
        return _ranks_before(
            distances, ids, self.distances[query_idx, -1], self._ids[query_idx, -1]
        )

    def add(
        self, query_idx: np.ndarray, distances: np.ndarray, ids: np.ndarray
    ) -> None:
        accepted = self.admits(query_idx, distances, ids)
        if self._skip is not None:
            accepted &= ids != self._skip[query_idx]
        updated_idx = np.unique(query_idx[accepted])
        query_idx = np.concatenate(
            [query_idx[accepted], np.repeat(updated_idx, self.k)]
        )
        distances = np.concatenate(
            [distances[accepted], self.distances[updated_idx].ravel()]
        )
        ids = np.concatenate([ids[accepted], self._ids[updated_idx].ravel()])
        order = np.lexsort((ids, distances, query_idx))
        top_idx = order[
            np.flatnonzero(flag_changes(query_idx[order]))[:, None] + np.arange(self.k)
        ]
        self.distances[updated_idx], self._ids[updated_idx] = (
            distances[top_idx],
            ids[top_idx],
        )

    def rows(self) -> np.ndarray:
        filled = _ranks_before(
            self.distances, self._ids, self._limits[:, :1], self._limits[:, 1:]
        )
        return np.column_stack(
            [np.nonzero(filled)[0], self.distances[filled], self._ids[filled]]
        )


def _ranks_before(
    distances: np.ndarray,
    ids: np.ndarray,
    other_distances: np.ndarray,
    other_ids: np.ndarray,
) -> np.ndarray:
    return (distances < other_distances) | (
        (distances == other_distances) & (ids < other_ids)
    )
