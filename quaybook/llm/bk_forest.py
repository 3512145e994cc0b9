"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched one level at a time.

A node has at most one child per Hamming distance, and that child's entire subtree is at that distance from
the node. By the triangle inequality, a query at distance d from a node can have neighbours within the radius
only in the subtrees with edge distances from d - radius to d + radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_DISTANCE = 64
_VISITS_PER_STEP = 2**17


class BKForest(NamedTuple):
    """One BK-tree per bucket, stored in flat int64 arrays.

    Attributes:
        buckets, fingerprints: one entry per node, sorted by bucket. The first node of a bucket is its root.
        edges, children: the sorted edge keys (parent * 65 + distance) and the child node of each edge.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        """Bulk-insert the fingerprints level by level. When several share an edge key, the first becomes the child."""
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        roots = np.searchsorted(buckets, buckets)
        pending = np.flatnonzero(roots != np.arange(len(roots)))
        parents = roots[pending]
        levels = [np.zeros((2, 0), np.int64)]
        while len(pending):
            edge_keys = _edge_key(
                parents, distances(fingerprints[pending], fingerprints[parents])
            )
            edges, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            levels.append(np.stack([edges, pending[first_idx]]))
            parents = pending[first_idx][inverse_idx]
            pending, parents = pending[pending != parents], parents[pending != parents]
        edge_table = np.concatenate(levels, axis=1)
        return cls(buckets, fingerprints, *edge_table[:, np.argsort(edge_table[0])])

    def search(
        self, buckets: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, node indices) for same-bucket matches within `radius`, in batches of bounded size."""
        roots = np.searchsorted(self.buckets, buckets).clip(max=len(self.buckets) - 1)
        query_idx = np.flatnonzero(self.buckets[roots] == buckets)
        stack = [(query_idx, roots[query_idx])]
        while stack:
            query_idx, nodes = stack.pop()
            if len(query_idx) > _VISITS_PER_STEP:
                stack.append((query_idx[_VISITS_PER_STEP:], nodes[_VISITS_PER_STEP:]))
                query_idx = query_idx[:_VISITS_PER_STEP]
                nodes = nodes[:_VISITS_PER_STEP]
            dists = distances(queries[query_idx], self.fingerprints[nodes])
            yield query_idx[dists <= radius], nodes[dists <= radius]

            start = np.searchsorted(
                self.edges, _edge_key(nodes, np.maximum(dists - radius, 0))
            )
            end = np.searchsorted(
                self.edges,
                _edge_key(nodes, np.minimum(dists + radius, _MAX_DISTANCE)),
                side="right",
            )
            edge_counts = end - start
            if total_edges := edge_counts.sum():
                edge_idx = np.repeat(
                    end - np.cumsum(edge_counts), edge_counts
                ) + np.arange(total_edges)
                stack.append(
                    (np.repeat(query_idx, edge_counts), self.children[edge_idx])
                )


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between two int64 arrays."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(parents: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return parents * (_MAX_DISTANCE + 1) + distance
