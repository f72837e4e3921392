"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

Each child of a node is at a distinct Hamming distance from it, shared by the child's whole subtree.
By the triangle inequality, a search only needs to follow edges whose distance is within the radius
of the query's distance to the node. A forest is stored as flat arrays: the fingerprints of all
trees, the tree offsets, and each node's parent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfloom.llm.arrays import concat_ranges

_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 16


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each node's parent index within its tree, or -1 for the root (the first node)."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = roots - 1
    pending = np.flatnonzero(np.arange(len(roots)) > roots)
    ancestors = roots[pending]
    while len(pending):
        edges = _edge_keys(
            ancestors,
            _hamming_distances(fingerprints[pending], fingerprints[ancestors]),
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        parents[pending[first_indices]] = ancestors[first_indices]
        ancestors = pending[first_indices][inverse]
        pending, ancestors = (
            pending[pending != ancestors],
            ancestors[pending != ancestors],
        )
    return parents - roots


def search_trees(
    fingerprints: np.ndarray,
    offsets: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree for nodes within ``radius``.

    Yields matches as ``(query indices, node indices)`` in batches of bounded size.
    """
    children = np.flatnonzero(parents >= 0)
    parent_nodes = (parents + np.repeat(offsets[:-1], np.diff(offsets)))[children]
    edges = _edge_keys(
        parent_nodes,
        _hamming_distances(fingerprints[children], fingerprints[parent_nodes]),
    )
    order = np.argsort(edges)
    edges, children = edges[order], children[order]

    stack = [(np.arange(len(queries)), offsets[tree_ids])]
    while stack:
        query_ids, nodes = stack.pop()
        if len(nodes) > _VISIT_BATCH_SIZE:
            stack.append((query_ids[_VISIT_BATCH_SIZE:], nodes[_VISIT_BATCH_SIZE:]))
            query_ids = query_ids[:_VISIT_BATCH_SIZE]
            nodes = nodes[:_VISIT_BATCH_SIZE]
        distances = _hamming_distances(queries[query_ids], fingerprints[nodes])
        yield query_ids[distances <= radius], nodes[distances <= radius]

        min_distances, max_distances = np.clip(
            [distances - radius, distances + radius], 0, _DISTANCES - 1
        )
        starts = np.searchsorted(edges, _edge_keys(nodes, min_distances))
        counts = (
            np.searchsorted(edges, _edge_keys(nodes, max_distances), side="right")
            - starts
        )
        if counts.any():
            stack.append(
                (np.repeat(query_ids, counts), children[concat_ranges(starts, counts)])
            )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_keys(nodes: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return nodes * _DISTANCES + distances
