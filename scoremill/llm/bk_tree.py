"""Vectorised BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored as flat arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, all matches
within ``radius`` of a query at distance ``d`` are in subtrees keyed ``d - radius .. d + radius``.
"""

from collections.abc import Iterator

import numpy as np

from scoremill.llm.texts import concat_ranges

_KEYS_PER_NODE = 65
_VISITS_PER_BATCH = 1 << 16


def grow(fingerprints: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert the fingerprints in order under their ``roots`` and return their parent indices.

    A root is its own parent. Each iteration moves all pending fingerprints down one level.
    """
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        keys = _edge_keys(fingerprints, parents[pending], pending)
        _, first_indices, edge_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        edge_children = pending[first_indices][edge_ids]
        has_collision = edge_children != pending
        pending = pending[has_collision]
        parents[pending] = edge_children[has_collision]
    return parents


def within(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree for earlier nodes within ``radius``, yielding pairs in batches."""
    children = np.flatnonzero(parents != np.arange(len(parents)))
    keys = _edge_keys(fingerprints, parents[children], children)
    order = np.argsort(keys)
    children, keys = children[order], keys[order]
    stack = [(queries, roots)]
    while stack:
        queries, nodes = stack.pop()
        if len(queries) > _VISITS_PER_BATCH:
            stack.append((queries[_VISITS_PER_BATCH:], nodes[_VISITS_PER_BATCH:]))
            queries = queries[:_VISITS_PER_BATCH]
            nodes = nodes[:_VISITS_PER_BATCH]
        # Safe to prune: descendants are inserted later, and pairs are found from their later node.
        is_earlier = nodes < queries
        queries = queries[is_earlier]
        nodes = nodes[is_earlier]
        if len(queries):
            distances = _hamming_distances(fingerprints, queries, nodes)
            yield queries[distances <= radius], nodes[distances <= radius]
            base_keys = nodes * _KEYS_PER_NODE
            start = np.searchsorted(keys, base_keys + np.maximum(distances - radius, 0))
            end = np.searchsorted(
                keys, base_keys + np.minimum(distances + radius, 64), "right"
            )
            stack.append(
                (
                    np.repeat(queries, end - start),
                    children[concat_ranges(start, end - start)],
                )
            )


def _edge_keys(
    fingerprints: np.ndarray, parents: np.ndarray, children: np.ndarray
) -> np.ndarray:
    return parents * _KEYS_PER_NODE + _hamming_distances(
        fingerprints, parents, children
    )


def _hamming_distances(
    fingerprints: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(fingerprints[left] ^ fingerprints[right]).astype(np.int64)
