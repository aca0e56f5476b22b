"""Vantage-point tree (Yianilos, 1993) for maximum inner product search within one shard.

Vectors are scaled into the unit ball and augmented with one coordinate to lie on the sphere. For a
unit query, a larger inner product then equates to a smaller Euclidean distance (Bachrach et al., 2014).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Floating-point tolerances: absolute for distances on the sphere, relative to the norms for products.
_DISTANCE_SLACK = 1e-6
_PRODUCT_SLACK = 1e-12


class VantageTree(NamedTuple):
    """A complete binary tree over ``vectors``, which are stored in leaf order.

    Node ``n`` has two children: ``2n + 1`` holds the half of its vectors within ``radii[n]`` of the
    augmented ``pivots[n]``, and ``2n + 2`` holds the rest.
    """

    vectors: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray


def build_tree(vectors: np.ndarray, leaf_size: int) -> tuple[VantageTree, np.ndarray]:
    """Return the tree and the original row index of each of its vectors."""
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    points = np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )

    num_internal_nodes = 2 ** ((len(points) - 1) // leaf_size).bit_length() - 1
    order = np.arange(len(points))
    spans = [(0, len(points))]
    pivots = np.zeros((num_internal_nodes, points.shape[1]))
    radii = np.zeros(num_internal_nodes)
    for node in range(num_internal_nodes):
        low, high = spans[node]
        middle = (low + high) // 2
        members = order[low:high]
        # Pivot on the last member: it is furthest from the parent's pivot, so it lies at the edge.
        pivots[node] = points[members[-1]]
        distances = _products_to_distances(points[members] @ pivots[node])
        by_distance = np.argsort(distances, kind="stable")
        radii[node] = distances[by_distance[middle - low]]
        order[low:high] = members[by_distance]
        spans += [(low, middle), (middle, high)]
    return VantageTree(vectors[order], pivots, radii), order


def search_tree(
    tree: VantageTree, queries: np.ndarray, k: int, relaxation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector row indices of each query's top ``k`` matches, including ties.

    Each query scans its own leaf first, then backtracks. A subtree is pruned if ``relaxation``
    times its triangle-inequality lower bound exceeds the distance to the ``k``-th best match.
    """
    unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
    scaled = tree.vectors / np.abs(tree.vectors).max()
    norms = np.linalg.norm(scaled, axis=1)
    scaled = scaled / norms.max()
    tolerance = _PRODUCT_SLACK * norms / norms.max()

    margins = _products_to_distances(unit_queries @ tree.pivots[:, :-1].T) - tree.radii
    top_scores = np.full((len(queries), k), -np.inf)
    initial_leaf = np.full(len(queries), -1)

    def iter_leaves(
        node: int, low: int, high: int, query_indices: np.ndarray, backtrack: bool
    ) -> Iterator[tuple]:
        if node >= len(tree.radii):
            yield node, low, high, query_indices
            return
        middle = (low + high) // 2
        for child, span, sign in ((1, (low, middle), 1), (2, (middle, high), -1)):
            bound = sign * margins[query_indices, node]
            if backtrack:
                should_visit = relaxation * (
                    bound - _DISTANCE_SLACK
                ) <= _products_to_distances(top_scores[query_indices, 0])
            else:
                should_visit = (bound < 0) | ((bound == 0) & (child == 1))
            if should_visit.any():
                yield from iter_leaves(
                    2 * node + child, *span, query_indices[should_visit], backtrack
                )

    candidates = []
    for backtrack in (False, True):
        for leaf, low, high, query_indices in iter_leaves(
            0, 0, len(scaled), np.arange(len(queries)), backtrack
        ):
            query_indices = query_indices[initial_leaf[query_indices] != leaf]
            if not backtrack:
                initial_leaf[query_indices] = leaf
            products = unit_queries[query_indices] @ scaled[low:high].T
            merged = np.partition(
                np.hstack([top_scores[query_indices], products]), -k, axis=1
            )
            top_scores[query_indices] = merged[:, -k:]
            products += tolerance[low:high]
            rows, columns = np.nonzero(products >= top_scores[query_indices, :1])
            candidates.append(
                (query_indices[rows], low + columns, products[rows, columns])
            )

    query_rows, vector_rows, products = map(
        np.concatenate, zip(*candidates, strict=True)
    )
    is_top_k = products >= top_scores[query_rows, 0]
    return query_rows[is_top_k], vector_rows[is_top_k]


def _products_to_distances(products: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(0, 2 - 2 * products))
