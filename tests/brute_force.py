"""Single-machine reference implementations for validating distributed operators and models."""

from collections.abc import Hashable, Iterable, Sequence

import numpy as np

Link = tuple[Hashable, Hashable]


def reference_page_rank(edges: Sequence[Link], damping: float = 0.85) -> dict:
    """Solve PageRank as a linear system; dangling nodes distribute their score uniformly."""
    nodes = {
        node: index
        for index, node in enumerate({endpoint for edge in edges for endpoint in edge})
    }
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes[target], nodes[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores, strict=True))


def reference_depths(start_node: Hashable, edges: Sequence[Link]) -> dict:
    depths, frontier, depth = {}, {start_node}, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier = {
            target for source, target in edges if source in frontier
        } - depths.keys()
        depth += 1
    return depths


def reference_roc_auc(labels: Iterable[bool], scores: Iterable[float]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, counting ties as 0.5."""
    labels = np.array(list(labels), dtype=bool)
    scores = np.array(list(scores))
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def reference_kmeans_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 200
) -> float:
    """Return the lowest within-cluster sum of squares across random restarts of k-means."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)
