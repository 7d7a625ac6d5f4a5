"""Brute-force reference implementations of the models and metrics, for in-memory inputs."""

import numpy as np


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - others[None], axis=2)


def lloyd(
    points: np.ndarray, centroids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for iteration in range(1, 301):
        labels = distances(points, centroids).argmin(axis=1)
        updated = [
            points[labels == i].mean(0) if i in labels else old
            for i, old in enumerate(centroids)
        ]
        shift, centroids = np.square(updated - centroids).sum(), np.array(updated)
        if shift <= tolerance:
            break
    return centroids, iteration


def inertia(points: np.ndarray, centroids: np.ndarray) -> float:
    return np.square(distances(points, centroids).min(axis=1)).sum()


def best_kmeans_inertia(points: np.ndarray, n_clusters: int, n_init: int = 10) -> float:
    """Return the lowest inertia across `n_init` runs of k-means++."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(n_init):
        centroids = rng.choice(points, 1)
        while len(centroids) < n_clusters:
            cost = np.square(distances(points, centroids).min(axis=1))
            centroids = np.vstack([centroids, rng.choice(points, p=cost / cost.sum())])
        inertias.append(inertia(points, lloyd(points, centroids, 1e-4)[0]))
    return min(inertias)


def silhouette(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the silhouette coefficient of each point."""
    scores = []
    for row, label in zip(distances(points, points), labels):
        n_peers = (labels == label).sum() - 1
        intra = row[labels == label].sum() / max(n_peers, 1)
        inter = min(
            row[labels == other].mean() for other in np.unique(labels) if other != label
        )
        scores.append(
            (inter - intra) / max(intra, inter)
            if n_peers and max(intra, inter)
            else 0.0
        )
    return np.array(scores)


def auc(labels, scores) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly. Ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((margins > 0).mean() + (margins == 0).mean() / 2)
