"""Brute-force reference implementations of clustering metrics, for small inputs."""

from itertools import combinations

import numpy as np

from dryspell.plans.summaries_sql import STATE_LEVEL_MATRIX
from tests.support import run_sql

COLUMNS = {
    "with_d0": ["d0", "d1", "d2", "d3", "d4"],
    "without_d0": ["d1", "d2", "d3", "d4"],
}


def load_state_features(data_dir, feature_set, query=STATE_LEVEL_MATRIX):
    """Return the sorted state codes and unscaled feature matrix for the feature set."""
    columns = COLUMNS[feature_set]
    rows = (
        run_sql(query, data_dir).select(["state_abb", *columns]).drop_null().to_pylist()
    )
    rows.sort(key=lambda row: row["state_abb"])
    features = np.array([[row[name] for name in columns] for row in rows])
    return [row["state_abb"] for row in rows], features


def standardized(features, like=None):
    """Return z-scores using the mean and sample stddev of ``like`` (default: ``features``)."""
    like = features if like is None else like
    stddevs = like.std(axis=0, ddof=1)
    return (features - like.mean(axis=0)) / np.where(stddevs > 1e-12, stddevs, np.inf)


def squared_distances(points, other_points):
    """Return the pairwise squared Euclidean distances, with one row per point."""
    return np.square(points[:, np.newaxis] - np.asarray(other_points)).sum(axis=2)


def assign_nearest_centroids(points, centroids):
    """Return the index of each point's nearest centroid."""
    return squared_distances(points, centroids).argmin(axis=1)


def cluster_means(points, labels):
    """Return the centroid of each cluster. Labels must be consecutive integers starting at 0."""
    assert set(labels) == set(range(max(labels) + 1))
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(max(labels) + 1)]
    )


def assert_converged(points, labels):
    """Assert that another full k-means iteration reduces the squared error by at most 1%."""
    centroids = cluster_means(points, labels)
    sse = np.square(points - centroids[labels]).sum()
    next_centroids = cluster_means(points, assign_nearest_centroids(points, centroids))
    assert (
        squared_distances(points, next_centroids).min(axis=1).sum()
        >= 0.99 * sse - 1e-12
    )


def assert_ordered_by_severity(features, labels):
    """Assert that clusters are numbered in ascending order of centroid severity."""
    severities = cluster_means(features, labels) @ np.arange(6 - features.shape[1], 6)
    assert (np.diff(severities) >= -1e-9).all()


def silhouettes(points, labels):
    """Compute each point's silhouette score from all pairwise squared distances."""
    scores = []
    for i, distances in enumerate(squared_distances(points, points)):
        same_cluster = (labels == labels[i]) & (np.arange(len(labels)) != i)
        b = min(
            distances[labels == other].mean() for other in set(labels) - {labels[i]}
        )
        a = distances[same_cluster].mean() if same_cluster.any() else b
        scores.append((b - a) / max(a, b) if a != b else 0.0)
    return np.array(scores)


def agreement(labels_a, labels_b):
    """Return the Rand index: the fraction of point pairs on which two clusterings agree."""
    pairs = combinations(range(len(labels_a)), 2)
    return np.mean(
        [(labels_a[i] == labels_a[j]) == (labels_b[i] == labels_b[j]) for i, j in pairs]
    )
