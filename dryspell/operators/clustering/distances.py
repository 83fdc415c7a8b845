"""Squared Euclidean distances from a batch of vectors to a small set of centres.

This is the only arithmetic that runs outside the JVM. Spark's higher-order array functions are
interpreted per element, and unrolled expressions generate code too large for JIT compilation.
Spark still partitions the vectors and does all grouping.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

# Squared distances are treated as equal if they differ only by floating-point summation error.
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-18

Vector = Sequence[float]


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a column-major matrix with one row per vector."""
    n_dims = len(vectors[0]) if len(vectors) else 1
    return np.asfortranarray(vectors.flatten().to_numpy().reshape(len(vectors), n_dims))


def squared_distances(points: np.ndarray, centres: Sequence[Vector]) -> np.ndarray:
    """Return the squared distance matrix, with one row per centre and one column per point."""
    return np.array([np.square(points - centre).sum(axis=1) for centre in centres])


def find_nearest_centres(
    points: np.ndarray, centres: Sequence[Vector]
) -> dict[str, np.ndarray]:
    """Return each point's nearest ``cluster`` and ``sq_distance``. Ties go to the lowest index."""
    distances = squared_distances(points, centres)
    min_distances = distances.min(axis=0)
    is_nearest = (
        distances <= min_distances * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE
    )
    return {
        "cluster": is_nearest.argmax(axis=0).astype(np.int32),
        "sq_distance": min_distances,
    }


def mean_group_distances(
    points: np.ndarray, cluster_ids: np.ndarray, clusters: Sequence[Mapping]
) -> dict[str, np.ndarray]:
    """Compute the silhouette terms ``a`` and ``b`` for each point.

    ``a`` is the mean squared distance to the other members of the point's cluster, and ``b`` to the
    members of the nearest other cluster. Either is infinite if ``clusters`` has no such members.

    Each cluster has an ``id``, a ``size``, a ``mean`` and a ``spread`` (its members' mean squared
    distance from that mean). The mean squared distance to the members equals the squared distance
    to their mean plus their spread, so no pairwise distances are needed.
    """
    if not clusters:
        return dict.fromkeys(("a", "b"), np.full(len(points), np.inf))
    ids, sizes, means, spreads = (
        np.array([cluster[field] for cluster in clusters])
        for field in ("id", "size", "mean", "spread")
    )
    is_own = cluster_ids[:, np.newaxis] == ids

    # Rank all clusters with one matrix product. This loses precision, so recompute the distances
    # to the two selected clusters directly.
    origin = means.mean(axis=0)
    centred_means = means - origin
    scores = (
        np.square(centred_means).sum(axis=1)
        + spreads
        - 2 * (points - origin) @ centred_means.T
    )
    own_idx = is_own.argmax(axis=1)
    neighbour_idx = np.where(is_own, np.inf, scores).argmin(axis=1)
    own_distance, neighbour_distance = (
        np.square(points - means[idx]).sum(axis=1) + spreads[idx]
        for idx in (own_idx, neighbour_idx)
    )
    n_peers = np.where(is_own.any(axis=1), sizes[own_idx] - 1, 0)
    return {
        "a": np.where(
            n_peers > 0, own_distance * sizes[own_idx] / np.maximum(n_peers, 1), np.inf
        ),
        "b": np.where(is_own.all(axis=1), np.inf, neighbour_distance),
    }
