"""Euclidean k-means, implemented as an iterative ``groupBy`` that fits many models at once.

Model selection needs dozens of fits, one per feature set, k and seed. MLlib's ``KMeans`` would scan
the vectors once per model and iteration; here all models are updated in the same pass. MLlib's
initialization also depends on partitioning, doesn't accept initial centres, and may yield fewer
than k clusters.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dryspell.operators.clustering.distances import (
    ABSOLUTE_TOLERANCE,
    as_matrix,
    find_nearest_centres,
)
from dryspell.operators.clustering.model import (
    Cluster,
    FitSpec,
    Model,
    assign,
    split_by_feature_set,
)
from dryspell.operators.clustering.scaling import FeatureSpace
from dryspell.operators.clustering.starts import seeded_starts

MAX_ITERATIONS = 20


def fit_models(
    space: FeatureSpace, specs: Sequence[FitSpec], max_iterations: int = MAX_ITERATIONS
) -> list[Model]:
    """Fit one model per spec on all vectors in its feature set.

    Fitting stops when the centres converge to the cluster means, or after ``max_iterations``
    updates. Each model has k non-empty clusters, unless there are fewer than k distinct vectors,
    and is independent of the other specs in the call.
    """

    def update_model(model: Model) -> Model | None:
        model = _drop_empty_clusters(model)
        return _reseed_empty_cluster(space.vectors, model) or _update_centres(
            model, max_iterations
        )

    fitted = _iterate(space.vectors, seeded_starts(space, specs), update_model)
    return [_drop_empty_clusters(model) for model in fitted]


def fit_from_initial_model(
    vectors: DataFrame, start: Model, iterations: int = MAX_ITERATIONS
) -> Model:
    """Run up to ``iterations`` updates from ``start``. Empty clusters keep their centres."""
    (model,) = _iterate(
        vectors, [start], lambda model: _update_centres(model, iterations)
    )
    return model


def renumber_clusters(
    vectors: DataFrame,
    models: Sequence[Model],
    key: Callable[[Model, Cluster], float] = lambda model, cluster: 0.0,
) -> list[Model]:
    """Renumber each model's clusters from 0 by ascending key, breaking ties by minimum ``member``.

    The cluster IDs produced by fitting are arbitrary. The vectors are read only if there is a tie.
    """
    sort_keys = [
        [[key(model, cluster)] for cluster in model.clusters] for model in models
    ]
    if any(
        model_keys.count(sort_key) > 1
        for model_keys in sort_keys
        for sort_key in model_keys
    ):
        min_members = (
            assign(vectors, models).groupBy("model", "cluster").agg(F.min("member"))
        )
        for model_idx, cluster_id, member in min_members.collect():
            sort_keys[model_idx][cluster_id].append(member)
    return [
        replace(
            model,
            clusters=[
                cluster for _, cluster in sorted(zip(model_keys, model.clusters))
            ],
        )
        for model, model_keys in zip(models, sort_keys)
    ]


def _iterate(
    vectors: DataFrame,
    initial_models: Sequence[Model],
    update_fn: Callable[[Model], Model | None],
) -> list[Model]:
    """Compute cluster statistics and apply ``update_fn`` until it returns None for every model."""
    models = dict(enumerate(initial_models))
    active = {i: model for i, model in models.items() if model.clusters}
    while active:
        models.update(
            zip(active, _compute_cluster_stats(vectors, list(active.values())))
        )
        active = {i: updated for i in active if (updated := update_fn(models[i]))}
    return list(models.values())


def _compute_cluster_stats(vectors: DataFrame, models: Sequence[Model]) -> list[Model]:
    """Compute the size, squared error and mean of every model's clusters in a single pass.

    Each task pre-aggregates its partition, so only the partial totals are shuffled.
    """
    offsets = list(accumulate((len(model.clusters) for model in models), initial=0))
    shape = offsets[-1], 2 + max(len(model.scaling.means) for model in models)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for rows, set_models in split_by_feature_set(batches, models):
            features = as_matrix(rows["features"])
            for model_idx, model in set_models.items():
                nearest = find_nearest_centres(
                    model.scaling.apply(features), model.centres
                )
                model_totals = totals[offsets[model_idx] : offsets[model_idx + 1]]
                for column, values in zip(
                    model_totals.T, [None, nearest["sq_distance"], *features.T]
                ):
                    column += np.bincount(nearest["cluster"], values, len(column))
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.flat[nonzero_indices]}
        )

    features_df = vectors.select("feature_set", "features")
    partial_totals = features_df.mapInArrow(
        aggregate_partition, "cell long, total double"
    )
    merged = np.zeros(shape)
    for flat_idx, total in partial_totals.groupBy("cell").sum("total").collect():
        merged.flat[flat_idx] = total
    return [
        _with_totals(model, merged[offset:]) for model, offset in zip(models, offsets)
    ]


def _with_totals(model: Model, totals: np.ndarray) -> Model:
    """Return the model with cluster stats from rows of size, squared error and feature sums."""
    clusters = []
    for centre, (size, squared_error, *sums) in zip(model.centres, totals.tolist()):
        profile = [total / size for total in sums[: len(centre)] if size]
        mean = model.scaling.apply(profile).tolist() if size else []
        clusters.append(Cluster(centre, int(size), squared_error, mean, profile))
    return replace(model, clusters=clusters)


def _update_centres(model: Model, max_iterations: int) -> Model | None:
    """Move each centre to its cluster mean. Return None on convergence or at ``max_iterations``."""
    gain = sum(cluster.gain for cluster in model.clusters)
    if model.iterations >= max_iterations or gain <= _error_tolerance(model):
        return None
    clusters = [Cluster(cluster.mean or cluster.centre) for cluster in model.clusters]
    return replace(model, clusters=clusters, iterations=model.iterations + 1)


def _reseed_empty_cluster(vectors: DataFrame, model: Model) -> Model | None:
    """Add a centre at the vector farthest from its assigned centre.

    Return None if the model already has k clusters or its error is within tolerance.
    """
    if not (len(model.clusters) < model.fit.k and model.wcss > _error_tolerance(model)):
        return None
    # Cast to float so distances that differ only by rounding error tie; break ties by member.
    farthest_first = [col("sq_distance").cast("float").desc(), "member"]
    farthest = assign(vectors, [model]).orderBy(*farthest_first).first()
    centre = model.scaling.apply(farthest.features).tolist()
    return replace(model, clusters=[*model.clusters, Cluster(centre)])


def _drop_empty_clusters(model: Model) -> Model:
    return replace(
        model, clusters=[cluster for cluster in model.clusters if cluster.size]
    )


def _error_tolerance(model: Model) -> float:
    """Return the largest total squared error attributable to floating-point rounding."""
    return model.scaling.size * ABSOLUTE_TOLERANCE
