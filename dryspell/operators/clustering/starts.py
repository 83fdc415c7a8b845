"""K-means initialization. Both methods are independent of row order and partitioning."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from dryspell.functions.values import uniform_hash
from dryspell.operators.clustering.distances import (
    ABSOLUTE_TOLERANCE,
    as_matrix,
    find_nearest_centres,
)
from dryspell.operators.clustering.model import (
    Cluster,
    FitSpec,
    Model,
    split_by_feature_set,
)
from dryspell.operators.clustering.scaling import FeatureSpace
from dryspell.operators.ordering import add_row_numbers


def seeded_starts(space: FeatureSpace, fits: Sequence[FitSpec]) -> list[Model]:
    """Initialize one model per fit with k-means++ (Arthur and Vassilvitskii, 2007).

    Each centre is sampled from all vectors with probability proportional to the squared distance
    to the nearest existing centre. A model gets fewer than k centres if there are too few distinct
    vectors. Each pass samples the next centre for all fits, and fits that differ only in k share
    their first centres.
    """
    max_k_fits = {
        (fit.feature_set, fit.seed): fit for fit in sorted(fits, key=lambda fit: fit.k)
    }
    models = {key: _start(space, fit, []) for key, fit in max_k_fits.items()}
    active_keys = [key for key, model in models.items() if model.scaling.size]
    while active_keys:
        centres_by_index = _sample_next_centres(
            space.vectors, [models[key] for key in active_keys]
        )
        centres_by_key = {
            active_keys[index]: centre
            for index, centre in sorted(centres_by_index.items())
        }
        for key, centre in centres_by_key.items():
            models[key] = replace(
                models[key], clusters=[*models[key].clusters, Cluster(centre)]
            )
        active_keys = [
            key
            for key in centres_by_key
            if len(models[key].clusters) < max_k_fits[key].k
        ]
    return [
        _start(space, fit, models[fit.feature_set, fit.seed].centres[: fit.k])
        for fit in fits
    ]


def init_evenly_spaced_centres(
    space: FeatureSpace, fit: FitSpec, order_by: Sequence[Column | str]
) -> Model:
    """Initialize centres deterministically at the midpoints of k equal ranges of sorted vectors."""
    scaling = space.scaling(fit.feature_set)
    if not scaling.size:
        return _start(space, fit, [])
    positions = [
        (2 * index + 1) * scaling.size // (2 * fit.k) + 1 for index in range(fit.k)
    ]
    ranked = add_row_numbers(
        space.vectors.filter(col("feature_set") == fit.feature_set), order_by
    )
    midpoints = ranked.filter(col("position").isin(positions)).select(
        "position", "features"
    )
    features_by_position = dict(midpoints.collect())
    return _start(
        space,
        fit,
        scaling.apply([features_by_position[position] for position in positions]),
    )


def _start(space: FeatureSpace, fit: FitSpec, centres: Sequence | np.ndarray) -> Model:
    clusters = [Cluster(centre) for centre in np.asarray(centres).tolist()]
    return Model(fit, space.scaling(fit.feature_set), clusters)


def _sample_next_centres(
    vectors: DataFrame, models: Sequence[Model]
) -> dict[int, list[float]]:
    """Sample each model's next centre, keyed by model index. Omit models with no candidates left.

    All models must have the same number of centres. For weighted sampling, each vector's sort key
    is an exponential draw (from a hash of its member, the seed and the centre index) divided by
    its squared distance. Only the vector with the smallest key is collected to the driver.
    """
    seeds = sorted({model.fit.seed for model in models})

    def sample_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, batch_models in split_by_feature_set(batches, models):
            features = as_matrix(batch["features"])
            draws = as_matrix(batch["draws"])
            for model_index, model in batch_models.items():
                points = model.scaling.apply(features)
                weights = np.ones(len(batch))
                if model.clusters:
                    weights = find_nearest_centres(points, model.centres)["sq_distance"]
                candidates = np.flatnonzero(weights > ABSOLUTE_TOLERANCE)
                sort_keys = (
                    -np.log1p(-draws[candidates, seeds.index(model.fit.seed)])
                    / weights[candidates]
                )
                if len(candidates):
                    centre = points[candidates[sort_keys.argmin()]].tolist()
                    best_candidate = {"time": sort_keys.min(), "centre": centre}
                    yield pa.RecordBatch.from_pylist(
                        [{"number": model_index, **best_candidate}]
                    )

    draws = array(*(uniform_hash(["member", "pick"], seed) for seed in seeds))
    next_centres = (
        vectors.withColumn("pick", lit(len(models[0].clusters)))
        .select("feature_set", "features", draws.alias("draws"))
        .mapInArrow(sample_candidates, "number long, time double, centre array<double>")
        .groupBy("number")
        .agg(F.min(struct("time", "centre"))["centre"])
    )
    return dict(next_centres.collect())
