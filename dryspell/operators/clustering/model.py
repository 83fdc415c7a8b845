"""K-means model classes and batch prediction with multiple models."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline_outer

from dryspell.operators.clustering.distances import (
    Vector,
    as_matrix,
    find_nearest_centres,
)
from dryspell.operators.clustering.scaling import Scaling
from dryspell.operators.combining import union_tables

DEFAULT_SEED = 42

_REPORTED_DECIMALS = 10


@dataclass(frozen=True)
class FitSpec:
    """The feature set and hyperparameters used to fit one model."""

    feature_set: str
    k: int
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")


@dataclass(frozen=True)
class Cluster:
    """A cluster centre and, once computed, statistics for the vectors assigned to it.

    ``squared_error`` is the sum of their squared distances to the centre. ``mean`` is their mean in
    standardized units, like the centre, and ``profile`` is their mean in the original units.
    """

    centre: Vector
    size: int = 0
    squared_error: float = 0.0
    mean: Vector = ()
    profile: Vector = ()

    @property
    def gain(self) -> float:
        """The reduction in squared error from moving the centre to the mean."""
        return self.size * math.dist(self.centre, self.mean) ** 2 if self.size else 0.0


@dataclass(frozen=True)
class Model:
    """A k-means model and its feature scaling. A cluster's ID is its index in ``clusters``."""

    fit: FitSpec
    scaling: Scaling
    clusters: Sequence[Cluster]
    iterations: int = 0

    @property
    def centres(self) -> list[Vector]:
        """The centres, ordered by cluster ID."""
        return [cluster.centre for cluster in self.clusters]

    @property
    def wcss(self) -> float:
        """The within-cluster sum of squared distances from each vector to its centre."""
        return math.fsum(cluster.squared_error for cluster in self.clusters)

    def centres_json(self) -> str:
        """Serialize the centres as a JSON array of arrays, rounded to be stable across runs."""
        return json.dumps(
            [
                [round(x, _REPORTED_DECIMALS) + 0.0 for x in centre]
                for centre in self.centres
            ]
        )


@dataclass(frozen=True)
class PredictionSpec:
    """A DDL output schema and the function that computes its fields from standardized vectors."""

    fields: str
    compute: Callable[[np.ndarray, Model], Mapping[str, np.ndarray]]


NEAREST_CENTRE = PredictionSpec(
    "cluster int, sq_distance double",
    lambda points, model: find_nearest_centres(points, model.centres),
)


def assign(
    vectors: DataFrame, models: Sequence[Model], spec: PredictionSpec = NEAREST_CENTRE
) -> DataFrame:
    """Return one prediction row per vector and model of its feature set, without a shuffle.

    Adds ``model``, the index into ``models``, and the fields defined by ``spec``.
    """
    # Use inline_outer: with inline, the optimizer adds a filter that evaluates the models again.
    return evaluate(vectors, models, spec).select(
        *vectors.columns, inline_outer("outcomes")
    )


def evaluate(
    vectors: DataFrame, models: Sequence[Model], spec: PredictionSpec = NEAREST_CENTRE
) -> DataFrame:
    """Add an ``outcomes`` array with one struct per matching model, dropping unmatched vectors."""
    return union_tables(
        vectors.filter(col("feature_set") == name).withColumn(
            "outcomes", _build_prediction_column(set_models, spec)
        )
        for name, set_models in _index_models_by_set(models).items()
    )


def split_by_feature_set(
    batches: Iterable[pa.RecordBatch], models: Sequence[Model]
) -> Iterator[tuple[pa.RecordBatch, dict[int, Model]]]:
    """Split a task's batches by feature set, yielding the rows and their models keyed by index."""
    models_by_set = _index_models_by_set(models)
    for batch in batches:
        for name, set_models in models_by_set.items():
            rows = batch.filter(pc.equal(batch["feature_set"], name))
            if len(rows):
                yield rows, set_models


def _index_models_by_set(models: Sequence[Model]) -> dict[str, dict[int, Model]]:
    models_by_set = defaultdict(dict)
    for model_idx, model in enumerate(models):
        models_by_set[model.fit.feature_set][model_idx] = model
    return models_by_set


def _build_prediction_column(
    models: Mapping[int, Model], spec: PredictionSpec
) -> Column:
    @arrow_udf(f"array<struct<model int, {spec.fields}>>")
    def apply_models(vectors: pa.Array) -> pa.Array:
        features = as_matrix(vectors)
        results = [
            spec.compute(model.scaling.apply(features), model)
            for model in models.values()
        ]
        fields = {"model": np.tile(np.int32(list(models)), len(features))}
        for name in results[0]:
            fields[name] = np.column_stack([result[name] for result in results]).ravel()
        structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * len(models), structs
        )

    return apply_models("features")
