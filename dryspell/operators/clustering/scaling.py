"""Standardize features to zero mean and unit sample standard deviation, per feature set."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    posexplode,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from dryspell.functions.records import nested_literal
from dryspell.operators.clustering.features import (
    FEATURE_SETS,
    FeatureSet,
    per_feature_set,
)
from dryspell.sources.scratch import materialize

# Means of equal values can differ by floating-point error. Treat a feature as constant if its range
# is at most this fraction of its magnitude; scaling it would amplify that error to unit variance.
_CONSTANT_RANGE = 1e-12


@dataclass(frozen=True)
class Scaling:
    """A feature set's vector count and per-feature mean and standard deviation (0 if constant)."""

    size: int = 0
    means: Sequence[float] = ()
    stddevs: Sequence[float] = ()

    @property
    def total_squares(self) -> float:
        """The total sum of squares of the standardized vectors, equal to the WCSS for k = 1."""
        return float(np.count_nonzero(self.stddevs) * (self.size - 1))

    def apply(self, features: np.ndarray | Sequence[float]) -> np.ndarray:
        """Standardize a vector or a matrix of row vectors. Constant features map to 0."""
        return np.subtract(features, self.means) / [
            stddev or np.inf for stddev in self.stddevs
        ]


@dataclass(frozen=True)
class FeatureSpace:
    """Materialized vectors and the scaling parameters of each non-empty feature set."""

    vectors: DataFrame
    scalings: Mapping[str, Scaling]

    def scaling(self, feature_set: str) -> Scaling:
        """Return the feature set's scaling, or an empty ``Scaling`` if it has no vectors."""
        return self.scalings.get(feature_set, Scaling())


def standardize(vectors: DataFrame) -> FeatureSpace:
    """Checkpoint the vectors for reuse during fitting, and compute all scalings in one pass."""
    return standardize_stored(materialize(vectors))


def standardize_stored(vectors: DataFrame) -> FeatureSpace:
    """Like ``standardize``, for vectors read directly from a checkpoint or a stored table."""
    has_variance = F.max("value") - F.min("value") > _CONSTANT_RANGE * F.max(
        F.abs("value")
    )
    moments = (
        vectors.select("feature_set", posexplode("features").alias("place", "value"))
        .groupBy("feature_set", "place")
        .agg(
            count("*"),
            avg("value"),
            when(has_variance, stddev_samp("value")).otherwise(0.0),
        )
    )
    scalings = {}
    for name, feature_stats in groupby(
        sorted(moments.collect()), key=lambda row: row.feature_set
    ):
        _, _, counts, means, stddevs = zip(*feature_stats)
        scalings[name] = Scaling(counts[0], means, stddevs)
    return FeatureSpace(vectors, scalings)


def z_scores(
    space: FeatureSpace, sets: Sequence[FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Return the raw value, scaling parameters and z-score per feature set, state and level."""

    def build_stats_literal(fs: FeatureSet) -> Column:
        scaling = space.scaling(fs.name)
        return nested_literal(
            [
                {"feature": level, "mean": mean, "stddev": stddev}
                for level, mean, stddev in zip(
                    fs.levels, scaling.means, scaling.stddevs
                )
            ],
            "array<struct<feature string, mean double, stddev double>>",
        )

    stats = get(per_feature_set(sets, build_stats_literal), "place")
    return space.vectors.select(
        "*", posexplode("features").alias("place", "raw_value")
    ).select(
        "feature_set",
        "state_abb",
        stats["feature"].alias("feature"),
        "raw_value",
        stats["mean"].alias("feature_mean"),
        stats["stddev"].alias("feature_stddev"),
        zeroifnull(try_divide(col("raw_value") - stats["mean"], stats["stddev"])).alias(
            "z"
        ),
    )
