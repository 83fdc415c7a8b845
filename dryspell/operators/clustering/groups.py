"""Fit drought clusters, order them by severity, and label and summarize them."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from dryspell.functions.dates import AFTER, BEFORE
from dryspell.functions.levels import mean_area_per_level
from dryspell.functions.records import nested_literal, make_struct
from dryspell.functions.values import round_for_comparison, translate
from dryspell.operators import periods
from dryspell.operators.clustering import features, kmeans, silhouette
from dryspell.operators.clustering.distances import find_nearest_centres
from dryspell.operators.clustering.features import (
    FEATURE_SETS,
    WIDE,
    WITH_D0,
    FeatureSet,
)
from dryspell.operators.clustering.model import (
    DEFAULT_SEED,
    Cluster,
    FitSpec,
    Model,
    PredictionSpec,
    assign,
)
from dryspell.operators.clustering.scaling import (
    FeatureSpace,
    standardize,
    standardize_stored,
)
from dryspell.operators.clustering.starts import init_evenly_spaced_centres
from dryspell.operators.combining import create_small_table, union_with_source
from dryspell.schema import DROUGHT_COLUMNS, LEVEL_COLUMNS, READING_KEY, SPLIT_YEAR
from dryspell.sources.scratch import materialize

_SEVERITY_DECIMALS = 9
_AXIS_HEADROOM = 1.1


def fit_profiles(
    space: FeatureSpace,
    specs: Sequence[FitSpec],
    sets: Sequence[FeatureSet] = FEATURE_SETS,
) -> list[Model]:
    """Fit models on drought profiles and number their clusters by ascending severity."""
    sets_by_name = {fs.name: fs for fs in sets}

    def get_severity(model: Model, cluster: Cluster) -> float:
        feature_set = sets_by_name[model.fit.feature_set]
        return round(feature_set.weighted_area(cluster.profile), _SEVERITY_DECIMALS)

    return kmeans.renumber_clusters(
        space.vectors, kmeans.fit_models(space, specs), get_severity
    )


def fit_final_models(
    space: FeatureSpace,
    sets: Sequence[FeatureSet] = FEATURE_SETS,
    seed: int = DEFAULT_SEED,
) -> list[Model]:
    """Fit one model per feature set, using its final number of clusters."""
    return fit_profiles(space, [FitSpec(fs.name, fs.k, seed) for fs in sets], sets)


def label_states(
    space: FeatureSpace, model: Model, feature_set: FeatureSet
) -> DataFrame:
    """Return the features, cluster and cluster name (if any) of each state in the feature set."""
    cluster_name = translate(col("cluster"), dict(enumerate(feature_set.cluster_names)))
    return assign(space.vectors, [model]).select(
        "state_abb",
        *feature_set.unpacked(),
        "cluster",
        cluster_name.alias("cluster_name"),
    )


def memberships(space: FeatureSpace, models: Sequence[Model]) -> DataFrame:
    """Return k, the assigned cluster and its size for each state and model of its feature set."""
    metadata = [
        {"k": model.fit.k, "sizes": [c.size for c in model.clusters]}
        for model in models
    ]
    model_info = get(
        nested_literal(metadata, "array<struct<k int, sizes array<bigint>>>"), "model"
    )
    n_members = get(model_info["sizes"], "cluster").alias("n_members")
    return assign(space.vectors, models).select(
        "feature_set", "state_abb", model_info["k"].alias("k"), "cluster", n_members
    )


def score_states(space: FeatureSpace, model: Model) -> DataFrame:
    """Return each state's cluster and silhouette score, with the mean score across all states."""
    (mean_score,) = silhouette.score_models(space.vectors, [model])
    return silhouette.score_members(space.vectors, [model]).select(
        "state_abb",
        "cluster",
        "silhouette",
        lit(mean_score).cast("double").alias("mean_silhouette"),
    )


def build_cluster_profiles(
    space: FeatureSpace,
    models: Sequence[Model],
    sets: Sequence[FeatureSet] = FEATURE_SETS,
) -> DataFrame:
    """Return each cluster's size, raw feature means and severity, given one model per set."""
    rows = (
        {
            "feature_set": fs.name,
            "cluster": cluster_id,
            "n_states": cluster.size,
            **{f"mean_{name}": mean for name, mean in zip(fs.columns, cluster.profile)},
            "severity": fs.weighted_area(cluster.profile) / 100,
        }
        for fs, model in zip(sets, models, strict=True)
        for cluster_id, cluster in enumerate(model.clusters)
    )
    mean_fields = ", ".join(f"mean_{name} double" for name in DROUGHT_COLUMNS)
    schema = f"feature_set string, cluster int, n_states bigint, {mean_fields}, severity double"
    return create_small_table(space.vectors.sparkSession, rows, schema)


def build_radar_polygons(
    cluster_profiles: DataFrame, sets: Sequence[FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Convert each cluster profile to a closed polygon whose last vertex repeats the first.

    The radar charts of a feature set share an axis limit 10% above their maximum value.
    """

    def build_polygon(fs: FeatureSet) -> Column:
        points = [
            make_struct(
                feature=level,
                angle=math.tau * i / len(fs.levels),
                value=col(f"mean_{LEVEL_COLUMNS[level]}"),
            )
            for i, level in enumerate(fs.levels)
        ]
        return array(*points, points[0])

    vertices = posexplode(features.per_feature_set(sets, build_polygon)).alias(
        "vertex", "corner"
    )
    max_value = F.max("value").over(Window.partitionBy("feature_set"))
    return (
        cluster_profiles.select("feature_set", "cluster", vertices, "n_states")
        .select("feature_set", "cluster", "vertex", "corner.*", "n_states")
        .withColumn("axis_max", _AXIS_HEADROOM * max_value)
    )


def compare_feature_sets(space: FeatureSpace, models: Sequence[Model]) -> DataFrame:
    """Return each state's cluster per feature set, and how many states share that combination."""
    set_names = [model.fit.feature_set for model in models]
    states = materialize(
        _pivot_clusters(assign(space.vectors, models), "feature_set", set_names)
    )
    # A struct join key is null-safe. The models' cluster counts bound the number of combinations.
    states = states.withColumn("combination", struct(*states.columns[1:]))
    counts = states.groupBy("combination").agg(count("*").alias("n_same_pair"))
    return states.join(broadcast(counts), "combination").drop("combination")


def cluster_from_fixed_centres(
    space: FeatureSpace, feature_set: FeatureSet = WITH_D0
) -> DataFrame:
    """Cluster the states using initial centres evenly spaced across their severity ranking."""
    order_by = [
        round_for_comparison(feature_set.weighted_area(col("features"))),
        "state_abb",
    ]
    initial_model = init_evenly_spaced_centres(
        space, FitSpec(feature_set.name, feature_set.k), order_by
    )
    model = kmeans.fit_from_initial_model(space.vectors, initial_model)
    sizes = nested_literal(
        [cluster.size for cluster in model.clusters], "array<bigint>"
    )
    return assign(space.vectors, [model]).select(
        "state_abb", "cluster", get(sizes, "cluster").alias("n_members")
    )


def compare_period_clusters(
    readings: DataFrame, feature_set: FeatureSet = WITH_D0, split_year: int = SPLIT_YEAR
) -> DataFrame:
    """Fit scaling and clusters on the earlier period, then compare assignments across periods."""
    matrices = materialize(
        periods.split(readings, split_year)
        .groupBy("state_abb", "period")
        .agg(*mean_area_per_level())
    )
    vectors = {
        period: features.state_vectors(
            matrices.filter(col("period") == period), [feature_set]
        )
        for period in (BEFORE, AFTER)
    }
    models = fit_final_models(standardize_stored(vectors[BEFORE]), [feature_set])
    return (
        _pivot_clusters(
            assign(union_with_source(vectors, "period"), models),
            "period",
            list(vectors),
        )
        .filter(isnotnull("cluster_before"))
        .withColumn("shift", col("cluster_after") - col("cluster_before"))
    )


def cluster_weekly_readings(area_shares: DataFrame) -> DataFrame:
    """Cluster the individual readings in the wide area table by drought condition."""
    space = standardize(features.reading_vectors(area_shares))
    models = fit_final_models(space, [WITH_D0])
    return assign(space.vectors, models).select(
        *READING_KEY, *WITH_D0.unpacked(), "cluster"
    )


def cluster_wide(vectors: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Standardize and cluster ``features.wide_vectors``, numbering clusters by minimum ``member``.

    Adds ``cluster`` and ``sq_distance``, the standardized squared distance to the cluster's mean.
    """

    def predict_with_distance(
        points: np.ndarray, model: Model
    ) -> dict[str, np.ndarray]:
        labels = find_nearest_centres(points, model.centres)["cluster"]
        means = np.array([cluster.mean for cluster in model.clusters])
        return {
            "cluster": labels,
            "sq_distance": np.square(points - means[labels]).sum(axis=1),
        }

    space = standardize(vectors)
    models = kmeans.renumber_clusters(
        space.vectors, kmeans.fit_models(space, [FitSpec(WIDE, k, seed)])
    )
    prediction_spec = PredictionSpec(
        "cluster int, sq_distance double", predict_with_distance
    )
    return assign(space.vectors, models, prediction_spec).drop("model")


def _pivot_clusters(
    assignments: DataFrame, pivot_col: str, values: Sequence[str]
) -> DataFrame:
    """Pivot assignments to one row per state, with a ``cluster_<value>`` column per given value."""
    cluster_cols = (
        F.max(when(col(pivot_col) == value, col("cluster"))).alias(f"cluster_{value}")
        for value in values
    )
    return assignments.groupBy("state_abb").agg(*cluster_cols)
