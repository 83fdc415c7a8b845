"""Jobs that cluster states, readings and other entities by their feature vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dryspell.functions.levels import at_levels
from dryspell.operators import exploration, validation
from dryspell.operators.clustering import (
    features,
    groups,
    neighbours,
    selection,
    silhouette,
)
from dryspell.operators.clustering.features import (
    FEATURE_SETS,
    WITH_D0,
    WITHOUT_D0,
    FeatureSet,
)
from dryspell.operators.clustering.scaling import (
    FeatureSpace,
    standardize,
    standardize_stored,
    z_scores,
)
from dryspell.plans.readings import read_cleaned
from dryspell.sources import tables
from dryspell.sources.outputs import OutputFolder
from dryspell.sources.scratch import materialize

VECTOR_DIMENSIONS = 64


def read_state_feature_space(
    spark: SparkSession, data_dir: str, sets: Sequence[FeatureSet] = FEATURE_SETS
) -> FeatureSpace:
    """Return standardized drought feature vectors per state for downstream jobs."""
    levels = sorted({level for feature_set in sets for level in feature_set.levels})
    readings = read_cleaned(spark, data_dir).filter(at_levels(levels))
    matrix = exploration.state_level_matrix(readings, levels)
    return standardize(features.state_vectors(matrix, sets))


def state_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the clustering feature matrix: each state's mean area per drought level.

    Writes and returns ``state_feature_matrix``. Also writes its shape to ``feature_matrix_shape``.
    """
    matrix = exploration.state_level_matrix(read_cleaned(spark, data_dir))
    folder = OutputFolder(spark, output_dir)
    stored = folder.write("state_feature_matrix", features.flag_complete(matrix))
    folder.write("feature_matrix_shape", validation.table_shape(stored))
    return stored


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of the state features, with and without D0."""
    return z_scores(read_state_feature_space(spark, data_dir))


def cluster_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: FeatureSet = WITH_D0,
) -> DataFrame:
    """Assign states to labelled clusters (four by default) based on their drought profiles.

    Writes ``assignments``, ``omitted_states``, the cluster ``profiles`` and the silhouette
    ``score`` under ``clusters_<feature set>``. Returns ``assignments``.
    """
    feature_sets = [feature_set]
    matrix = materialize(exploration.state_level_matrix(read_cleaned(spark, data_dir)))
    space = standardize_stored(features.state_vectors(matrix, feature_sets))
    models = groups.fit_final_models(space, feature_sets)
    results = {
        "assignments": groups.label_states(space, models[0], feature_set),
        "omitted_states": features.omitted_states(matrix, feature_sets),
        "profiles": groups.build_cluster_profiles(space, models, feature_sets),
        "score": selection.scores(space, models),
    }
    folder = OutputFolder(spark, output_dir).subfolder(f"clusters_{feature_set.name}")
    return folder.write_all(results)["assignments"]


def cluster_states_without_d0(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign states to three labelled clusters, excluding D0 from the features.

    Writes the same tables as ``cluster_states``.
    """
    return cluster_states(spark, data_dir, output_dir, WITHOUT_D0)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the clusters of both final models in original units, from mild to severe."""
    space = read_state_feature_space(spark, data_dir)
    return groups.build_cluster_profiles(space, groups.fit_final_models(space))


def cluster_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build radar chart polygons for the clusters of both final models."""
    return groups.build_radar_polygons(cluster_profiles(spark, data_dir))


def cluster_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's cluster assignment with and without D0."""
    space = read_state_feature_space(spark, data_dir)
    return groups.compare_feature_sets(space, groups.fit_final_models(space))


def state_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-state silhouette scores for the four-cluster model to identify poor fits."""
    space = read_state_feature_space(spark, data_dir, [WITH_D0])
    (model,) = groups.fit_final_models(space, [WITH_D0])
    return groups.score_states(space, model)


def similar_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's five nearest neighbours by drought profile."""
    return neighbours.nearest_states(
        read_state_feature_space(spark, data_dir, [WITH_D0]), WITH_D0.name
    )


def kmeans_fixed_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the states with fixed initial centroids, so results are seed-independent."""
    return groups.cluster_from_fixed_centres(
        read_state_feature_space(spark, data_dir, [WITH_D0])
    )


def cluster_shift_between_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters on data through 2011 and report which states changed cluster afterwards."""
    return groups.compare_period_clusters(read_cleaned(spark, data_dir))


def cluster_weekly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster individual weekly readings into four types of drought condition."""
    return groups.cluster_weekly_readings(
        tables.read_companions(spark, data_dir)["area_pct"]
    )


def cluster_wide_vectors(
    spark: SparkSession, data_dir: str, k: int = 4, dimensions: int = VECTOR_DIMENSIONS
) -> DataFrame:
    """Standardize and cluster a feature matrix with one vector per entity."""
    clustered = groups.cluster_wide(_read_wide_vectors(spark, data_dir, dimensions), k)
    return clustered.select("vec_id", "cluster", "sq_distance")


def silhouette_of_labels(
    spark: SparkSession, data_dir: str, dimensions: int = VECTOR_DIMENSIONS
) -> DataFrame:
    """Compute silhouette scores for existing vector labels, such as manually assigned ones."""
    return silhouette.score_labels(_read_wide_vectors(spark, data_dir, dimensions))


def _read_wide_vectors(
    spark: SparkSession, data_dir: str, dimensions: int
) -> DataFrame:
    vectors = tables.read_vectors(spark, data_dir)
    return features.wide_vectors(vectors, "vec_id", "embedding", dimensions)
