"""Jobs that evaluate feature sets, cluster counts and seeds for state clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dryspell.operators.clustering import agreement, selection, silhouette
from dryspell.operators.clustering.features import WITHOUT_D0
from dryspell.operators.clustering.groups import fit_profiles
from dryspell.operators.clustering.model import FitSpec, Model
from dryspell.operators.clustering.scaling import FeatureSpace
from dryspell.operators.clustering.selection import (
    ELBOW_KS,
    SEEDS,
    SILHOUETTE_KS,
    build_param_grid,
)
from dryspell.plans.clusters import read_state_feature_space

ELBOW_COLUMNS = ("feature_set", "k", "n_states", "wcss", "centres")


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for k from 2 to 10, for both feature sets."""
    space = read_state_feature_space(spark, data_dir)
    return selection.summarize_costs(
        space, fit_profiles(space, build_param_grid(ks=ELBOW_KS))
    ).select(*ELBOW_COLUMNS)


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for k from 2 to 6, for both feature sets."""
    scores = _fit_and_score(spark, data_dir, build_param_grid(ks=SILHOUETTE_KS))
    return scores.select("feature_set", "k", "n_states", "silhouette", "centres")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost and silhouette score with and without D0.

    The feature sets differ in dimensionality, so only their silhouette scores are comparable.
    """
    scores = _fit_and_score(spark, data_dir, build_param_grid(ks=SILHOUETTE_KS))
    return scores.select("feature_set", "k", "wcss", "silhouette", "centres")


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit both final models with five seeds and compare their silhouette scores."""
    scores = _fit_and_score(spark, data_dir, build_param_grid(seeds=SEEDS))
    return scores.select("feature_set", "seed", "k", "silhouette", "centres")


def seed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized centroids of the three-cluster model for each seed."""
    space, models = _fit_three_clusters_by_seed(spark, data_dir)
    return selection.centres_by_seed(space, models, WITHOUT_D0.levels)


def seed_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every state's cluster assignment in the three-cluster model for each seed."""
    space, models = _fit_three_clusters_by_seed(spark, data_dir)
    silhouettes = silhouette.score_models(space.vectors, models)
    return selection.assignments_by_seed(space, models, silhouettes)


def seed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the three-cluster assignments for each pair of seeds."""
    space, models = _fit_three_clusters_by_seed(spark, data_dir)
    return agreement.compare_seeds(space.vectors, models).select(
        "seed_a", "seed_b", "n_states", "agreement", "centres_a", "centres_b"
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k for each feature set based on its elbow curve, silhouette score and stability.

    Returns the metrics for every k from 2 to 10, with the selected k flagged as ``chosen``.
    """
    space = read_state_feature_space(spark, data_dir)
    return selection.choose_k(
        space, fit_profiles(space, build_param_grid(ks=ELBOW_KS, seeds=SEEDS))
    )


def _fit_and_score(
    spark: SparkSession, data_dir: str, fits: Sequence[FitSpec]
) -> DataFrame:
    space = read_state_feature_space(spark, data_dir)
    return selection.scores(space, fit_profiles(space, fits))


def _fit_three_clusters_by_seed(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureSpace, list[Model]]:
    space = read_state_feature_space(spark, data_dir, [WITHOUT_D0])
    return space, fit_profiles(space, build_param_grid([WITHOUT_D0], seeds=SEEDS))
