"""Model selection across feature sets, cluster counts and seeds."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    get,
    greatest,
    lit,
    max_by,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from dryspell.functions.records import nested_literal
from dryspell.functions.values import round_for_comparison
from dryspell.operators.clustering import agreement, silhouette
from dryspell.operators.clustering.features import FEATURE_SETS, FeatureSet
from dryspell.operators.clustering.model import DEFAULT_SEED, FitSpec, Model, assign
from dryspell.operators.clustering.scaling import FeatureSpace
from dryspell.operators.combining import create_small_table

# Candidate values of k for the elbow and silhouette analyses, and the seeds to evaluate.
ELBOW_KS = range(2, 11)
SILHOUETTE_KS = range(2, 7)
SEEDS = (42, 123, 456, 789, 1000)

_CENTRE_DECIMALS = 4


def build_param_grid(
    sets: Sequence[FeatureSet] = FEATURE_SETS,
    ks: Sequence[int] | None = None,
    seeds: Sequence[int] = (DEFAULT_SEED,),
) -> list[FitSpec]:
    """Return every combination of feature set, k and seed. ``ks`` defaults to each set's own k."""
    return [
        FitSpec(fs.name, k, seed) for fs in sets for k in ks or [fs.k] for seed in seeds
    ]


def summarize_costs(space: FeatureSpace, models: Sequence[Model]) -> DataFrame:
    """Return one row per model with its fit spec, counts, ``wcss`` and ``centres`` as JSON."""
    return model_table(space, models, [None] * len(models)).drop("silhouette")


def scores(space: FeatureSpace, models: Sequence[Model]) -> DataFrame:
    """Like ``summarize_costs``, plus ``silhouette``, computed for all models in one extra pass."""
    return model_table(space, models, silhouette.score_models(space.vectors, models))


def centres_by_seed(
    space: FeatureSpace, models: Sequence[Model], levels: Sequence[str]
) -> DataFrame:
    """Return the standardized centres of one feature set's models, one row per coordinate."""
    rows = (
        {
            "seed": model.fit.seed,
            "cluster": cluster_id,
            "feature": level,
            "centre": round(coordinate, _CENTRE_DECIMALS) + 0.0,
            "n_states": cluster.size,
        }
        for model in models
        for cluster_id, cluster in enumerate(model.clusters)
        for level, coordinate in zip(levels, cluster.centre, strict=True)
    )
    schema = "seed int, cluster int, feature string, centre double, n_states bigint"
    return create_small_table(space.vectors.sparkSession, rows, schema)


def assignments_by_seed(
    space: FeatureSpace, models: Sequence[Model], silhouettes: Sequence[float | None]
) -> DataFrame:
    """Return each state's cluster under each model, with the model's seed and silhouette score."""
    seeds = nested_literal([model.fit.seed for model in models], "array<int>")
    return assign(space.vectors, models).select(
        get(seeds, "model").alias("seed"),
        "state_abb",
        "cluster",
        get(nested_literal(list(silhouettes), "array<double>"), "model").alias(
            "silhouette"
        ),
    )


def choose_k(space: FeatureSpace, models: Sequence[Model]) -> DataFrame:
    """Score each feature set and k, given models fitted with several seeds.

    - ``elbow``: how far the minimum ``wcss`` lies below the straight line from k = 1 to the
      largest k, normalized by the largest such gap.
    - ``silhouette``: the mean silhouette score across seeds.
    - ``stability``: the mean chance-corrected agreement between seeds.

    Each metric has a maximum of 1. ``score`` is their mean, or null if any fit has fewer than k
    clusters. ``chosen`` flags the highest score per feature set, breaking ties by smallest k.
    """
    stability = (
        agreement.compare_seeds(space.vectors, models)
        .groupBy("feature_set", "k")
        .agg(avg("adjusted_agreement").alias("stability"))
    )
    metrics = (
        scores(space, models)
        .groupBy("feature_set", "k", "n_states", "total_squares")
        .agg(
            F.min("n_clusters").alias("n_clusters"),
            F.min("wcss").alias("wcss"),
            avg("silhouette").alias("silhouette"),
        )
        .join(stability, ["feature_set", "k"], "left")
    )
    window = Window.partitionBy("feature_set")
    k = col("k")
    total_squares = col("total_squares")
    normalized_k = try_divide(k - 1, F.max(k).over(window) - 1)
    baseline = total_squares + normalized_k * (
        max_by("wcss", k).over(window) - total_squares
    )
    mean_score = (col("elbow") + col("silhouette") + col("stability")) / 3
    rank = row_number().over(
        window.orderBy(round_for_comparison("score").desc_nulls_last(), k)
    )
    return (
        metrics.withColumn(
            "gap", greatest(round_for_comparison(baseline - col("wcss")), lit(0.0))
        )
        .withColumn("elbow", zeroifnull(try_divide("gap", F.max("gap").over(window))))
        .withColumn("score", when(col("n_clusters") == k, mean_score))
        .withColumn("chosen", (rank == 1) & col("score").isNotNull())
        .select(
            *("feature_set", "k", "chosen", "score"),
            *("elbow", "silhouette", "stability", "wcss", "n_states"),
        )
    )


def model_table(
    space: FeatureSpace, models: Sequence[Model], silhouettes: Sequence[float | None]
) -> DataFrame:
    """Like ``scores``, but with precomputed silhouette scores."""
    rows = (
        {
            **asdict(model.fit),
            "n_states": model.scaling.size,
            "n_clusters": len(model.clusters),
            "wcss": model.wcss,
            "total_squares": model.scaling.total_squares,
            "silhouette": score,
            "centres": model.centres_json(),
        }
        for model, score in zip(models, silhouettes, strict=True)
    )
    schema = (
        "feature_set string, k int, seed int, n_states bigint, n_clusters int,"
        " wcss double, total_squares double, silhouette double, centres string"
    )
    return create_small_table(space.vectors.sparkSession, rows, schema)
