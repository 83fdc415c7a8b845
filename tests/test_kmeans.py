"""Tests for feature scaling, k-means fitting and cluster scoring on synthetic vectors."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector

from dryspell.operators.clustering import (
    agreement,
    features,
    kmeans,
    neighbours,
    silhouette,
)
from dryspell.operators.clustering.model import Cluster, FitSpec, Model, assign
from dryspell.operators.clustering.scaling import standardize
from dryspell.operators.clustering.starts import seeded_starts
from tests import brute_force
from tests.support import assert_same_rows

FEATURE_SET = "test"


def make_vectors(spark, points, labels=None):
    labels = [None] * len(points) if labels is None else labels
    rows = [
        (
            FEATURE_SET,
            member,
            [float(x) for x in point],
            None if label is None else int(label),
        )
        for member, (point, label) in enumerate(zip(points, labels))
    ]
    schema = "feature_set string, member long, features array<double>, label int"
    return spark.createDataFrame(rows, schema)


def fit(spark, points, k, **options):
    space = standardize(make_vectors(spark, points))
    (model,) = kmeans.fit_models(space, [FitSpec(FEATURE_SET, k)], **options)
    return space, model


def collect_labels(space, model):
    rows = assign(space.vectors, [model]).select("member", "cluster").collect()
    return np.array([cluster for _, cluster in sorted(rows)])


def make_blobs(n_samples, n_clusters=4):
    rng = np.random.default_rng(n_samples)
    labels = rng.integers(n_clusters, size=n_samples)
    return (
        20 * np.eye(n_clusters)[labels] + rng.normal(size=(n_samples, n_clusters)),
        labels,
    )


def test_scaling_uses_sample_stddev_and_ignores_floating_point_noise(spark):
    points = [[1, 7, 0.3], [2, 7, 0.1 + 0.2], [3, 7, 0.3]]
    scaling = standardize(make_vectors(spark, points)).scaling(FEATURE_SET)
    assert scaling.apply(points).tolist() == [[-1, 0, 0], [0, 0, 0], [1, 0, 0]]
    assert scaling.total_squares == 2


def test_scaling_cost_and_silhouette_match_mllib(spark):
    space, model = fit(spark, make_blobs(400)[0], k=4)
    assigned_df = assign(space.vectors, [model]).withColumn(
        "raw", array_to_vector("features")
    )
    scaler = StandardScaler(inputCol="raw", outputCol="z", withMean=True).fit(
        assigned_df
    )
    assert np.allclose(
        [scaler.mean, scaler.std], [model.scaling.means, model.scaling.stddevs]
    )

    scaled_df = scaler.transform(assigned_df).checkpoint()
    mllib_model = KMeans(featuresCol="z", k=4, seed=42).fit(scaled_df)
    assert model.wcss == pytest.approx(mllib_model.summary.trainingCost)
    evaluator = ClusteringEvaluator(featuresCol="z", predictionCol="cluster")
    (score,) = silhouette.score_models(space.vectors, [model])
    assert score == pytest.approx(evaluator.evaluate(scaled_df))


@pytest.mark.parametrize("size", [300, 3_000])
def test_centres_equal_cluster_means_unless_max_iterations_is_reached(spark, size):
    points = make_blobs(size)[0] / 8 + np.random.default_rng(3).normal(size=(size, 4))
    space = standardize(make_vectors(spark, points))
    scaled = brute_force.standardized(points)
    models = kmeans.fit_models(space, [FitSpec(FEATURE_SET, k) for k in (2, 4, 6)])
    assert any(model.iterations < kmeans.MAX_ITERATIONS for model in models)
    for model in models:
        labels = collect_labels(space, model)
        assert 1 < model.iterations <= kmeans.MAX_ITERATIONS
        assert sum(cluster.size for cluster in model.clusters) == size
        brute_force.assert_converged(scaled, labels)
        if model.iterations < kmeans.MAX_ITERATIONS:
            assert np.allclose(
                model.centres, brute_force.cluster_means(scaled, labels), 0, 1e-9
            )


def test_initial_centres_are_sampled_in_proportion_to_squared_distance(spark):
    space = standardize(make_vectors(spark, [[-1], [0], [1]]))
    initial_models = seeded_starts(
        space, [FitSpec(FEATURE_SET, 2, seed) for seed in range(300)]
    )
    assert all(model.iterations == 0 for model in initial_models)
    pair_counts = Counter(
        tuple(x for (x,) in model.centres) for model in initial_models
    )
    probs = {
        (-1, 1): 0.8,
        (-1, 0): 0.2,
        (0, -1): 0.5,
        (0, 1): 0.5,
        (1, 0): 0.2,
        (1, -1): 0.8,
    }
    assert pair_counts == pytest.approx(
        {pair: 100 * prob for pair, prob in probs.items()}, abs=20
    )


def test_fit_stops_at_max_iterations(spark):
    points = np.random.default_rng(3).exponential(size=(500, 3))
    _, model = fit(spark, points, k=6, max_iterations=2)
    assert model.iterations == 2


@pytest.mark.parametrize("is_bad_start", [False, True])
def test_rare_vectors_get_own_clusters_despite_many_duplicates(
    spark, monkeypatch, is_bad_start
):
    def init_centres_at_mean(space, specs):
        return [Model(specs[0], space.scaling(FEATURE_SET), [Cluster([0.0, 0.0])] * 4)]

    if is_bad_start:
        monkeypatch.setattr(kmeans, "seeded_starts", init_centres_at_mean)
    points = [[0.1, 0.1]] * 2_000 + [[0.1, 0.1001], [5, 0.1], [0.1, 9]]
    _, model = fit(spark, points, k=4)
    assert sorted(cluster.size for cluster in model.clusters) == [1, 1, 1, 2_000]


@pytest.mark.parametrize("distinct", [1, 3])
def test_fewer_distinct_vectors_than_k(spark, distinct):
    space, model = fit(spark, [[0.1 * (n % distinct), 0.7] for n in range(30)], k=5)
    assert len(model.clusters) == distinct
    assert model.wcss == pytest.approx(0, abs=1e-12)
    expected = None if distinct == 1 else pytest.approx(1)
    assert silhouette.score_models(space.vectors, [model]) == [expected]


def test_single_fit_matches_same_fit_in_parameter_sweep(spark):
    points = np.random.default_rng(5).normal(size=(1_500, 2))
    space, single_model = fit(spark, points, k=4)
    sweep = kmeans.fit_models(
        space,
        [FitSpec(FEATURE_SET, 7), FitSpec(FEATURE_SET, 4), FitSpec(FEATURE_SET, 4, 1)],
    )
    assert (
        sweep[1].centres_json()
        == single_model.centres_json()
        != sweep[2].centres_json()
    )


def test_fit_from_initial_model_keeps_empty_clusters_and_breaks_ties_by_index(spark):
    space = standardize(make_vectors(spark, [[0.1], [0.2], [0.3]]))
    centres = [[-1.0], [-1.0], [1.0], [50.0]]
    initial_model = Model(
        FitSpec(FEATURE_SET, 4),
        space.scaling(FEATURE_SET),
        [Cluster(centre) for centre in centres],
    )
    assert collect_labels(space, initial_model).tolist() == [0, 0, 2]
    assert np.allclose(
        kmeans.fit_from_initial_model(space.vectors, initial_model).centres,
        [[0], [-1], [1], [50]],
    )


def test_renumber_clusters_breaks_ties_by_min_member_id(spark):
    space, model = fit(spark, [[9], [0], [5], [0], [9]], k=3)
    (renumbered,) = kmeans.renumber_clusters(
        space.vectors, [model], lambda _, cluster: cluster.size
    )
    assert collect_labels(space, renumbered).tolist() == [1, 2, 0, 2, 1]


def test_k_must_be_positive():
    with pytest.raises(ValueError, match="at least 1"):
        FitSpec(FEATURE_SET, 0)


@pytest.mark.parametrize(
    ("points", "labels", "expected"),
    [
        ([0, 2, 10, 12], [0, 0, 1, 1], 1 - (4 / 122 + 4 / 82) / 2),
        ([0, 2, 10, 99], [0, 0, 1, None], (0.96 + 0.9375 + 0) / 3),
        ([0.1] * 6, [0, 0, 0, 1, 1, 1], 0),
        ([0, 2], [7, 7], None),
    ],
    ids=["two pairs", "a lone member", "all equal", "one label"],
)
def test_silhouette_matches_hand_computed_values(spark, points, labels, expected):
    scores = silhouette.score_labels(make_vectors(spark, [[x] for x in points], labels))
    assert scores.first().silhouette == pytest.approx(expected)


@pytest.mark.parametrize("groups_per_task", [1, 4, 100])
@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_silhouette_matches_brute_force_on_skewed_labels(
    spark, groups_per_task, broadcast_bytes
):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(120, 3))
    labels = np.where(rng.random(120) < 0.5, -1, rng.integers(30, size=120))
    scores = brute_force.silhouettes(points, labels)
    expected = [
        (
            label,
            int((labels == label).sum()),
            scores[labels == label].mean(),
            scores.mean(),
        )
        for label in set(labels.tolist())
    ]
    vectors = make_vectors(spark, points, labels)
    actual = silhouette.score_labels(vectors, groups_per_task, 25, broadcast_bytes)
    assert_same_rows(actual, expected)


def test_five_thousand_labels_are_scored_without_shuffling_vectors(spark, monkeypatch):
    monkeypatch.delattr(silhouette, "_tile_by_tile")
    rng = np.random.default_rng(1)
    pairs = rng.normal(size=(5_000, 1, 2)) + rng.normal(size=(5_000, 2, 2)) / 100
    expected = []
    for label, pair in enumerate(pairs):
        mean_dists = (
            brute_force.squared_distances(pair, pairs.reshape(-1, 2))
            .reshape(2, -1, 2)
            .mean(axis=2)
        )
        a = 2 * mean_dists[:, label]
        b = np.delete(mean_dists, label, axis=1).min(axis=1)
        expected.append((label, ((b - a) / np.maximum(a, b)).mean()))
    actual = silhouette.score_labels(
        make_vectors(spark, pairs.reshape(-1, 2), np.arange(10_000) // 2)
    )
    assert_same_rows(actual.select("label", "label_silhouette"), expected)


@pytest.mark.parametrize("size", [1, 3, 400])
def test_nearest_states_matches_brute_force_across_blocks_and_with_ties(spark, size):
    rng = np.random.default_rng(2)
    choices = (
        rng.exponential(size=(size, 3)),
        rng.integers(3, size=(size, 3)),
        np.zeros(3),
    )
    points = np.choose(rng.integers(3, size=(size, 1)), choices)
    vectors = make_vectors(spark, points)
    space = standardize(vectors.withColumn("state_abb", vectors.member.cast("string")))
    scaled = space.scaling(FEATURE_SET).apply(points)
    expected = []
    for i, distances in enumerate(
        np.sqrt(brute_force.squared_distances(scaled, scaled))
    ):
        ranked = sorted(
            (round(x, 6), str(j), x) for j, x in enumerate(distances) if j != i
        )
        expected += [
            (str(i), rank, *neighbour[1:])
            for rank, neighbour in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(
        neighbours.nearest_states(space, FEATURE_SET, block_states=10), expected
    )


def test_rand_indices():
    relabelled = agreement.rand_indices({(0, 1): 3, (1, 0): 2})
    assert relabelled == {"agreement": 1, "adjusted_agreement": 1}
    independent = agreement.rand_indices({(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 1})
    assert independent == pytest.approx(
        {"agreement": 1 / 3, "adjusted_agreement": -0.5}
    )
    assert agreement.rand_indices({(0, 0): 1})["agreement"] is None
    even_split = agreement.rand_indices({(0, 0): 10**12, (0, 1): 10**12})
    assert even_split["agreement"] == pytest.approx(0.5)


def test_missing_feature_policy_drops_zero_fills_or_raises(spark):
    matrix = spark.createDataFrame(
        [
            ("AA", 1.0, 2.0, 3.0, 4.0),
            ("BB", 1.0, None, np.nan, 4.0),
            (None, 1.0, 1.0, 1.0, 1.0),
        ],
        "state_abb string, d1 double, d2 double, d3 double, d4 double",
    )

    def collect_vectors(missing_policy):
        vectors = features.state_vectors(matrix, [features.WITHOUT_D0], missing_policy)
        return dict(vectors.select("member", "features").collect())

    assert collect_vectors("drop") == {"AA": [1, 2, 3, 4]}
    assert collect_vectors("zero") == {"AA": [1, 2, 3, 4], "BB": [1, 0, 0, 4]}
    with pytest.raises(SparkRuntimeException, match="BB lacks a feature"):
        collect_vectors("error")
    with pytest.raises(ValueError, match="missing must be"):
        collect_vectors("guess")
