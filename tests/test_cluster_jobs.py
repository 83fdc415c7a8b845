"""Tests for randomly initialized clustering jobs against brute-force reference implementations."""

import json
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from dryspell.plans import clusters, tuning
from dryspell.plans.summaries_sql import STATE_LEVEL_MATRIX
from dryspell.sources import tables
from tests import awkward_tables, brute_force
from tests.support import assert_same_rows, raw_row, run_sql

SEEDS = [42, 123, 456, 789, 1000]
SETS = ["with_d0", "without_d0"]
FINAL_JOBS = {
    "with_d0": clusters.cluster_states,
    "without_d0": clusters.cluster_states_without_d0,
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def states(data_dir):
    return {name: brute_force.load_state_features(data_dir, name)[0] for name in SETS}


@pytest.fixture(scope="module")
def features(data_dir):
    return {name: brute_force.load_state_features(data_dir, name)[1] for name in SETS}


@pytest.fixture(scope="module")
def points(features):
    return {name: brute_force.standardized(values) for name, values in features.items()}


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory, data_dir):
    return str(tmp_path_factory.mktemp("clusters"))


@pytest.fixture(scope="module")
def final_rows(spark, data_dir, output_dir):
    return {
        name: sorted(job(spark, data_dir, output_dir).collect())
        for name, job in FINAL_JOBS.items()
    }


@pytest.fixture(scope="module")
def labels(final_rows):
    return {
        name: np.array([row.cluster for row in rows])
        for name, rows in final_rows.items()
    }


def assign_labels(centroids_json, points):
    return brute_force.assign_nearest_centroids(points, json.loads(centroids_json))


@pytest.mark.parametrize(
    ("name", "cluster_names"),
    [
        ("with_d0", ["low", "moderate", "moderate_high", "severe"]),
        ("without_d0", ["low", "moderate", "severe"]),
    ],
)
def test_final_clusters(
    final_rows, states, features, points, labels, name, cluster_names
):
    rows = final_rows[name]
    assert [row.state_abb for row in rows] == states[name]
    assert np.allclose([row[1:-2] for row in rows], features[name])
    assert {(row.cluster, row.cluster_name) for row in rows} == set(
        enumerate(cluster_names)
    )
    brute_force.assert_converged(points[name], labels[name])
    brute_force.assert_ordered_by_severity(features[name], labels[name])


@pytest.mark.parametrize("name", SETS)
def test_final_cluster_jobs_write_reports(
    spark, data_dir, output_dir, states, points, labels, name
):
    def read_report(table):
        return spark.read.parquet(f"{output_dir}/clusters_{name}/{table}").collect()

    all_states = set(
        run_sql(STATE_LEVEL_MATRIX, data_dir)["state_abb"].drop_null().to_pylist()
    )
    assert {row.state_abb for row in read_report("omitted_states")} == all_states - set(
        states[name]
    )
    assert {row.cluster: row.n_states for row in read_report("profiles")} == Counter(
        labels[name]
    )
    silhouette = brute_force.silhouettes(points[name], labels[name]).mean()
    assert [row.silhouette for row in read_report("score")] == [
        pytest.approx(silhouette)
    ]


def test_cluster_profiles(spark, data_dir, features, labels):
    expected = []
    for name in SETS:
        for cluster, means in enumerate(
            brute_force.cluster_means(features[name], labels[name])
        ):
            severity = float(means @ np.arange(6 - len(means), 6) / 100)
            padded = [None] * (5 - len(means)) + means.tolist()
            expected.append(
                (name, cluster, Counter(labels[name])[cluster], *padded, severity)
            )
    assert_same_rows(clusters.cluster_profiles(spark, data_dir), expected)


def test_cluster_radar(spark, data_dir, features, labels):
    expected = []
    for name in SETS:
        means = brute_force.cluster_means(features[name], labels[name])
        levels = [column.upper() for column in brute_force.COLUMNS[name]]
        for cluster, values in enumerate(means.tolist()):
            cluster_fields = int((labels[name] == cluster).sum()), float(
                1.1 * means.max()
            )
            for vertex, axis in enumerate([*range(len(levels)), 0]):
                vertex_fields = (
                    levels[axis],
                    2 * math.pi * axis / len(levels),
                    values[axis],
                )
                expected.append(
                    (name, cluster, vertex, *vertex_fields, *cluster_fields)
                )
    assert_same_rows(clusters.cluster_radar(spark, data_dir), expected)


def test_cluster_comparison(spark, data_dir, states, labels):
    with_d0, without_d0 = (
        dict(zip(states[name], labels[name].tolist())) for name in SETS
    )
    label_pairs = {
        state: (with_d0.get(state), without_d0[state]) for state in without_d0
    }
    pair_counts = Counter(label_pairs.values())
    expected = [
        (state, *pair, pair_counts[pair]) for state, pair in label_pairs.items()
    ]
    assert_same_rows(clusters.cluster_comparison(spark, data_dir), expected)


def test_state_silhouettes(spark, data_dir, states, points, labels):
    scores = brute_force.silhouettes(points["with_d0"], labels["with_d0"])
    rows = zip(states["with_d0"], labels["with_d0"].tolist(), scores.tolist())
    expected = [(*row, float(scores.mean())) for row in rows]
    assert_same_rows(clusters.state_silhouettes(spark, data_dir), expected)


def test_cluster_shift_between_periods(spark, data_dir):
    def load_features(condition):
        query = STATE_LEVEL_MATRIX.replace(
            "<> 'None'", f"<> 'None' AND year(map_date) {condition}"
        )
        return brute_force.load_state_features(data_dir, "with_d0", query)

    (early_states, early), (late_states, late) = load_features(
        "<= 2011"
    ), load_features("> 2011")
    rows = sorted(clusters.cluster_shift_between_periods(spark, data_dir).collect())
    early_labels = np.array([row.cluster_before for row in rows])
    brute_force.assert_converged(brute_force.standardized(early), early_labels)
    brute_force.assert_ordered_by_severity(early, early_labels)

    centroids = brute_force.cluster_means(brute_force.standardized(early), early_labels)
    late_labels = brute_force.assign_nearest_centroids(
        brute_force.standardized(late, like=early), centroids
    )
    after = dict(zip(late_states, late_labels.tolist()))
    assert [tuple(row) for row in rows] == [
        (
            state,
            before,
            after.get(state),
            after[state] - before if state in after else None,
        )
        for state, before in zip(early_states, early_labels.tolist())
    ]


def test_cluster_weekly_conditions(spark, data_dir):
    rows = clusters.cluster_weekly_conditions(spark, data_dir).collect()
    expected = run_sql(
        "SELECT DISTINCT * EXCLUDE (no_drought) FROM drought_area_pct"
        " WHERE d0 + d1 + d2 + d3 + d4 IS NOT NULL",
        data_dir,
    )
    assert_same_rows(
        [row[:-1] for row in rows], [row.values() for row in expected.to_pylist()]
    )
    values = np.array([row[2:-1] for row in rows])
    cluster_ids = np.array([row.cluster for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert len({row[2:] for row in rows}) == len({row[2:-1] for row in rows})
    brute_force.assert_converged(brute_force.standardized(values), cluster_ids)
    brute_force.assert_ordered_by_severity(values, cluster_ids)


def test_cluster_wide_vectors(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(
            tables.table_path(data_dir, tables.VECTORS)
        ).to_pylist()
        if len(row["embedding"] or []) == 64
        and np.isfinite(np.array(row["embedding"], float)).all()
    }
    rows = sorted(clusters.cluster_wide_vectors(spark, data_dir).collect())
    assert [row.vec_id for row in rows] == sorted(vectors)
    scaled = brute_force.standardized(np.array([vectors[row.vec_id] for row in rows]))
    cluster_ids = np.array([row.cluster for row in rows])
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3]
    brute_force.assert_converged(scaled, cluster_ids)
    sq_distances = np.square(
        scaled - brute_force.cluster_means(scaled, cluster_ids)[cluster_ids]
    ).sum(axis=1)
    assert np.allclose([row.sq_distance for row in rows], sq_distances)


@pytest.mark.parametrize(
    ("job", "key", "keys"),
    [
        (tuning.elbow_curve, "k", range(2, 11)),
        (tuning.silhouette_by_k, "k", range(2, 7)),
        (tuning.feature_ablation, "k", range(2, 7)),
        (tuning.seed_stability, "seed", SEEDS),
    ],
)
def test_sweep_metrics_match_reported_centroids(
    spark, data_dir, points, job, key, keys
):
    rows = [row.asDict() for row in job(spark, data_dir).collect()]
    assert sorted((row["feature_set"], row[key]) for row in rows) == [
        (name, value) for name in SETS for value in keys
    ]
    for row in rows:
        scaled = points[row["feature_set"]]
        centroids = json.loads(row["centres"])
        cluster_ids = brute_force.assign_nearest_centroids(scaled, centroids)
        assert len(set(cluster_ids)) == len(centroids) == row["k"]
        brute_force.assert_converged(scaled, cluster_ids)
        expected = {
            "n_states": len(scaled),
            "wcss": brute_force.squared_distances(scaled, centroids).min(axis=1).sum(),
            "silhouette": brute_force.silhouettes(scaled, cluster_ids).mean(),
        }
        for metric in expected.keys() & row.keys():
            assert row[metric] == pytest.approx(expected[metric])


def test_seed_reports_describe_same_models(spark, data_dir, states, features, points):
    scaled = points["without_d0"]
    assignments = sorted(tuning.seed_assignments(spark, data_dir).collect())
    labels_by_seed, expected_centroids = {}, []
    for seed in SEEDS:
        rows = [row for row in assignments if row.seed == seed]
        assert [row.state_abb for row in rows] == states["without_d0"]
        cluster_ids = labels_by_seed[seed] = np.array([row.cluster for row in rows])
        brute_force.assert_converged(scaled, cluster_ids)
        brute_force.assert_ordered_by_severity(features["without_d0"], cluster_ids)
        silhouette = brute_force.silhouettes(scaled, cluster_ids).mean()
        assert np.allclose([row.silhouette for row in rows], silhouette)
        expected_centroids += [
            (
                seed,
                cluster,
                f"D{i + 1}",
                round(value, 4),
                int((cluster_ids == cluster).sum()),
            )
            for cluster, mean in enumerate(
                brute_force.cluster_means(scaled, cluster_ids).tolist()
            )
            for i, value in enumerate(mean)
        ]
    assert_same_rows(tuning.seed_centres(spark, data_dir), expected_centroids)

    agreement_rows = tuning.seed_agreement(spark, data_dir).collect()
    assert sorted(row[:3] for row in agreement_rows) == [
        (a, b, len(scaled)) for a in SEEDS for b in SEEDS if a < b
    ]
    for row in agreement_rows:
        labels_a = assign_labels(row.centres_a, scaled)
        labels_b = assign_labels(row.centres_b, scaled)
        assert brute_force.agreement(labels_a, labels_by_seed[row.seed_a]) == 1
        assert row.agreement == pytest.approx(brute_force.agreement(labels_a, labels_b))


@pytest.mark.parametrize("planted", [2, 3, 5])
def test_choose_cluster_count_recovers_true_k(spark, tmp_path, planted):
    rng = random.Random(planted)
    centroids = [
        [5] * 5,
        [60] * 5,
        [5, 60, 5, 60, 5],
        [60, 5, 5, 60, 60],
        [60, 5, 60, 5, 5],
    ]
    rows = [
        raw_row(f"S{state_idx}", level=f"D{level_idx}", area=area + rng.uniform(-2, 2))
        for state_idx in range(60)
        for level_idx, area in enumerate(centroids[state_idx % planted])
    ]
    data_dir = awkward_tables.write(tmp_path, {tables.READINGS: rows})
    candidates = tuning.choose_cluster_count(spark, data_dir).collect()
    assert len(candidates) == 18
    chosen = sorted((row.feature_set, row.k) for row in candidates if row.chosen)
    assert chosen == [(name, planted) for name in SETS]


@pytest.mark.parametrize("job", [tuning.elbow_curve, tuning.seed_assignments])
def test_results_ignore_row_order_and_partitioning(
    spark, sample_dir, tmp_path, settings, job
):
    expected = job(spark, sample_dir).collect()
    table = pq.read_table(tables.table_path(sample_dir, tables.READINGS))
    shuffled = table.take(np.random.default_rng(1).permutation(len(table)))
    pq.write_table(shuffled, tables.table_path(str(tmp_path), tables.READINGS))
    settings({"spark.sql.shuffle.partitions": "5"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(job(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (clusters.cluster_states, 0),
        (clusters.cluster_radar, 0),
        (clusters.cluster_comparison, 0),
        (clusters.state_silhouettes, 0),
        (clusters.cluster_shift_between_periods, 0),
        (clusters.cluster_weekly_conditions, 0),
        (clusters.cluster_wide_vectors, 0),
        (tuning.elbow_curve, 18),
        (tuning.seed_stability, 10),
        (tuning.seed_centres, 0),
        (tuning.seed_assignments, 0),
        (tuning.seed_agreement, 10),
        (tuning.choose_cluster_count, 18),
    ],
)
def test_row_count_on_empty_input(spark, empty_dir, job, n_rows):
    assert len(job(spark, empty_dir).collect()) == n_rows
