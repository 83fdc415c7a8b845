"""End-to-end tests for the study pipeline on CSV input and for the CLI."""

import numpy as np
import pytest

from dryspell import cli
from dryspell.operators import periods
from dryspell.operators.clustering import groups
from dryspell.operators.clustering.model import FitSpec
from dryspell.plans import clusters, indices_sql, readings_sql, study, tuning
from dryspell.plans.readings import read_cleaned
from dryspell.sources import csv_files, tables
from dryspell.streaming import feed_sql
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows

# These outputs contain their job's rows filtered to a single feature set.
FEATURE_SET_BY_OUTPUT = {
    9: "with_d0",
    11: "with_d0",
    13: "without_d0",
    14: "without_d0",
}


def export_as_csv(spark, data_dir, csv_dir):
    for name in (tables.READINGS, *tables.COMPANIONS.values()):
        df = spark.read.parquet(tables.table_path(data_dir, name))
        csv_files.csv_writer(df).csv(csv_files.csv_path(str(csv_dir), name))
    return str(csv_dir)


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("study")


@pytest.fixture(scope="module")
def listing(spark, empty_dir, awkward_dir, output_dir, tmp_path_factory):
    """Rerun the study over earlier output and a corrupt file, and return its output manifest."""

    def run(data_dir):
        csv_dir = export_as_csv(spark, data_dir, tmp_path_factory.mktemp("csv"))
        return study.run_study(spark, csv_dir, str(output_dir)).collect()

    assert len(run(empty_dir)) == 15
    # Simulate a partially written file left by an interrupted run.
    (output_dir / "results" / "02_state_ranking" / "part-1.parquet").write_text("PAR1")
    return {row.output_no: row for row in run(awkward_dir)}


@pytest.mark.parametrize("number", range(1, 16))
def test_each_result_matches_standalone_job(
    spark, awkward_dir, output_dir, listing, number
):
    _, name, n_rows = listing[number]
    stored_df = spark.read.parquet(str(output_dir / "results" / f"{number:02d}_{name}"))
    expected_df = cli.JOBS[name](spark, awkward_dir)
    if number in FEATURE_SET_BY_OUTPUT:
        expected_df = expected_df.filter(
            expected_df.feature_set == FEATURE_SET_BY_OUTPUT[number]
        )
    assert stored_df.dtypes == expected_df.dtypes
    assert stored_df.count() == n_rows > 0
    assert_same_rows(stored_df, expected_df)


@pytest.mark.parametrize(
    ("report", "job"),
    [
        ("summary", "validation_report"),
        ("null_counts", "null_counts"),
        ("measure_ranges", "describe_measures"),
        ("distinct_values", "distinct_values"),
        ("correlation_by_level", "correlation_by_level"),
        ("most_and_least_affected_states", "most_and_least_affected_states"),
        ("cluster_profiles", "cluster_profiles"),
        ("silhouette_by_k", "silhouette_by_k"),
        ("silhouette_by_seed", "seed_stability"),
        ("seed_centres", "seed_centres"),
        ("seed_assignments", "seed_assignments"),
        ("national_weekly_mean", "national_weekly_mean"),
        ("largest_increases", "largest_increases"),
    ],
)
@pytest.mark.usefixtures("listing")
def test_each_report_matches_standalone_job(
    spark, awkward_dir, output_dir, report, job
):
    expected_df = cli.JOBS[job](spark, awkward_dir)
    stored_df = spark.read.parquet(str(output_dir / "reports" / report))
    assert_same_rows(stored_df.select(*expected_df.columns), expected_df)


@pytest.mark.usefixtures("listing")
def test_companion_mismatches_are_reported_without_failing(spark, output_dir):
    checks = spark.read.parquet(
        str(output_dir / "reports" / "companion_counts")
    ).collect()
    assert [row.ok for row in checks] == [False] * 4


def test_recommended_k_is_used_unless_overridden(spark, awkward_dir, tmp_path):
    tuning_df = tuning.choose_cluster_count(spark, awkward_dir)
    expected_ks = dict(
        tuning_df.filter("chosen").select("feature_set", "k").collect()
    ) | {"without_d0": 5}
    k_overrides = {"without_d0": 5}
    assignments = study.study_with_chosen_k(
        spark, awkward_dir, str(tmp_path), k_overrides
    ).collect()
    for feature_set, k in expected_ks.items():
        states, features = brute_force.load_state_features(awkward_dir, feature_set)
        actual = sorted(
            row[1:] for row in assignments if row.feature_set == feature_set
        )
        labels = np.array([cluster for _, _, cluster, _ in actual])
        assert actual == [
            (state, k, x, (labels == x).sum()) for state, x in zip(states, labels)
        ]
        assert labels.max() == k - 1
        brute_force.assert_converged(brute_force.standardized(features), labels)
        brute_force.assert_ordered_by_severity(features, labels)
    centres_df = spark.read.parquet(str(tmp_path / "chosen_k" / "seed_centres"))
    assert centres_df.select("seed", "cluster").distinct().count() == 5 * 5


def test_study_applies_cli_options(spark, awkward_dir, tmp_path):
    csv_dir = export_as_csv(spark, awkward_dir, tmp_path / "csv")
    custom_path = tmp_path / "my readings"
    (tmp_path / "csv" / "drought_readings.csv").rename(custom_path)
    options = [
        "--k=with_d0=2",
        "--seed=7",
        "--split-year=2012",
        f"--file=drought_readings={custom_path}",
    ]
    cli.main(["run_study", "--input", csv_dir, "--output", str(tmp_path), *options])

    def read_result(name):
        return spark.read.parquet(str(tmp_path / "results" / name))

    names_df = read_result("10_cluster_states").select("cluster_name").distinct()
    assert_same_rows(names_df, [("severity_1_of_2",), ("severity_2_of_2",)])
    space = clusters.read_state_feature_space(spark, awkward_dir)
    (model,) = groups.fit_profiles(space, [FitSpec("with_d0", 5, seed=7)])
    assert (
        read_result("09_elbow_curve").filter("k = 5").first().centres
        == model.centres_json()
    )
    changes_df = periods.change(read_cleaned(spark, awkward_dir), 2012)
    assert_same_rows(read_result("05_period_change"), changes_df)


@pytest.mark.parametrize(
    ("arguments", "table", "statement"),
    [
        (
            ["severity_index_yearly"],
            "severity_index_yearly",
            indices_sql.SEVERITY_INDEX_YEARLY,
        ),
        (["clean_readings"], "clean_readings", readings_sql.CLEAN_READINGS),
        (
            ["stream_validation_counts", "--max-files=1"],
            "daily_faults",
            feed_sql.STREAM_VALIDATION_COUNTS,
        ),
    ],
    ids=["a job that returns", "a job that stores", "a stream"],
)
def test_cli_writes_job_output(
    spark, awkward_dir, tmp_path, arguments, table, statement
):
    cli.main([*arguments, "--input", awkward_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / table)), statement, awkward_dir
    )


@pytest.mark.usefixtures("spark")
def test_cli_forwards_options_to_job(awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="no yyyyMMdd date"):
        cli.main(
            [
                "clean_readings",
                "--strict",
                "--input",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
