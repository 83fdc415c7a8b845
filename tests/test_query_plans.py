"""Tests for the physical plan properties that jobs need to run at scale."""

import re

import pytest

from dryspell.plans import (
    clusters,
    indices,
    quality,
    readings,
    statistics,
    summaries,
    updates,
)
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (readings.weighted_readings, 1, 1),
        (readings.preview_readings, 1, 1),
        (quality.null_counts, 1, 1),
        (quality.describe_measures, 1, 1),
        (quality.out_of_range_values, 1, 1),
        (quality.distinct_values, 1, 2),
        (quality.incomplete_readings, 1, 2),
        (quality.reconcile_keys, 5, 1),
        (quality.companions_to_long, 4, 1),
        (summaries.weekly_level_matrix, 1, 2),
        (summaries.period_change, 1, 2),
        (summaries.largest_increases, 1, 2),
        (indices.severity_index_monthly, 1, 2),
        (indices.state_scorecard, 1, 3),
        (statistics.correlation_matrix, 1, 2),
    ],
)
def test_each_table_is_scanned_once_without_joins_or_udfs(
    spark, sample_dir, job, scans, shuffles
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == scans
    assert plan.count("Exchange") == shuffles
    assert not re.search("Join|CartesianProduct|Python", plan)


def test_level_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(summaries.stacked_level_bands(spark, sample_dir))
    assert "PushedFilters: [In(drought_lvl" in plan


def test_preview_date_filter_is_pushed_down(spark, sample_dir):
    assert "PushedFilters: [In(map_date" in get_physical_plan(
        readings.preview_readings(spark, sample_dir)
    )


def test_refresh_scans_only_affected_months(spark, awkward_dir, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(updates, "materialize", capture_plan)
    updates.refresh_severity_index(spark, awkward_dir)
    assert re.search(
        r"PushedFilters: \[[\w(]*GreaterThanOrEqual\(map_date,19691201", plans[0]
    )


def test_reporting_gaps_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(quality.reporting_gaps(spark, sample_dir))
    assert "ReadSchema: struct<map_date:int,state_abb:string>" in plan


@pytest.mark.parametrize(
    ("job", "choice"),
    [
        (readings.sample_drought_rows, "xxhash64"),
        (readings.sample_readings_by_key, "md5"),
    ],
)
def test_sampling_is_applied_before_shuffle(spark, sample_dir, job, choice):
    post_shuffle, pre_shuffle = get_physical_plan(job(spark, sample_dir)).split(
        "Exchange"
    )
    assert choice in pre_shuffle and choice not in post_shuffle


@pytest.mark.parametrize(
    "job", [indices.worst_states_by_year, summaries.most_and_least_affected_states]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial", get_physical_plan(job(spark, sample_dir))
    )


def test_approx_box_stats_reuses_cleaned_input_for_both_passes(spark, sample_dir):
    result = statistics.approx_box_stats(spark, sample_dir)
    result.collect()
    final_plan, _ = get_physical_plan(result).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_cluster_assignment_uses_one_udf_and_no_shuffle(spark, awkward_dir):
    plan = get_physical_plan(clusters.cluster_weekly_conditions(spark, awkward_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
