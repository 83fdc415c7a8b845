"""Tests for correlations, box plot statistics, sampling and approximate distinct counts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit

from dryspell.operators import correlation, distribution, reconciliation, sampling
from dryspell.plans import quality, readings, readings_sql, statistics
from dryspell.schema import DROUGHT_LEVELS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_cleaned_table,
    raw_row,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def drought_rows(sample_dir):
    statement = (
        f"SELECT * FROM ({readings_sql.CLEAN_READINGS}) WHERE drought_lvl <> 'None'"
    )
    return [tuple(row.values()) for row in run_sql(statement, sample_dir).to_pylist()]


def areas_by_level(rows):
    areas = defaultdict(list)
    for _, _, level, area, *_ in rows:
        if level in DROUGHT_LEVELS and area is not None:
            areas[level].append(area)
    return {level: sorted(values) for level, values in areas.items()}


def expected_box_stats(values, quartiles=None):
    q1, median, q3 = quartiles or np.quantile(values, [0.25, 0.5, 0.75]).tolist()
    lower_fence = round(q1 - 1.5 * (q3 - q1), 6)
    upper_fence = round(q3 + 1.5 * (q3 - q1), 6)
    inliers = [value for value in values if lower_fence <= value <= upper_fence]
    return (
        len(values),
        q1,
        median,
        q3,
        min(inliers),
        max(inliers),
        len(values) - len(inliers),
    )


def make_area_readings(spark, areas):
    rows = (
        raw_row(str(i), level=level, area=float(area))
        for level, values in areas.items()
        for i, area in enumerate(values)
    )
    return make_cleaned_table(spark, rows)


@pytest.mark.usefixtures("as_if_large")
def test_undefined_correlation_is_null(spark):
    rows = [raw_row(level="D0", area=float(n), pop_pct=0.1) for n in range(50)]
    rows += [raw_row(level="D1", area=n / 10, pop_pct=-n / 3) for n in range(50)]
    rows += [raw_row(level="D2"), raw_row(level="D2", area=None, pop_pct=9.0)]
    assert_same_rows(
        correlation.correlate_by_level(make_cleaned_table(spark, rows)),
        [
            ("D0", 50, None),
            ("D1", 50, -1.0),
            ("D2", 1, None),
            ("D3", 0, None),
            ("D4", 0, None),
        ],
    )


def test_box_stats_match_hand_computed_values(spark):
    df = make_area_readings(
        spark, {"D0": [1, 2, 3, 4, 5, 6, 7, 8, 100], "D1": [7], "D2": [0, 10]}
    )
    assert_same_rows(
        distribution.compute_box_stats(df),
        [
            ("D0", 9, 3.0, 5.0, 7.0, 1.0, 8.0, 1),
            ("D1", 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
            ("D2", 2, 2.5, 5.0, 7.5, 0.0, 10.0, 0),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_quartiles_interpolate_across_partition_boundaries(spark, settings):
    settings({"spark.sql.shuffle.partitions": "40"})
    rng = random.Random(4)
    areas = {
        level: [rng.choice([0.0, rng.expovariate(0.1)]) for _ in range(size)]
        for level, size in zip(DROUGHT_LEVELS, [4, 6, 11, 18, 40])
    }
    expected = [(level, *expected_box_stats(values)) for level, values in areas.items()]
    assert_same_rows(
        distribution.compute_box_stats(make_area_readings(spark, areas)), expected
    )


def test_approx_quartiles_are_within_rank_tolerance_and_other_stats_are_exact(
    spark, sample_dir, drought_rows
):
    areas = areas_by_level(drought_rows)
    actual = {
        row[0]: row[1:]
        for row in statistics.approx_box_stats(spark, sample_dir).collect()
    }
    assert actual.keys() == areas.keys()
    for level, values in areas.items():
        quartiles = actual[level][1:4]
        assert actual[level] == expected_box_stats(values, quartiles)
        for prob, quartile in zip([0.25, 0.5, 0.75], quartiles):
            low, high = (
                values[int((prob + error) * len(values))] for error in (-0.001, 0.001)
            )
            assert low <= quartile <= high


def test_approx_quartiles_stay_accurate_beyond_sketch_capacity(spark):
    size = 2_000_000
    permuted = (col("id") * 7_919 % size).cast("double")
    df = spark.range(size).select(
        lit("D0").alias("drought_lvl"), permuted.alias("area_pct")
    )
    actual = distribution.compute_approx_box_stats(df).first()
    assert actual[2:5] == pytest.approx(
        (size / 4, size / 2, size * 3 / 4), abs=size * 0.0005
    )
    assert (actual.n, *actual[5:]) == (size, 0, size - 1, 0)


def test_sample_keeps_about_ten_percent_per_level_year_and_state(
    spark, sample_dir, drought_rows
):
    sample = collect_rows(readings.sample_drought_rows(spark, sample_dir))
    assert len(set(sample)) == len(sample)
    assert set(sample) <= set(drought_rows)

    def count_by_group(rows):
        groups = (
            ("all", date and date.year, (state,), level)
            for date, state, level, *_ in rows
        )
        return Counter(group for row_groups in groups for group in row_groups)

    sample_counts = count_by_group(sample)
    for group, size in count_by_group(drought_rows).items():
        assert abs(sample_counts[group] - size / 10) <= 1.5 * math.sqrt(size)


def test_sampled_box_stats_match_exact_stats_of_sample(spark, sample_dir):
    areas = areas_by_level(
        collect_rows(readings.sample_drought_rows(spark, sample_dir))
    )
    expected = [(level, *expected_box_stats(values)) for level, values in areas.items()]
    assert_same_rows(statistics.sampled_box_stats(spark, sample_dir), expected)


def test_sampled_box_stats_include_empty_levels(spark, empty_dir):
    expected = [(level, 0, *[None] * 6) for level in DROUGHT_LEVELS]
    assert_same_rows(statistics.sampled_box_stats(spark, empty_dir), expected)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = make_area_readings(spark, {"D0": range(500)})
    baseline = set(collect_rows(sampling.sample_rows(df)))
    assert baseline == set(
        collect_rows(sampling.sample_rows(df.repartition(3).checkpoint()))
    )
    assert baseline != set(collect_rows(sampling.sample_rows(df, seed=1)))


@pytest.mark.parametrize(
    "sample", [sampling.sample_rows, sampling.sample_whole_readings]
)
def test_sample_fraction_bounds(spark, sample):
    df = make_area_readings(spark, {"D0": range(50)})
    assert (sample(df, 0).count(), sample(df, 1).count()) == (0, 50)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample(df, 10)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_approx_key_counts_are_exact_at_low_cardinality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = " UNION ALL ".join(
        f"""SELECT 'drought_{name}' AS table_name, count(*) AS n_rows,
                   count(DISTINCT (map_date, state_abb)) AS approx_pairs,
                   count(DISTINCT state_abb) AS approx_states,
                   count(DISTINCT map_date) AS approx_dates
            FROM drought_{name}"""
        for name in ("readings", "area_pct", "area_total", "pop_pct", "pop_total")
    )
    assert_matches_sql(quality.approx_key_counts(spark, data_dir), statement, data_dir)


def test_high_cardinality_key_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    keys_df = spark.range(300_000, numPartitions=1).select(
        (col("id") % 25_000).cast("int").alias("map_date"),
        floor(col("id") / 3).cast("string").alias("state_abb"),
    )
    variants = {
        "plain": keys_df,
        "reversed": keys_df.sortWithinPartitions(desc("state_abb")),
        "repeated": keys_df.union(keys_df).repartition(7),
    }
    (estimates,) = {
        row[2:] for row in reconciliation.estimate_key_counts(variants).collect()
    }
    assert estimates == pytest.approx((300_000, 100_000, 25_000), rel=0.03)
