"""Tests for metric definitions against hand-computed values on a small panel dataset."""

import pytest

from dryspell.operators import exploration, periods, severity
from dryspell.schema import LEVELS
from tests.support import assert_same_rows, make_cleaned_table, parse_date, raw_row

# Area percentage at each drought level, from no drought to D4.
AREAS = {
    ("AA", 20111220): [50, 20, 10, 10, 10, 0],
    ("AA", 20111227): [0, 0, 0, 0, 0, 100],
    ("AA", 20120103): [100, 0, 0, 0, 0, 0],
    ("BB", 20111227): [80, 20, 0, 0, 0, 0],
    ("BB", 20120103): [0, 40, 30, 20, 10, 0],
    ("CC", 20120103): [90, 10, 0, 0, 0, 0],
}


@pytest.fixture(scope="module")
def panel(spark):
    rows = [
        raw_row(state, date, level, float(area))
        for (state, date), areas in AREAS.items()
        for level, area in zip(LEVELS, areas)
    ]
    return make_cleaned_table(spark, rows).checkpoint()


def test_monthly_index_sums_weeks_and_can_exceed_five(panel):
    assert_same_rows(
        severity.monthly_index(panel),
        [
            ("AA", 2011, 12, "2011-12", 6.1),
            ("AA", 2012, 1, "2012-01", 0.0),
            ("BB", 2011, 12, "2011-12", 0.2),
            ("BB", 2012, 1, "2012-01", 2.0),
            ("CC", 2012, 1, "2012-01", 0.1),
        ],
    )


def test_index_per_reading_divides_by_date_count(panel):
    assert_same_rows(
        severity.index_per_reading(panel).filter(
            "state_abb = 'AA' AND period LIKE '2011%'"
        ),
        [("AA", "month", "2011-12", 2, 3.05), ("AA", "year", "2011", 2, 3.05)],
    )


def test_map_frames_are_clipped_binned_and_sorted(panel):
    frames_df = severity.map_frames(panel).select(
        "frame_no", "state_abb", "scale_value", "band"
    )
    assert [tuple(row) for row in frames_df.collect()] == [
        (1, "AA", 5.0, "D4"),
        (1, "BB", 0.2, "None"),
        (2, "AA", 0.0, "None"),
        (2, "BB", 2.0, "D1"),
        (2, "CC", 0.1, "None"),
    ]


def test_year_heatmap_mean_ignores_missing_years(panel):
    assert_same_rows(
        severity.year_heatmap(panel, years=[2011, 2012]),
        [
            (1, "AA", 6.1, 0.0, 3.05),
            (2, "BB", 0.2, 2.0, 1.1),
            (3, "CC", None, 0.1, 0.1),
        ],
    )


def test_with_weights_accepts_custom_weights(panel):
    weighted_df = severity.with_weights(panel, {"D4": 2.5}).filter("contribution > 0")
    assert_same_rows(
        weighted_df.select("state_abb", "weight", "contribution"), [("AA", 2.5, 2.5)]
    )


def test_weekly_mean_averages_drought_level_rows(panel):
    assert_same_rows(
        exploration.weekly_mean(panel),
        [
            (parse_date(20111220), 10.0),
            (parse_date(20111227), 12.0),
            (parse_date(20120103), 110 / 15),
        ],
    )


def test_bands_are_stacked_in_severity_order(panel):
    bands_df = (
        exploration.stacked_bands(panel)
        .filter("map_date = '2011-12-27'")
        .orderBy("drought_lvl")
    )
    bounds = [(row.band_low, row.band_high) for row in bands_df.collect()]
    assert bounds == [(0, 10), (10, 10), (10, 10), (10, 10), (10, 60)]


def test_state_ranking_and_extreme_states(panel):
    assert_same_rows(
        exploration.state_ranking(panel),
        [(1, "BB", 12.0), (2, "AA", 10.0), (3, "CC", 2.0)],
    )
    extremes_df = exploration.extreme_states(panel, count=1)
    assert_same_rows(extremes_df, [("most", 1, "BB", 12.0), ("least", 1, "CC", 2.0)])


def test_level_heatmap_is_sorted_by_row_total(panel):
    assert_same_rows(
        exploration.state_level_heatmap(panel),
        [
            (1, "BB", 30.0, 15.0, 10.0, 5.0, 0.0, 60.0),
            (2, "AA", 20 / 3, 10 / 3, 10 / 3, 10 / 3, 100 / 3, 50.0),
            (3, "CC", 10.0, 0.0, 0.0, 0.0, 0.0, 10.0),
        ],
    )


def test_level_matrix_keeps_state_with_only_excluded_levels(spark):
    matrix_df = exploration.state_level_matrix(
        make_cleaned_table(spark, [raw_row(level="D0")]), ["D1", "D2"]
    )
    assert_same_rows(matrix_df, [("AA", None, None)])


def test_change_requires_data_in_both_periods(panel):
    assert_same_rows(
        periods.change(panel),
        [("AA", 15.0, 0.0, -15.0, False), ("BB", 4.0, 20.0, 16.0, True)],
    )
    assert periods.change(panel, split_year=2012).isEmpty()


def test_trend_requires_at_least_two_readings(panel):
    slopes_df = severity.trend(panel).selectExpr(
        "state_abb", "change_per_decade / 3652.425"
    )
    assert_same_rows(slopes_df, [("AA", -1.1 / 14), ("BB", 1.8 / 7), ("CC", None)])


def test_drought_spell_ends_at_below_threshold_or_missing_week(spark):
    level_by_date = {
        20111220: "D2",
        20111227: "D4",
        20120103: "D1",
        20120110: "D2",
        20120124: "D3",
    }
    rows = [raw_row(date=date, level=level) for date, level in level_by_date.items()]
    assert_same_rows(
        severity.find_drought_spells(
            make_cleaned_table(
                spark, [*rows, raw_row(date=20120103, level="D4", area=0.0)]
            )
        ),
        [
            ("AA", 1, parse_date(20111220), parse_date(20111227), 2, "D4"),
            ("AA", 2, parse_date(20120110), parse_date(20120110), 1, "D2"),
            ("AA", 3, parse_date(20120124), parse_date(20120124), 1, "D3"),
        ],
    )
