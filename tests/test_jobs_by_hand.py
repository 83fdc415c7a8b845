"""End-to-end job tests on small synthetic datasets with hand-computed expected results."""

import datetime as dt
import math

import pytest

from dryspell.plans import clusters, indices, quality, readings, summaries, updates
from dryspell.schema import LEVELS
from dryspell.sources import tables
from dryspell.streaming import feed
from tests import awkward_tables
from tests.support import TUESDAY, assert_same_rows, parse_date, raw_row, collect_rows

NEXT_WEEK = 20120110


@pytest.fixture
def tables_of(tmp_path):
    """Factory that writes the readings, feed and companion tables and returns their directory."""

    def write_tables(long_rows=(), feed_rows=(), **companions):
        wide_tables = {
            tables.COMPANIONS[measure]: rows for measure, rows in companions.items()
        }
        rows = {tables.READINGS: long_rows, tables.FEED: feed_rows, **wide_tables}
        return awkward_tables.write(tmp_path, rows)

    return write_tables


def make_wide_row(state="AA", d0=None, d1=None):
    return TUESDAY, state, None, d0, d1, None, None, None


def noon(yyyymmdd):
    return dt.datetime.combine(parse_date(yyyymmdd), dt.time(12), dt.UTC)


def test_reconcile_keys_reports_missing_extra_and_duplicate_keys(spark, tables_of):
    matching_rows = [make_wide_row("AA"), make_wide_row(None)]
    data_dir = tables_of(
        [raw_row("AA"), raw_row("AA", level="D1"), raw_row(None)],
        area_pct=matching_rows,
        area_total=matching_rows[1:],
        pop_pct=[*matching_rows, make_wide_row("BB")],
        pop_total=[*matching_rows, make_wide_row(None)],
    )
    assert_same_rows(
        quality.reconcile_keys(spark, data_dir),
        [
            ("area_total", TUESDAY, "AA", "missing", 2, 0),
            ("pop_pct", TUESDAY, "BB", "extra", 0, 1),
            ("pop_total", TUESDAY, None, "repeated", 1, 2),
        ],
    )


def test_reconcile_values_reports_only_cells_with_no_common_value(spark, tables_of):
    long_rows = [
        raw_row(level=level, area=x) for level in ("D0", "D1") for x in (1.0, 5.0, 9.0)
    ]
    data_dir = tables_of(
        long_rows,
        area_pct=[make_wide_row(d0=5.0, d1=4.0)],
        pop_pct=[make_wide_row(d0=2.0)],
    )
    assert_same_rows(
        quality.reconcile_values(spark, data_dir),
        [("area_pct", TUESDAY, "AA", "D1", 1.0, 9.0, 4.0, 4.0)],
    )


def test_companions_unpivot_to_one_row_per_level_with_min_values(spark, tables_of):
    areas = [make_wide_row(d0=7.0, d1=1.0), make_wide_row(d0=3.0)]
    data_dir = tables_of(area_pct=areas, pop_total=[make_wide_row(d1=8.0)])
    measures = {"D0": (3.0, None, None, None), "D1": (1.0, None, None, 8.0)}
    expected = [
        (TUESDAY, "AA", level, *measures.get(level, [None] * 4)) for level in LEVELS
    ]
    assert_same_rows(quality.companions_to_long(spark, data_dir), expected)


def test_detects_incomplete_conflicting_and_unbalanced_readings(spark, tables_of):
    pcts = dict(zip(LEVELS, (50.0, 10.0, 10.0, 10.0, 10.0, 10.0)))
    balanced = [
        raw_row("AA", level=level, area=x, pop_pct=x) for level, x in pcts.items()
    ]
    unbalanced = [
        raw_row("BB", level=level, area=20.0, pop_pct=x) for level, x in pcts.items()
    ]
    conflicting = [
        raw_row("CC", area=1.0),
        raw_row("CC", area=4.0),
        raw_row("CC", area=4.0),
    ]
    data_dir = tables_of(
        [*balanced, *unbalanced, *conflicting, raw_row("CC", level="d1")]
    )
    assert collect_rows(quality.incomplete_readings(spark, data_dir)) == [
        (parse_date(TUESDAY), "CC", 3, 1, 1, "None,D1,D2,D3,D4")
    ]
    assert collect_rows(quality.conflicting_readings(spark, data_dir)) == [
        (parse_date(TUESDAY), "CC", "D0", 2, 1.0, 4.0, 2.0, 2.0)
    ]
    assert collect_rows(quality.unbalanced_readings(spark, data_dir)) == [
        (parse_date(TUESDAY), "BB", "area_pct", 120.0)
    ]


def test_out_of_range_values_are_counted_before_cleaning(spark, tables_of):
    rows = [
        raw_row(pop_pct=101.8),
        raw_row(pop_pct=101.8),
        raw_row(area=100.0, pop_total=-1.0),
    ]
    assert_same_rows(
        quality.out_of_range_values(
            spark, tables_of([*rows, raw_row("BB", area_total=500.0)])
        ),
        [("AA", "pop_pct", 0, 2, 2.0, 101.8), ("AA", "pop_total", 1, 0, -1.0, 3.0)],
    )


def test_nan_percentage_counts_as_above_range_and_is_capped(spark, tables_of):
    data_dir = tables_of([raw_row(pop_pct=math.nan)])
    assert quality.out_of_range_values(spark, data_dir).first()[:4] == (
        "AA",
        "pop_pct",
        0,
        1,
    )
    assert quality.validation_report(spark, data_dir).first().n_capped == 1
    assert readings.clean_readings(spark, data_dir).first().pop_pct == 100


def test_gaps_are_counted_in_whole_missing_weeks(spark, tables_of):
    dates = [TUESDAY, NEXT_WEEK, 20120131, 20120208, 20120230]
    assert_same_rows(
        quality.reporting_gaps(
            spark, tables_of([raw_row(date=date) for date in dates])
        ),
        [
            ("AA", parse_date(NEXT_WEEK), parse_date(20120131), 2),
            ("AA", parse_date(20120131), parse_date(20120208), 1),
        ],
    )


def test_scorecard_breaks_peak_ties_by_earliest_month(spark, tables_of):
    peaks = [raw_row(date=20110104, area=40.0), raw_row(level="D1", area=20.0)]
    rows = [*peaks, raw_row(date=0, area=0.0)]
    scorecard = indices.state_scorecard(
        spark, tables_of([*rows, raw_row(level="None", area=80.0)])
    )
    assert_same_rows(scorecard, [("AA", 20.0, -20.0, "2011-01", 0.4)])


def test_worst_states_keeps_top_five_per_year_and_breaks_ties_by_state_code(
    spark, tables_of
):
    rows = [*map(raw_row, "FEDCB"), raw_row("G", level="D4"), raw_row(None, area=99.0)]
    assert_same_rows(
        indices.worst_states_by_year(
            spark, tables_of([*rows, raw_row("F", date=20110104)])
        ),
        [(2011, 1, "F", 0.1), (2012, 1, "G", 0.5)]
        + [(2012, rank, state, 0.1) for rank, state in enumerate("BCDE", 2)],
    )


def test_national_shares_are_weighted_by_state_size(spark, tables_of):
    rows = [
        raw_row("AA", level="None", area_total=60.0, pop_total=1.0),
        raw_row("AA", area_total=30.0, pop_total=3.0),
        raw_row("BB", area_total=10.0, pop_total=-1.0),
    ]
    assert_same_rows(
        summaries.national_weighted_shares(spark, tables_of(rows)),
        [
            (parse_date(TUESDAY), "None", 60.0, 1.0, 60.0, 25.0),
            (parse_date(TUESDAY), "D0", 40.0, 3.0, 40.0, 75.0),
        ],
    )


def test_seasonal_anomalies_use_same_calendar_month_as_baseline(spark, tables_of):
    areas = {
        20100105: 10.0,
        20110104: 20.0,
        TUESDAY: 20.0,
        NEXT_WEEK: 40.0,
        20120207: 50.0,
    }
    rows = [raw_row(date=date, area=area) for date, area in areas.items()]
    assert_same_rows(
        indices.seasonal_anomalies(
            spark, tables_of([*rows, raw_row(date=20120117, area=None)])
        ),
        [
            ("AA", 2010, 1, 0.1, 3, 0.2, 0.1, -1.0),
            ("AA", 2011, 1, 0.2, 3, 0.2, 0.1, 0.0),
            ("AA", 2012, 1, 0.3, 3, 0.2, 0.1, 1.0),
            ("AA", 2012, 2, 0.5, 1, 0.5, None, None),
        ],
    )


def test_heatmap_is_extended_with_new_years_from_feed(spark, tables_of, tmp_path):
    feed_rows = [raw_row(), raw_row("BB", 20230103, area=50.0)]
    data_dir = tables_of(
        [raw_row()], [(n, noon(20230104), *row) for n, row in enumerate(feed_rows)]
    )
    assert_same_rows(
        indices.extend_year_heatmap(spark, data_dir, str(tmp_path)),
        [(1, "BB", 2012, None, 0.5), (1, "BB", 2023, 0.5, 0.5)]
        + [(2, "AA", 2012, 0.1, 0.1), (2, "AA", 2023, None, 0.1)],
    )
    stored_df = spark.read.parquet(str(tmp_path / "extended_year_heatmap"))
    assert stored_df.columns == ["position", "state_abb", "y2012", "y2023", "row_mean"]


def test_feature_matrix_shape_is_written(spark, tables_of, tmp_path):
    data_dir = tables_of([raw_row("AA"), raw_row("BB"), raw_row("CC", level="None")])
    clusters.state_feature_matrix(spark, data_dir, str(tmp_path))
    assert collect_rows(spark.read.parquet(str(tmp_path / "feature_matrix_shape"))) == [
        (2, 8)
    ]


def test_preview_sorts_invalid_dates_last(spark, tables_of):
    rows = [raw_row("BB", 20110230), raw_row("AA", None), raw_row("CC")]
    assert [
        row[:3]
        for row in collect_rows(readings.preview_readings(spark, tables_of(rows)))
    ] == [
        (1, parse_date(TUESDAY), "CC"),
        (2, None, "AA"),
        (3, None, "BB"),
    ]


@pytest.fixture
def delivery_dir(tables_of):
    """Two out-of-order revisions, an unchanged row, a duplicated new week and an invalid record."""
    invalid_row = raw_row("AA", 20120230, "D9", None, pop_pct=101.0)
    return tables_of(
        [raw_row("AA"), raw_row("BB"), raw_row("AA", 20110104)],
        [
            (1, noon(20120111), *raw_row("AA", area=30.0)),
            (2, noon(20120104), *raw_row("AA", area=20.0)),
            (3, noon(20120104), *raw_row("BB")),
            *[(4, noon(20120111), *raw_row("BB", NEXT_WEEK, "D1"))] * 2,
            (5, noon(20120111), *invalid_row),
        ],
    )


def test_upsert_keeps_latest_revision_and_quarantines_keyless_rows(
    spark, delivery_dir, tmp_path
):
    merged_df = updates.upsert_revised_readings(spark, delivery_dir, str(tmp_path))
    assert_same_rows(
        merged_df.select("map_date", "state_abb", "area_pct", "received_at"),
        [
            (parse_date(20110104), "AA", 10.0, None),
            (parse_date(TUESDAY), "AA", 30.0, noon(20120111)),
            (parse_date(TUESDAY), "BB", 10.0, noon(20120104)),
            (parse_date(NEXT_WEEK), "BB", 10.0, noon(20120111)),
        ],
    )
    keyless_df = spark.read.parquet(str(tmp_path / "keyless_deliveries"))
    assert collect_rows(keyless_df.select("record_id", "map_date", "pop_pct")) == [
        (5, 20120230, 101.0)
    ]


def test_refresh_adds_new_rows_to_monthly_index(spark, delivery_dir):
    assert_same_rows(
        updates.refresh_severity_index(spark, delivery_dir),
        [("AA", "2012-01", 2, 0.1, 0.6), ("BB", "2012-01", 1, 0.1, 0.3)],
    )


def test_validation_errors_are_counted_once_per_record_and_day(spark, delivery_dir):
    assert_same_rows(
        feed.stream_validation_counts(spark, delivery_dir),
        [
            (parse_date(20120104), 2, 0, 0, 0, 0, 0),
            (parse_date(20120111), 3, 1, 1, 1, 1, 1),
        ],
    )


def test_current_severity_uses_latest_delivery_of_latest_week(spark, delivery_dir):
    assert_same_rows(
        feed.stream_current_severity(spark, delivery_dir),
        [
            ("AA", parse_date(TUESDAY), noon(20120111), 0.3),
            ("BB", parse_date(NEXT_WEEK), noon(20120111), 0.2),
        ],
    )
