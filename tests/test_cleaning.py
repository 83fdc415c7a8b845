"""Tests for date parsing, value capping, deduplication, and the jobs that write cleaned rows."""

import csv
import datetime as dt
import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import col, timestamp_micros

from dryspell.functions.dates import parse_int_date, utc_date
from dryspell.operators import cleaning, ordering
from dryspell.plans import quality, readings, readings_sql
from dryspell.schema import CLEAN_COLUMNS
from dryspell.sources import outputs, tables
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_cleaned_table,
    parse_date,
    executed_plans,
    raw_row,
    make_raw_table,
    collect_rows,
    partition_sizes,
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_date_accepts_only_valid_eight_digit_dates(spark, settings, ansi):
    def expected_date(date_int):
        try:
            return parse_date(date_int) if date_int >= 10_000_000 else None
        except ValueError:
            return None

    settings({"spark.sql.ansi.enabled": ansi})
    years = [-201, 0, 999, 1000, 1582, 1900, 2000, 2011, 2012, 9999, 10_000]
    numbers = [
        year * 10_000 + month_day for year in years for month_day in range(1_400)
    ]
    numbers += [-(2**31), 2**31 - 1, 99_999_999]
    df = spark.createDataFrame([(number,) for number in numbers], "number int")
    parsed = dict(collect_rows(df.withColumn("date", parse_int_date(col("number")))))
    assert parsed == {number: expected_date(number) for number in numbers}


def test_utc_date_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    dates_df = spark.range(-1, 1).select(utc_date(timestamp_micros("id")))
    assert collect_rows(dates_df) == [(dt.date(1969, 12, 31),), (dt.date(1970, 1, 1),)]


def test_clean_caps_only_pop_pct_with_no_lower_bound(spark):
    cases = {"over": 101.8, "null": None, "nan": math.nan, "negative": -1.0}
    df = make_cleaned_table(
        spark, (raw_row(name, area=100.5, pop_pct=x) for name, x in cases.items())
    )
    assert {row.state_abb: (row.area_pct, row.pop_pct) for row in df.collect()} == {
        "over": (100.5, 100),
        "null": (100.5, None),
        "nan": (100.5, 100),
        "negative": (100.5, -1),
    }


def test_dedup_runs_after_column_drop_and_cap_and_keeps_conflicting_rows(spark):
    rows = [
        raw_row(pop_pct=100.0),
        raw_row(pop_pct=101.8),
        raw_row(pop_pct=100.0, valid_end=parse_date(20120109), stat_fmt=2),
        raw_row(pop_pct=100.0, area=11.0),
    ]
    assert sorted(
        row.area_pct for row in make_cleaned_table(spark, rows).collect()
    ) == [10, 11]


def test_dedup_matches_distinct_for_arbitrary_dates(spark):
    rng = random.Random(2)
    starts = [
        dt.date(1000, 1, 1),
        dt.date(1969, 1, 1),
        dt.date(2011, 6, 1),
        dt.date(9997, 10, 1),
    ]
    dates = [
        rng.choice(starts) + dt.timedelta(rng.randrange(800)) for _ in range(4_000)
    ]
    date_ints = [int(date.strftime("%Y%m%d")) for date in dates] + [None, 0] * 5
    areas = [0.0, -0.0, None, math.nan]
    raw_df = make_raw_table(
        spark, (raw_row(date=value, area=rng.choice(areas)) for value in date_ints)
    )
    assert_same_rows(cleaning.clean(raw_df), cleaning.normalize(raw_df).distinct())


@pytest.mark.parametrize(
    ("rows_per_range", "most_hot_keys"), [(400_000, 99), (100, 99), (100, 9)]
)
def test_clean_in_order_matches_clean_then_sort(
    spark, monkeypatch, rows_per_range, most_hot_keys
):
    monkeypatch.setattr(ordering, "_ROWS_PER_RANGE", rows_per_range)
    monkeypatch.setattr(ordering, "_MOST_HOT_KEYS", most_hot_keys)
    dates = [None, 20110229, 10000101, 20120103]
    states = [None, "", "a", "Ａ", "😀"]
    areas = [None, -0.0, 0.0, -1.0, math.inf, math.nan]
    rows = [
        raw_row(*values, pop_total=population)
        for *values, population in product(
            states, dates, [None, "D0"], areas, [None, -0.0]
        )
    ]
    raw_df = make_raw_table(spark, random.Random(4).sample(rows * 2, 2 * len(rows)))
    actual_df = ordering.add_row_numbers(
        cleaning.clean(raw_df, in_order=True), order=()
    )
    expected_df = ordering.add_row_numbers(cleaning.clean(raw_df), CLEAN_COLUMNS)
    assert list(map(repr, collect_rows(actual_df))) == list(
        map(repr, collect_rows(expected_df))
    )


@pytest.mark.parametrize("n_rows", [1_000, 4_000])
@pytest.mark.parametrize("hot_key", [("AA", 20120103, "D0"), (None, None, None)])
def test_sort_partitions_are_bounded_despite_size_and_skew(
    spark, monkeypatch, n_rows, hot_key
):
    monkeypatch.setattr(ordering, "_ROWS_PER_RANGE", 100)
    hot_key_rows = [raw_row(*hot_key, pop_total=float(i)) for i in range(n_rows // 2)]
    raw_df = make_raw_table(
        spark, hot_key_rows + [raw_row(f"S{i}") for i in range(n_rows // 2)]
    )
    sizes = partition_sizes(cleaning.clean(raw_df, in_order=True))
    assert sum(sizes) == n_rows and max(sizes) < 200


def test_preview_skips_duplicates_and_includes_null_dates(spark):
    rows = [raw_row(date=20120103)] * 9 + [raw_row(date=0), raw_row(date=20120110)]
    preview_df = cleaning.preview(make_raw_table(spark, rows)).select(
        "position", "map_date"
    )
    assert collect_rows(preview_df) == [
        (1, parse_date(20120103)),
        (2, parse_date(20120110)),
        (3, None),
    ]


def test_clean_readings_overwrites_table_and_reports_removed_rows(
    spark, awkward_dir, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not a table")
    readings.clean_readings(spark, awkward_dir, str(tmp_path))
    stored_df = readings.clean_readings(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(stored_df, readings_sql.CLEAN_READINGS, awkward_dir)
    raw_count = tables.read_raw(spark, awkward_dir).count()
    clean_count = stored_df.count()
    report_df = spark.read.parquet(str(tmp_path / "removed_rows"))
    assert collect_rows(report_df) == [
        (raw_count, clean_count, raw_count - clean_count)
    ]
    assert unrelated_file.exists()


def test_strict_mode_fails_on_invalid_date_and_preserves_existing_table(
    spark, tmp_path
):
    def run_strict(dates):
        awkward_tables.write(
            tmp_path, {tables.READINGS: [raw_row(date=date) for date in dates]}
        )
        return readings.clean_readings(
            spark, str(tmp_path), str(tmp_path / "out"), strict=True
        )

    assert run_strict([20120229, None]).count() == 2
    with pytest.raises(ValueError, match="20110229"):
        run_strict([20120229, 20110229, 20120103])
    assert spark.read.parquet(str(tmp_path / "out" / "clean_readings")).count() == 2


def test_year_partitioned_write_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        readings.store_readings_by_year(spark, awkward_dir, str(tmp_path))
    table_dir = tmp_path / "readings_by_year"
    stored_df = spark.read.parquet(str(table_dir)).drop("year")
    assert_matches_sql(stored_df, readings_sql.CLEAN_READINGS, awkward_dir)
    partition_rows = spark.read.parquet(str(table_dir / "year=2011")).collect()
    assert {row.map_date.year for row in partition_rows} == {2011}


@pytest.mark.parametrize("most_files", [3, 100_000])
@pytest.mark.usefixtures("as_if_large")
def test_export_preserves_sort_order_across_files(
    spark, awkward_dir, tmp_path, monkeypatch, most_files
):
    monkeypatch.setattr(outputs, "_MOST_FILES_IN_NAME_ORDER", most_files)
    # Force more than three range partitions so that the smaller file limit takes effect.
    monkeypatch.setattr(ordering, "_ROWS_PER_RANGE", 50)
    result_df = readings.export_sorted_readings(spark, awkward_dir, str(tmp_path))
    files = sorted((tmp_path / "sorted_readings").glob("*.csv"))
    assert 1 < len(files) <= most_files
    exported = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == result_df.columns
        exported += records
    expected = sorted(collect_rows(result_df))
    assert exported == [
        ["" if value is None else str(value) for value in row] for row in expected
    ]


def test_export_shuffles_and_sorts_readings_once(spark, awkward_dir, tmp_path):
    with executed_plans(spark, tmp_path) as plans:
        readings.export_sorted_readings(spark, awkward_dir)
    plan_nodes = [node for plan in plans for node in plan.splitlines()]
    assert (
        sum(node.startswith("Exchange") and "map_date" in node for node in plan_nodes)
        == 1
    )
    assert (
        sum(node.startswith("Sort") and "map_date" in node for node in plan_nodes) == 1
    )


def test_validation_report_writes_all_checks(spark, awkward_dir, tmp_path):
    def read_report(name):
        return spark.read.parquet(str(tmp_path / "validation" / name))

    quality.validation_report(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        read_report("null_counts"), quality.null_counts(spark, awkward_dir)
    )
    assert_same_rows(
        read_report("measure_ranges"), quality.describe_measures(spark, awkward_dir)
    )
    assert_same_rows(
        read_report("distinct_values"), quality.distinct_values(spark, awkward_dir)
    )
    column_types = set(collect_rows(read_report("column_types")))
    assert {("map_date", "int", "date"), ("stat_fmt", "int", None)} <= column_types
