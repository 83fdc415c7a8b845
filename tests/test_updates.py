"""Test stored tables after repeated, incremental and interrupted updates."""

import random
import shutil

import pytest

from dryspell.plans import indices_sql, readings_sql, updates, updates_sql
from dryspell.sources import tables
from dryspell.sources.yearly_table import YearlyTable
from tests import awkward_tables
from tests.support import assert_matches_sql, executed_plans, raw_row

ROWS = awkward_tables.build_tables()

BOTH_SOURCES = "FROM (FROM drought_readings UNION ALL BY NAME FROM drought_feed)"
COMBINED_CLEANED_SQL = readings_sql.CLEAN_READINGS.replace(
    "FROM drought_readings", BOTH_SOURCES
)
COMBINED_INDEX_SQL = f"""
SELECT state_abb, year_month, severity_index
FROM ({indices_sql.SEVERITY_INDEX_MONTHLY.replace("FROM drought_readings", BOTH_SOURCES)})
WHERE year IS NOT NULL
"""

APPEND = (updates.append_new_readings, "all_readings", COMBINED_CLEANED_SQL)
UPSERT = (
    updates.upsert_revised_readings,
    "revised_readings",
    updates_sql.UPSERT_REVISED_READINGS,
)
REFRESH = (updates.refresh_severity_index, "monthly_severity", COMBINED_INDEX_SQL)


def parametrize_cases(*cases):
    table_names = [table for _, table, _ in cases]
    return pytest.mark.parametrize(
        ("job", "table", "statement"), cases, ids=table_names
    )


def write_inputs_with_feed(data_dir, feed_rows):
    data_dir.mkdir()
    return awkward_tables.write(data_dir, ROWS | {tables.FEED: feed_rows})


def read_stored(spark, table_dir):
    return spark.read.parquet(str(table_dir)).drop("year")


@parametrize_cases(APPEND, UPSERT, REFRESH)
def test_full_feed_load_is_idempotent_after_partial_load(
    spark, awkward_dir, tmp_path, job, table, statement
):
    partial_dir = write_inputs_with_feed(tmp_path / "partial", ROWS[tables.FEED][:150])
    for data_dir in (partial_dir, awkward_dir, awkward_dir):
        job(spark, data_dir, str(tmp_path))
    assert_matches_sql(read_stored(spark, tmp_path / table), statement, awkward_dir)
    assert not list((tmp_path / table).glob("_staged/*"))


def test_repeated_load_appends_no_rows(spark, awkward_dir, tmp_path):
    assert not updates.append_new_readings(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert updates.append_new_readings(spark, awkward_dir, str(tmp_path)).isEmpty()


def test_initial_load_shuffles_and_sorts_readings_table_once(
    spark, awkward_dir, tmp_path
):
    with executed_plans(spark, tmp_path) as plans:
        updates.append_new_readings(spark, awkward_dir)
    write_plan = next(plan for plan in plans if "WriteFiles" in plan)
    operators = [line.split()[0] for line in write_plan.splitlines()]
    assert operators.count("Exchange") == operators.count("Sort") == 1


def test_incremental_load_does_not_scan_readings_table(
    spark, awkward_dir, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    updates.append_new_readings(spark, awkward_dir, str(tmp_path))
    with executed_plans(spark, tmp_path) as plans:
        updates.append_new_readings(spark, awkward_dir, str(tmp_path))
    assert tables.FEED in "".join(plans) and tables.READINGS not in "".join(plans)


def test_initial_load_writes_wide_year_range_with_bounded_file_count(spark, tmp_path):
    dates = [None, 20110229, *(year * 10_000 + 1231 for year in range(1950, 2030))]
    rows = [raw_row(state, date) for state in ("AA", "", None) for date in dates] * 2
    data_dir = awkward_tables.write(tmp_path, {tables.READINGS: rows})
    assert updates.append_new_readings(spark, data_dir, str(tmp_path / "out")).isEmpty()
    stored_df = read_stored(spark, tmp_path / "out" / "all_readings")
    assert_matches_sql(stored_df, readings_sql.CLEAN_READINGS, data_dir)
    assert (
        len(stored_df.inputFiles()) < len(dates) + spark.sparkContext.defaultParallelism
    )


@parametrize_cases(APPEND, UPSERT)
def test_handles_out_of_order_feed_batches(
    spark, awkward_dir, tmp_path, job, table, statement
):
    feed_rows = random.Random(3).sample(ROWS[tables.FEED], len(ROWS[tables.FEED]))
    for batch in range(3):
        job(
            spark,
            write_inputs_with_feed(tmp_path / f"piece{batch}", feed_rows[batch::3]),
            str(tmp_path),
        )
    assert_matches_sql(read_stored(spark, tmp_path / table), statement, awkward_dir)


@parametrize_cases(UPSERT, REFRESH)
def test_retry_restores_partition_lost_in_interrupted_merge(
    spark, awkward_dir, tmp_path, job, table, statement
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / table / "year=2011")
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(YearlyTable, "_publish", delete_partition_and_fail)
        job(spark, awkward_dir, str(tmp_path))
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(read_stored(spark, tmp_path / table), statement, awkward_dir)


def test_retry_recovers_from_append_interrupted_before_commit(
    spark, awkward_dir, tmp_path
):
    task_output_dir = (
        tmp_path / "all_readings/_temporary/0/task_202201010000_0001_m_000000"
    )

    def fail_before_commit(_, df):
        df.filter("year = 2012").write.partitionBy("year").parquet(str(task_output_dir))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(YearlyTable, "append", fail_before_commit)
        updates.append_new_readings(spark, awkward_dir, str(tmp_path))
    updates.append_new_readings(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        read_stored(spark, tmp_path / "all_readings"), COMBINED_CLEANED_SQL, awkward_dir
    )
