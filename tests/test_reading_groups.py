"""Tests that jobs grouping by cleaned reading keep groups per task bounded as the table grows."""

import pytest

from dryspell.plans import indices, indices_sql, quality, quality_sql, readings
from dryspell.schema import LEVELS
from dryspell.sources import tables
from tests import awkward_tables
from tests.support import assert_matches_sql, raw_row, partition_sizes


@pytest.fixture(autouse=True)
def small_shares(monkeypatch):
    """Lower the target partition size so that only some states in the edge-case data exceed it."""
    monkeypatch.setattr(readings, "_ROWS_PER_SHARE", 96)


@pytest.mark.parametrize("n_states", [120, 480])
@pytest.mark.parametrize(
    ("job", "levels"),
    [
        (quality.unbalanced_readings, LEVELS),
        (quality.conflicting_readings, ["D0"] * 6),
        (quality.incomplete_readings, ["D0"] * 6),
        (indices.severity_index_weekly, LEVELS),
        (indices.severity_trend, LEVELS),
    ],
)
def test_partition_size_stays_bounded_as_table_grows(
    spark, tmp_path, job, levels, n_states
):
    rows = [
        raw_row(f"S{state_index}", level=level, area=float(level_index), pop_pct=None)
        for state_index in range(n_states)
        for level_index, level in enumerate(levels)
    ]
    sizes = partition_sizes(
        job(spark, awkward_tables.write(tmp_path, {tables.READINGS: rows}))
    )
    assert sum(sizes) == n_states and max(sizes) <= 32


@pytest.mark.parametrize(
    ("job", "twin"),
    [
        (quality.unbalanced_readings, quality_sql),
        (quality.conflicting_readings, quality_sql),
        (quality.incomplete_readings, quality_sql),
        (indices.severity_index_weekly, indices_sql),
        (indices.severity_trend, indices_sql),
    ],
)
def test_partitioned_aggregation_matches_reference_sql(spark, awkward_dir, job, twin):
    assert_matches_sql(
        job(spark, awkward_dir), getattr(twin, job.__name__.upper()), awkward_dir
    )
