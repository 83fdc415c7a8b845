"""Tests that partitioned aggregation uses more tasks for larger tables without changing results."""

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from dryspell.operators import combining, reconciliation
from dryspell.plans import quality, quality_sql
from dryspell.sources import tables
from tests import awkward_tables
from tests.support import (
    TUESDAY,
    assert_matches_sql,
    assert_same_rows,
    raw_row,
    collect_rows,
    partition_sizes,
)


@pytest.mark.parametrize("hot_key", [0, None])
def test_only_hot_key_spans_multiple_partitions(spark, hot_key):
    key = when(col("id") % 2 == 0, hot_key).otherwise(nullif(col("id") % 101, lit(1)))
    df = spark.range(2_000, numPartitions=4).select(key.alias("key"))

    def count_rows_and_tasks(partitioned_df):
        tagged_df = partitioned_df.withColumn("task", spark_partition_id())
        return tagged_df.groupBy("key").agg(
            count("*"), count_distinct("task").alias("n_tasks")
        )

    key_counts = collect_rows(df.groupBy("key").count())
    assert_same_rows(
        combining.aggregate_in_partitions(df, "key", count_rows_and_tasks, 100),
        [(value, n_rows, 4 if value == hot_key else 1) for value, n_rows in key_counts],
    )


@pytest.mark.parametrize("n_states", [300, 1_200])
def test_reconcile_values_keeps_partition_size_bounded(
    spark, tmp_path, monkeypatch, n_states
):
    monkeypatch.setattr(reconciliation, "_ROWS_PER_SHARE", 100)
    states = [f"S{i}" for i in range(n_states)]
    wide_rows = [
        (TUESDAY, state, None, 11.0, None, None, None, None) for state in states
    ]
    rows = {
        tables.READINGS: map(raw_row, states),
        tables.COMPANIONS["area_pct"]: wide_rows,
    }
    sizes = partition_sizes(
        quality.reconcile_values(spark, awkward_tables.write(tmp_path, rows))
    )
    assert sum(sizes) == n_states and max(sizes) <= 100


def test_partitioned_reconciliation_matches_reference_sql(
    spark, awkward_dir, monkeypatch
):
    # Only some states in the edge-case data exceed this target partition size.
    monkeypatch.setattr(reconciliation, "_ROWS_PER_SHARE", 130)
    result = quality.reconcile_values(spark, awkward_dir)
    assert_matches_sql(result, quality_sql.RECONCILE_VALUES, awkward_dir)
