"""Test row numbering, skew-safe joins, and checkpoint and output directories."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    lit,
    md5,
    spark_partition_id,
    when,
)

from dryspell.operators import combining, ordering
from dryspell.sources import scratch
from dryspell.sources.outputs import OutputFolder, run_concurrently
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose join key is 0 in half of the rows and null in a quarter."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id % 101)
    return spark.range(8_000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(50).select(
        col("id").alias("key"), md5(F.bin("id")).alias("text")
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    numbered_df = ordering.add_row_numbers(df, [desc("value")])
    assert numbered_df.rdd.getNumPartitions() == 8
    assert collect_rows(numbered_df) == list(enumerate(sorted(values, reverse=True), 1))


def test_ranking_ignores_float_error_and_breaks_ties_by_code_point(spark):
    rows = [
        ("😀", 0.3),
        ("Ａ", 0.1 + 0.2),
        ("a", 0.3),
        ("Z", 0.3),
        (None, 0.3),
        ("B", None),
    ]
    df = spark.createDataFrame(rows, "state_abb string, mean double")
    ranked_df = ordering.add_row_numbers(df, ordering.state_ranking_order("mean"))
    assert [row.state_abb for row in ranked_df.collect()] == [
        None,
        "Z",
        "a",
        "Ａ",
        "😀",
        "B",
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_lookup_join_matches_plain_join(settings, skewed, lookup, how, limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    joined_df = combining.join_lookup(skewed, lookup, ["key"], how, rows_per_task=200)
    assert_same_rows(joined_df, skewed.join(lookup, "key", how))


@pytest.mark.parametrize(("limit", "shuffles"), [("1m", False), ("1kb", True)])
def test_lookup_is_broadcast_only_below_threshold(
    settings, skewed, lookup, limit, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    plan = get_physical_plan(combining.join_lookup(skewed, lookup, ["key"]))
    assert ("Exchange hashpartitioning" in plan) == shuffles


@pytest.mark.usefixtures("as_if_large")
def test_hot_and_null_keys_are_distributed_across_partitions(skewed, lookup):
    joined_df = combining.join_lookup(skewed, lookup, ["key"], "left", rows_per_task=50)
    partition_counts = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(size for _, size in partition_counts.collect()) < 8_000 / 4


@pytest.mark.usefixtures("as_if_large")
def test_unhashable_column_can_be_excluded_from_salting(skewed, lookup):
    tagged_df = skewed.withColumn("tags", create_map(lit("a"), lit(1)))
    joined_df = combining.join_lookup(
        tagged_df, lookup, ["key"], spread_by=skewed.columns
    )
    assert_same_rows(joined_df.drop("tags"), skewed.join(lookup, "key"))


def test_checkpoints_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    scratch.materialize(spark.range(1))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert OutputFolder(spark).root.startswith(checkpoint_dir)
    assert OutputFolder(spark).root != OutputFolder(spark).root


def test_uses_checkpoint_dir_configured_at_runtime(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    scratch.materialize(spark.range(1))
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "/tmp"])
def test_table_name_validation_prevents_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a table name"):
        OutputFolder(spark, str(tmp_path)).path(name)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_table_round_trips_in_each_format(spark, tmp_path, file_format):
    df = spark.createDataFrame(
        [(1, ' a,"b" '), (2, ""), (3, None)], "number int, text string"
    )
    output_df = OutputFolder(spark, str(tmp_path)).write("table", df, file_format)
    assert list((tmp_path / "table").glob(f"*.{file_format}"))
    assert_same_rows(output_df, df)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0})
