"""DataFrame unions and skew-aware joins and aggregations."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from dryspell.functions.records import nested_literal
from dryspell.functions.values import all_not_null, null_safe_isin, sum_columns
from dryspell.sources.scratch import materialize

ROWS_PER_TASK = 1_000_000

_MOST_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_TASK = 100
_WORD_BYTES = 8


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Like ``union_tables``, but prepend a column with the name of each row's source table."""
    return union_tables(
        table.select(lit(name).alias(source_column), "*")
        for name, table in tables.items()
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows (e.g. one per model) without a Python worker."""
    rows_literal = nested_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def fill_missing_keys(
    summary: DataFrame, key: str, expected_keys: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each expected key missing from a table with one row per key."""
    placeholders = create_small_table(
        summary.sparkSession, ({key: value} for value in expected_keys), f"{key} string"
    )
    agg_exprs = (F.max(name).alias(name) for name in summary.columns if name != key)
    return union_tables([summary, placeholders]).groupBy(key).agg(*agg_exprs)


def aggregate_in_partitions(
    df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    rows_per_partition: int,
) -> DataFrame:
    """Compute ``aggregate(df)``, scaling the number of partitions with the row count.

    Every grouping in ``aggregate`` must include ``key``. Spark sizes tasks by compressed bytes, so
    a high-cardinality aggregation builds hash tables many times larger than the task's input. To
    limit their size, the rows are counted and repartitioned by key into partitions of about
    ``rows_per_partition``, which are aggregated without another shuffle. Input that fits in one
    partition is not repartitioned.

    Hot keys with more than ``rows_per_partition`` rows are aggregated separately, without
    repartitioning. They keep map-side partial aggregation and are shuffled by the full grouping
    key, so their rows never end up in a single task.
    """
    key_count = col("count")
    oversized_keys = collect_list(
        when(key_count > rows_per_partition, struct(key_count, key))
    )
    top_keys = F.slice(sort_array(oversized_keys, asc=False), 1, _MOST_HOT_KEYS)
    n_rows, hot_keys = (
        df.groupBy(key).count().agg(zeroifnull(F.sum(key_count)), top_keys).first()
    )
    if n_rows <= rows_per_partition:
        return aggregate(df)

    n_unskewed_rows = n_rows - sum(count for count, _ in hot_keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_unskewed_rows / rows_per_partition))
    if not hot_keys:
        return aggregate(df.repartition(n_partitions, key))
    is_hot = null_safe_isin(col(key), [value for _, value in hot_keys])
    unskewed_df = df.filter(~is_hot.eqNullSafe(True)).repartition(n_partitions, key)
    return union_tables([aggregate(unskewed_df), aggregate(df.filter(is_hot))])


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join distinct rows with possibly skewed join keys to a ``lookup`` with one row per key.

    ``how`` is inner, left, left_semi or left_anti. The lookup is materialized first. If its
    estimated size is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``df``
    isn't shuffled. Otherwise a salted shuffle join distributes hot keys across tasks. The salt
    is a hash of the ``spread_by`` columns, or of all columns by default.
    """
    lookup = materialize(lookup)
    size_bytes = (
        lookup.agg(
            F.sum(sum_columns(map(_estimate_field_bytes, lookup.schema)))
        ).first()[0]
        or 0
    )
    if size_bytes <= _get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup), list(on), how)
    return _salted_join(
        df, lookup, list(on), how, rows_per_task, spread_by or df.columns
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the number of bytes a field occupies in a row."""
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        return octet_length(value) + _WORD_BYTES
    if isinstance(field.dataType, AtomicType):
        return lit(_WORD_BYTES)
    return octet_length(to_json(value)) * 2


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    rows_per_task: int,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join with salted hot keys, replicating the matching lookup row for each salt value.

    Hot keys are estimated from a sample. Sampling error only affects load balancing: each row
    matches its lookup row exactly once, regardless of how many salt buckets its key gets.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    hot_keys = materialize(
        df.sample(fraction, seed=0)
        .groupBy(*on)
        .agg(ceil(F.count("*") / (fraction * rows_per_task)).alias("_piles"))
        .filter(col("_piles") > 1)
        .orderBy(desc("_piles"))
        .limit(_MOST_HOT_KEYS)
    )
    n_buckets = coalesce("_piles", lit(1))
    row_hash = xxhash64(*spread_by)
    # Rows with a null join key never match, so they can go to any partition.
    salt = when(all_not_null(on), pmod(row_hash, n_buckets)).otherwise(row_hash)
    salted_df = df.join(broadcast(hot_keys), on, "left").withColumn("_pile", salt)
    replicated_lookup = lookup.join(broadcast(hot_keys), on, "left").withColumn(
        "_pile", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        salted_df.drop("_piles")
        .join(replicated_lookup.drop("_piles"), [*on, "_pile"], how)
        .drop("_pile")
    )
