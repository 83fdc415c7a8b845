"""Row numbering and top-N queries that avoid moving a whole table to a single partition."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from dryspell.functions.records import nested_literal
from dryspell.functions.values import round_for_comparison
from dryspell.sources.scratch import materialize

SLICE = "_slice"
_SERIAL = "_serial"

# Sorting this many rows of the long table takes about 60 MB per task.
_ROWS_PER_RANGE = 400_000
_SAMPLED_ROWS_PER_RANGE = 100
_MOST_HOT_KEYS = 10_000


def state_ranking_order(value: Column | str) -> list[Column]:
    """Return the sort order for state rankings: value descending, nulls last, then state code."""
    return [
        round_for_comparison(value).desc_nulls_last(),
        col("state_abb").asc_nulls_first(),
    ]


def plan_range_partitions(keys: DataFrame) -> tuple[int, DataFrame]:
    """Estimate the number of range partitions needed to sort these keys, and find the hot keys.

    A hot key fills over a tenth of a partition. Both estimates come from a sample, so they may be
    used to balance tasks but must never affect results. The hot key list is capped, so it is safe
    to broadcast.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_RANGE / _ROWS_PER_RANGE)
    n_sampled = col("count")
    samples_per_range = fraction * _ROWS_PER_RANGE
    key_counts = materialize(
        keys.sample(fraction, seed=0).groupBy(*keys.columns).count()
    )
    (total,) = key_counts.agg(zeroifnull(F.sum(n_sampled))).first()
    n_ranges = max(
        keys.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total / samples_per_range),
    )
    hot_keys = key_counts.filter(n_sampled > samples_per_range / 10).orderBy(
        n_sampled.desc(), *keys.columns
    )
    return n_ranges, hot_keys.limit(_MOST_HOT_KEYS).select(*keys.columns)


def sort_into_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add each row's partition ID as ``SLICE``.

    Spark resamples the range partition boundaries on every action, so the result is checkpointed
    to give all consumers the same partitions. Pass an empty ``order`` to skip the shuffle when the
    input is already globally sorted.
    """
    id_columns = {SLICE: spark_partition_id(), _SERIAL: monotonically_increasing_id()}
    sorted_df = df.orderBy(*order) if order else df
    return materialize(sorted_df.withColumns(id_columns))


def add_row_numbers(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Prepend ``position``, a 1-based row number in the given order.

    An unpartitioned window would run in one task. Instead, rows are numbered within each partition,
    and only per-partition statistics are collected to compute the offsets. The result is sorted by
    position both across and within partitions. Pass an empty ``order`` to number presorted rows in
    their existing order.
    """
    sorted_df = sort_into_partitions(df, order)
    stats_rows = sorted_df.groupBy(SLICE).agg(F.count("*"), F.min(_SERIAL)).collect()
    stats = {partition: (size, min_id) for partition, size, min_id in stats_rows}
    ordered_stats = [
        stats.get(partition, (0, 0)) for partition in range(max(stats, default=0) + 1)
    ]
    starts = accumulate((size for size, _ in ordered_stats), initial=1)
    offsets = [start - min_id for start, (_, min_id) in zip(starts, ordered_stats)]
    position = col(_SERIAL) + nested_literal(offsets, "array<bigint>")[col(SLICE)]
    return sorted_df.select(position.alias("position"), *df.columns)


def get_top_rows(
    df: DataFrame, order: Sequence[Column | str], count: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``count`` rows by ``order``, overall or per group, with their ``position``.

    Spark applies the limit in each task before the shuffle, so at most ``count`` rows per task and
    group are ranked. Intended for small limits; use ``add_row_numbers`` to rank a whole table.
    """
    if within:
        position = row_number().over(Window.partitionBy(*within).orderBy(*order))
        return df.select(position.alias("position"), "*").filter(
            col("position") <= count
        )
    # A global top-N produces a single sorted partition, so row IDs are consecutive from 0.
    position = (monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order).limit(count).select(position.alias("position"), "*")
