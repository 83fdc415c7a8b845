"""Exact, sampled and sketch-based box-plot statistics of a measure per drought level.

The fences are 1.5 times the interquartile range (IQR) beyond the quartiles. The whiskers are the
most extreme values on or between the fences, and values outside them are outliers.

There are only five levels, so collecting a level's values, as the built-in ``percentile`` does,
would put a fifth of the data in one task. The exact variants use a distributed frequency table
of distinct values instead.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from dryspell.functions.levels import at_levels
from dryspell.functions.values import round_for_comparison, sketch_group
from dryspell.operators.combining import fill_missing_keys
from dryspell.operators.ordering import SLICE, sort_into_partitions
from dryspell.schema import DROUGHT_LEVELS

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def compute_box_stats(readings: DataFrame, measure: str = "area_pct") -> DataFrame:
    """Compute exact statistics, with linearly interpolated quartiles, for each non-empty level."""
    frequencies = sort_into_partitions(
        _count_frequencies(readings, measure), ["drought_lvl", "value"]
    )
    return _with_whiskers(frequencies, _compute_exact_quartiles(frequencies))


def sample_box_stats(sample: DataFrame, measure: str = "area_pct") -> DataFrame:
    """Compute exact statistics for a sample of readings, including levels with no sampled rows."""
    stats = compute_box_stats(sample, measure).withColumnRenamed("n", "n_sampled")
    return fill_missing_keys(stats, "drought_lvl", DROUGHT_LEVELS).fillna(
        0, ["n_sampled"]
    )


def compute_approx_box_stats(
    readings: DataFrame, measure: str = "area_pct", sketch_size: int = 16_384
) -> DataFrame:
    """Compute statistics over all rows without sorting, using a KLL sketch per level for quartiles.

    With the default sketch size, the rank error is below 0.02% with 99% confidence. The count is
    exact, as are the whiskers and outliers relative to the estimated quartiles.
    """
    # Filter explicitly: the join would infer this filter for one pass only, preventing shuffle reuse.
    values = _select_values(readings, measure).filter(isnotnull("drought_lvl"))
    sketch = kll_merge_agg_double("sketch", sketch_size)
    estimates = kll_sketch_get_quantile_double(sketch, lit(list(QUARTILES.values())))
    quartiles = (
        values.groupBy("drought_lvl", sketch_group())
        .agg(kll_sketch_agg_double("value", sketch_size).alias("sketch"))
        .filter(kll_sketch_get_n_double("sketch") > 0)
        .groupBy("drought_lvl")
        .agg(*(estimates[index].alias(name) for index, name in enumerate(QUARTILES)))
    )
    return _with_whiskers(values.withColumn("frequency", lit(1)), quartiles)


def _select_values(readings: DataFrame, measure: str) -> DataFrame:
    value = col(measure)
    return readings.filter(at_levels() & value.isNotNull()).select(
        "drought_lvl", value.alias("value")
    )


def _count_frequencies(readings: DataFrame, measure: str) -> DataFrame:
    values = _select_values(readings, measure)
    return values.groupBy("drought_lvl", "value").agg(count("*").alias("frequency"))


def _compute_exact_quartiles(frequencies: DataFrame) -> DataFrame:
    """Compute exact quartiles from the sorted partitions of the frequency table.

    The partition totals determine each partition's rank range. Individual values are ranked only
    in partitions that contain a rank adjacent to a quartile, at most six per level.
    """
    level_window = Window.partitionBy("drought_lvl")
    partition_stats = (
        frequencies.groupBy("drought_lvl", SLICE)
        .agg(F.sum("frequency").alias("size"))
        .withColumn("n", F.sum("size").over(level_window))
        .withColumn(
            "start", F.sum("size").over(level_window.orderBy(SLICE)) - col("size")
        )
    )
    quartile_ranks = {
        name: (col("n") - 1) * quantile for name, quantile in QUARTILES.items()
    }
    rank_conditions = (
        _contains_adjacent_rank(rank, "start", "size")
        for rank in quartile_ranks.values()
    )
    target_partitions = partition_stats.filter(reduce(operator.or_, rank_conditions))

    cumulative_count = F.sum("frequency").over(
        Window.partitionBy("drought_lvl", SLICE).orderBy("value")
    )
    ranked = frequencies.join(
        broadcast(target_partitions), ["drought_lvl", SLICE]
    ).withColumn("first_rank", col("start") + cumulative_count - col("frequency"))

    def interpolate(rank: Column) -> Column:
        adjacent_value = when(
            _contains_adjacent_rank(rank, "first_rank", "frequency"), col("value")
        )
        lower = F.min(adjacent_value)
        upper = F.max(adjacent_value)
        interpolated = lower + F.max(rank - floor(rank)) * (upper - lower)
        return when(lower == upper, lower).otherwise(interpolated)

    return ranked.groupBy("drought_lvl").agg(
        *(interpolate(rank).alias(name) for name, rank in quartile_ranks.items())
    )


def _contains_adjacent_rank(
    rank: Column, start_column: str, size_column: str
) -> Column:
    """Check whether a range of ranks contains the floor or ceiling of ``rank``."""
    return (col(start_column) - 1 < rank) & (
        rank < col(start_column) + col(size_column)
    )


def _with_whiskers(frequencies: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Broadcast the quartiles (at most five rows) and add the count, whiskers and outlier count."""
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = quartiles.withColumns(
        {
            "low": round_for_comparison(col("q1") - fence_offset),
            "high": round_for_comparison(col("q3") + fence_offset),
        }
    )
    is_inlier = col("value").between(col("low"), col("high"))
    return (
        frequencies.join(broadcast(fences), "drought_lvl")
        .groupBy("drought_lvl")
        .agg(
            F.sum("frequency").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("frequency"))).alias("n_outliers"),
        )
    )
