"""Group aggregates and prefix sums for heavily skewed data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, struct, when

from dryspell.functions.records import make_struct
from dryspell.operators.ordering import SLICE, sort_into_partitions

MAX_HOT_GROUPS = 10_000

# Groups up to this size are too small to cause skew.
_SMALL_GROUP_SIZE = 64


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    spread_by: Sequence[str],
    max_hot_groups: int = MAX_HOT_GROUPS,
) -> DataFrame:
    """Add fixed-size group aggregates to each row, as a skew-resistant window aggregation.

    A first pass uses partial aggregation to compute results for the ``max_hot_groups`` largest
    groups. These results are broadcast, and the groups' rows are salted by the ``spread_by``
    columns. The remaining groups, each holding at most ``1 / max_hot_groups`` of the rows, are
    aggregated over a window. ``df`` is scanned twice.
    """
    keyed = df.withColumn("_key", struct(*keys))
    hot_groups = (
        df.groupBy(*keys)
        .agg(count("*").alias("_size"), make_struct(**aggs).alias("_hot"))
        .filter(col("_size") > _SMALL_GROUP_SIZE)
        .orderBy(desc("_size"), *keys)
        .limit(max_hot_groups)
        .select(struct(*keys).alias("_key"), "_hot")
    )
    is_hot = col("_hot").isNotNull()
    salted = keyed.join(broadcast(hot_groups), "_key", "left").select(
        *df.columns, "_hot", when(is_hot, F.hash(*spread_by)).alias("_pile")
    )
    window = Window.partitionBy(*keys, "_pile")
    agg_columns = (
        when(is_hot, col("_hot")[name]).otherwise(agg.over(window)).alias(name)
        for name, agg in aggs.items()
    )
    return salted.select(*df.columns, *agg_columns)


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add exclusive prefix sums of integer expressions within each group.

    Rows are globally sorted into range partitions. Each partition computes local prefix sums and
    adds the totals of the preceding partitions, so a group can span any number of tasks.
    """
    group_key = struct(lit(0).alias("_all"), *within)
    sorted_df = sort_into_partitions(df, [*within, *order_by]).withColumn(
        "_group", group_key
    )

    def prefix_sum(value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    offsets = (
        sorted_df.groupBy("_group", SLICE)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .withColumns(
            {name: prefix_sum(col(name), ["_group"], [SLICE]) for name in sums}
        )
    )
    sum_columns = (
        (col(name) + prefix_sum(value, ["_group", SLICE], order_by)).alias(name)
        for name, value in sums.items()
    )
    return sorted_df.join(offsets.hint("merge"), ["_group", SLICE]).select(
        *df.columns, *sum_columns
    )
