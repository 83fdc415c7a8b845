"""Pearson correlations. Nulls are excluded pairwise, and undefined correlations are null."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, stddev_pop, try_divide, when

from dryspell.functions.levels import at_levels
from dryspell.functions.records import explode_structs, make_struct
from dryspell.functions.values import all_not_null, clip, is_finite
from dryspell.operators.combining import fill_missing_keys
from dryspell.schema import DROUGHT_LEVELS, MEASURES


def correlate_by_level(
    readings: DataFrame, x: str = "area_pct", y: str = "pop_pct"
) -> DataFrame:
    """Compute the correlation of two measures per drought level, including levels with no rows."""
    n, r = _pearson(x, y)
    correlations = (
        readings.filter(at_levels())
        .groupBy("drought_lvl")
        .agg(n.alias("n"), r.alias("r"))
    )
    return fill_missing_keys(correlations, "drought_lvl", DROUGHT_LEVELS).fillna(
        0, ["n"]
    )


def matrix(table: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the correlation of every ordered column pair in a single pass. The diagonal is 1."""
    cells = [
        make_struct(col_a=name, col_b=name, n=count(name), r=1.0) for name in columns
    ]
    for a, b in combinations(columns, 2):
        n, r = _pearson(a, b)
        cells += [
            make_struct(col_a=a, col_b=b, n=n, r=r),
            make_struct(col_a=b, col_b=a, n=n, r=r),
        ]
    return table.agg(explode_structs(cells))


def _pearson(x_name: str, y_name: str) -> tuple[Column, Column]:
    """Return aggregate expressions for the count of non-null pairs and their correlation.

    The built-in ``corr`` fails on a constant column in ANSI mode. Constant columns are detected by
    comparing min and max, because merging partial variances can leave a nonzero rounding error.
    """
    both_not_null = all_not_null([x_name, y_name])
    x = when(both_not_null, col(x_name))
    y = when(both_not_null, col(y_name))
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    is_defined = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & is_finite(r)
    return count(x), when(is_defined, clip(r, -1.0, 1.0))
