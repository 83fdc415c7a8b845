"""Compare the years up to a split year with the years after it. Both periods are open-ended."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, lit, when

from dryspell.functions.dates import AFTER, BEFORE, period_label
from dryspell.functions.levels import at_levels, in_drought
from dryspell.functions.values import round_for_comparison
from dryspell.operators.ordering import state_ranking_order, get_top_rows
from dryspell.schema import SPLIT_YEAR


def split(readings: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Filter to drought rows with a non-null date, and add ``period`` and ``known_level``."""
    return readings.filter(in_drought() & col("map_date").isNotNull()).withColumns(
        {"period": period_label("map_date", split_year), "known_level": at_levels()}
    )


def means(readings: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Compute the row count and mean area in drought for each state and period with data."""
    return (
        split(readings, split_year)
        .groupBy("state_abb", "period")
        .agg(F.count("*").alias("n_rows"), avg("area_pct").alias("mean_area_pct"))
    )


def change(readings: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Compute ``mean_after - mean_before`` for each non-null state with rows in both periods.

    Equivalent to an inner join of the two periods' means, but computed in one aggregation.
    ``increased`` is false when the change is zero or null.
    """
    is_before, is_after = (col("period") == period for period in (BEFORE, AFTER))
    difference = col("mean_after") - col("mean_before")
    return (
        split(readings, split_year)
        .filter(col("state_abb").isNotNull())
        .groupBy("state_abb")
        .agg(
            avg(when(is_before, col("area_pct"))).alias("mean_before"),
            avg(when(is_after, col("area_pct"))).alias("mean_after"),
            (bool_or(is_before) & bool_or(is_after)).alias("in_both"),
        )
        .filter(col("in_both"))
        .select(
            "state_abb",
            "mean_before",
            "mean_after",
            difference.alias("change"),
            coalesce(round_for_comparison(difference) > 0, lit(False)).alias(
                "increased"
            ),
        )
    )


def largest_increases(
    readings: DataFrame, count: int = 10, split_year: int = SPLIT_YEAR
) -> DataFrame:
    """Return the states with the highest non-null change, even if it is negative."""
    changes = (
        change(readings, split_year).filter(col("change").isNotNull()).drop("increased")
    )
    return get_top_rows(changes, state_ranking_order("change"), count)
