"""Mean area in drought by week, level, state and period.

All means are unweighted row averages: levels aren't summed first and states aren't weighted by
size. Zeros are included and nulls are ignored. Tables with a column or band per level use exactly
D0 to D4. The others use every level except ``None``, so they include misspelt levels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    explode,
    grouping,
    isnotnull,
    lit,
    try_divide,
    when,
)

from dryspell.functions.dates import AFTER, BEFORE, period_label
from dryspell.functions.levels import (
    at_levels,
    in_drought,
    level_weight,
    mean_area_per_level,
)
from dryspell.functions.values import round_for_comparison, sum_columns
from dryspell.operators.ordering import (
    state_ranking_order,
    add_row_numbers,
    get_top_rows,
)
from dryspell.schema import (
    DROUGHT_COLUMNS,
    DROUGHT_LEVELS,
    LEVELS,
    PERCENT_MEASURES,
    SPLIT_YEAR,
)
from dryspell.sources.scratch import materialize


def weekly_mean(readings: DataFrame) -> DataFrame:
    """Compute the national mean area in drought per date."""
    return readings.filter(in_drought()).groupBy("map_date").agg(_mean("area_pct"))


def weekly_level_means(readings: DataFrame) -> DataFrame:
    """Compute the row count and mean area and population percentages per date and drought level."""
    return (
        readings.filter(at_levels())
        .groupBy("map_date", "drought_lvl")
        .agg(F.count("*").alias("n_rows"), *map(_mean, PERCENT_MEASURES))
    )


def weekly_level_matrix(readings: DataFrame) -> DataFrame:
    """Compute the mean area per date, pivoted to one column per drought level."""
    return readings.filter(at_levels()).groupBy("map_date").agg(*mean_area_per_level())


def stacked_bands(readings: DataFrame) -> DataFrame:
    """Convert the weekly level means to stacked area chart bands, mildest level first."""
    severity_window = Window.partitionBy("map_date").orderBy(level_weight())
    offset = F.sum("mean_area_pct").over(
        severity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        weekly_level_means(readings)
        .select("map_date", "drought_lvl", "mean_area_pct")
        .withColumn("band_low", coalesce(offset, lit(0.0)))
        .withColumn("band_high", sum_columns([col("band_low"), col("mean_area_pct")]))
    )


def weighted_shares(readings: DataFrame) -> DataFrame:
    """Compute national area and population totals and shares per date and level.

    Includes the ``None`` level. Unlike the unweighted means, these shares give larger states more
    weight. Negative totals represent unknown values and are ignored.
    """
    share_names = {"area_total": "area_share_pct", "pop_total": "pop_share_pct"}
    sums = (F.sum(when(col(name) >= 0, col(name))).alias(name) for name in share_names)
    date_window = Window.partitionBy("map_date")
    shares = {
        share_name: 100 * try_divide(name, F.sum(name).over(date_window))
        for name, share_name in share_names.items()
    }
    return (
        readings.filter(at_levels(LEVELS) & isnotnull("map_date"))
        .groupBy("map_date", "drought_lvl")
        .agg(*sums)
        .withColumns(shares)
    )


def level_means(readings: DataFrame) -> DataFrame:
    """Compute the mean area and population percentages per level."""
    return (
        readings.filter(in_drought())
        .groupBy("drought_lvl")
        .agg(*map(_mean, PERCENT_MEASURES))
    )


def state_means(readings: DataFrame) -> DataFrame:
    """Compute each state's mean area in drought across all dates."""
    return readings.filter(in_drought()).groupBy("state_abb").agg(_mean("area_pct"))


def state_ranking(readings: DataFrame) -> DataFrame:
    """Rank all states by mean area in drought, descending."""
    return add_row_numbers(state_means(readings), state_ranking_order("mean_area_pct"))


def extreme_states(readings: DataFrame, count: int = 5) -> DataFrame:
    """Return the states with the highest (side ``most``) and lowest (side ``least``) means."""
    mean = round_for_comparison("mean_area_pct")
    order = [
        when(col("side") == "most", mean).desc(),
        mean,
        asc_nulls_first("state_abb"),
    ]
    candidates = (
        state_means(readings)
        .filter(isnotnull("mean_area_pct"))
        .withColumn("side", explode(lit(["most", "least"])))
    )
    extremes = get_top_rows(candidates, order, count, within=["side"])
    return extremes.select("side", "position", "state_abb", "mean_area_pct")


def state_level_matrix(
    readings: DataFrame, levels: Sequence[str] = DROUGHT_LEVELS
) -> DataFrame:
    """Pivot each state's mean area to one column per level. Missing values are null, not 0."""
    return (
        readings.filter(in_drought())
        .groupBy("state_abb")
        .agg(*mean_area_per_level(levels))
    )


def state_level_heatmap(readings: DataFrame) -> DataFrame:
    """Build the state-by-level matrix, ranked by descending row total."""
    return rank_by_row_total(state_level_matrix(readings))


def rank_by_row_total(matrix: DataFrame) -> DataFrame:
    """Add ``row_total`` to an existing ``state_level_matrix`` and rank by it, descending."""
    total = sum_columns(map(col, DROUGHT_COLUMNS))
    return add_row_numbers(
        matrix.withColumn("row_total", total), state_ranking_order("row_total")
    )


def build_report_sections(
    readings: DataFrame, split_year: int = SPLIT_YEAR
) -> dict[str, DataFrame]:
    """Build the seven exploration report tables, keyed by name, in one scan of the readings.

    Sums and counts are pre-aggregated at two grains: by date and level, and by state, level and
    period. Each section is a rollup of one of them.
    """
    totals = materialize(
        readings.filter(in_drought())
        .withColumn("period", period_label("map_date", split_year))
        .groupingSets(
            [("map_date", "drought_lvl"), ("state_abb", "drought_lvl", "period")],
            *("map_date", "state_abb", "drought_lvl", "period"),
        )
        .agg(
            (grouping("map_date") == 0).alias("by_date"),
            *(F.sum(measure).alias(f"sum_{measure}") for measure in PERCENT_MEASURES),
            *(
                F.count(measure).alias(f"count_{measure}")
                for measure in PERCENT_MEASURES
            ),
        )
    )
    by_date = totals.filter(col("by_date"))
    by_state = totals.filter(~col("by_date"))
    return {
        "week": _roll_up(by_date, ["map_date"]),
        "week_level": _roll_up(
            by_date.filter(at_levels()), ["map_date", "drought_lvl"]
        ),
        "state": _roll_up(by_state, ["state_abb"]),
        "level": _roll_up(by_date, ["drought_lvl"], PERCENT_MEASURES),
        "state_level": _roll_up(by_state, ["state_abb", "drought_lvl"]),
        "state_before": _roll_up(
            by_state.filter(col("period") == BEFORE), ["state_abb"]
        ),
        "state_after": _roll_up(by_state.filter(col("period") == AFTER), ["state_abb"]),
    }


def _mean(measure: str) -> Column:
    return avg(measure).alias(f"mean_{measure}")


def _roll_up(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("area_pct",)
) -> DataFrame:
    means = (
        try_divide(F.sum(f"sum_{measure}"), F.sum(f"count_{measure}")).alias(
            f"mean_{measure}"
        )
        for measure in measures
    )
    return totals.groupBy(*keys).agg(*means)
