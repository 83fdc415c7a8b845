"""The weighted severity index by week, month and year, and the tables derived from it.

The index is a sum over rows, not a mean over weeks. A month with five readings can score 25, and
conflicting rows for the same date, state and level all contribute. Use ``index_per_reading`` for
the mean.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    count_if,
    datediff,
    dayofmonth,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    month,
    regr_slope,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from dryspell.functions.dates import (
    AFTER,
    BEFORE,
    DAYS_PER_WEEK,
    month_label,
    month_of,
    period_label,
)
from dryspell.functions.levels import (
    at_levels,
    in_drought,
    level_for_weight,
    level_weight,
    severity_index,
    weighted_area,
)
from dryspell.functions.records import explode_structs, make_struct
from dryspell.functions.values import all_not_null, clip, round_for_comparison, bit_mask
from dryspell.operators.combining import create_small_table
from dryspell.operators.ordering import (
    state_ranking_order,
    add_row_numbers,
    get_top_rows,
)
from dryspell.schema import LEVEL_WEIGHTS, LEVELS, READING_KEY, SPLIT_YEAR, STUDY_YEARS
from dryspell.sources.scratch import materialize

_DAYS_PER_DECADE = 3652.425

# Standard deviations below this threshold are floating-point noise.
_MIN_STDDEV = 1e-6


def with_weights(
    readings: DataFrame, weights: Mapping[str, float] = LEVEL_WEIGHTS
) -> DataFrame:
    """Add each row's ``weight`` and ``contribution`` to the index; null for an unknown level."""
    return readings.withColumns(
        {"weight": level_weight(weights), "contribution": weighted_area(weights) / 100}
    )


def weekly_index(readings: DataFrame) -> DataFrame:
    """Compute the index and the worst level with positive area, per state and non-null date."""
    max_weight = F.max(when(col("area_pct") > 0, level_weight()))
    return (
        _drop_null_dates(readings)
        .groupBy("state_abb", "map_date")
        .agg(
            severity_index().alias("severity_index"),
            level_for_weight(max_weight).alias("worst_level"),
        )
    )


def monthly_index(readings: DataFrame) -> DataFrame:
    """Compute the index per state and calendar month. Null states and dates get separate groups."""
    return (
        readings.groupBy("state_abb", month_of("map_date").alias("month"))
        .agg(severity_index().alias("severity_index"))
        .select(
            "state_abb",
            F.year("month").alias("year"),
            month("month").alias("month"),
            month_label("month").alias("year_month"),
            "severity_index",
        )
    )


def yearly_index(readings: DataFrame) -> DataFrame:
    """Compute the index per state and calendar year. Null states and dates get separate groups."""
    return readings.groupBy("state_abb", F.year("map_date").alias("year")).agg(
        severity_index().alias("severity_index")
    )


def index_per_reading(readings: DataFrame) -> DataFrame:
    """Divide each state's monthly and yearly index by its distinct date count in the period."""
    monthly_totals = _monthly_index_with_date_counts(readings)
    periods = explode_structs(
        [
            make_struct(grain="month", period=month_label("month")),
            make_struct(grain="year", period=F.year("month").cast("string")),
        ]
    )
    return (
        monthly_totals.select("state_abb", periods, "n_dates", "index")
        .groupBy("state_abb", "grain", "period")
        .agg(
            F.sum("n_dates").alias("n_dates"),
            (F.sum("index") / F.sum("n_dates")).alias("mean_severity"),
        )
    )


def seasonal_anomalies(readings: DataFrame) -> DataFrame:
    """Compare each non-null state's monthly index per reading with its calendar-month baseline.

    ``normal`` and ``deviation`` are the mean and sample standard deviation over all ``n_years``
    with data for that state and month. ``z`` is the z-score, or null if there is no variance. Each
    window partition holds one row per year.
    """
    valid_readings = readings.filter(
        isnotnull("state_abb") & weighted_area().isNotNull()
    )
    value = col("mean_severity")
    month_window = Window.partitionBy("state_abb", "month")
    stddev = stddev_samp(value).over(month_window)
    return (
        _monthly_index_with_date_counts(valid_readings)
        .select(
            "state_abb",
            F.year("month").alias("year"),
            month("month").alias("month"),
            (col("index") / col("n_dates")).alias("mean_severity"),
        )
        .withColumns(
            {
                "n_years": F.count("*").over(month_window),
                "normal": avg(value).over(month_window),
                "deviation": when(stddev < _MIN_STDDEV, 0.0).otherwise(stddev),
            }
        )
        .withColumn("z", try_divide(value - col("normal"), "deviation"))
    )


def map_frames(readings: DataFrame) -> DataFrame:
    """Build animated map frames from the monthly index, in chronological order.

    ``frame_no`` numbers the months present, oldest first. ``scale_value`` is the index clipped to
    the legend's range of 0 to 5, and ``band`` is the legend's level at or below it.
    """
    index_df = materialize(
        monthly_index(_drop_null_dates(readings)).drop("year", "month")
    )
    # Safe to collect: the size depends on the number of months, not the row count.
    labels = sorted(
        label for (label,) in index_df.select("year_month").distinct().collect()
    )
    frames = create_small_table(
        readings.sparkSession,
        (
            {"frame_no": frame_no, "year_month": label}
            for frame_no, label in enumerate(labels, 1)
        ),
        "frame_no int, year_month string",
    )
    scale_value = clip(col("severity_index"), 0.0, float(max(LEVEL_WEIGHTS.values())))
    sorted_df = index_df.join(broadcast(frames), "year_month").orderBy(
        "frame_no", "state_abb"
    )
    return sorted_df.select(
        "frame_no",
        "year_month",
        "state_abb",
        "severity_index",
        scale_value.alias("scale_value"),
        level_for_weight(floor(round_for_comparison(scale_value))).alias("band"),
    )


def year_heatmap(
    readings: DataFrame, years: Sequence[int] | None = STUDY_YEARS
) -> DataFrame:
    """Pivot the yearly index to one column per year, ranked by the mean over the years present.

    If ``years`` is None, every year in the readings gets a column. The column count is bounded by
    the date range.
    """
    if years is None:
        index_df = materialize(yearly_index(_drop_null_dates(readings)))
        years = sorted(year for (year,) in index_df.select("year").distinct().collect())
    else:
        index_df = yearly_index(readings.filter(F.year("map_date").isin(*years)))
    year_columns = (
        F.max(when(col("year") == year, col("severity_index"))).alias(f"y{year}")
        for year in years
    )
    matrix = index_df.groupBy("state_abb").agg(
        *year_columns, avg("severity_index").alias("row_mean")
    )
    return add_row_numbers(matrix, state_ranking_order("row_mean"))


def unpivot_heatmap(matrix: DataFrame) -> DataFrame:
    """Unpivot a ``year_heatmap`` to one row per state and ``year``, keeping null values."""
    year_columns = matrix.drop("position", "state_abb", "row_mean").columns
    cells = array(
        *(
            make_struct(year=int(name[1:]), severity_index=col(name))
            for name in year_columns
        )
    )
    typed_cells = cells.cast("array<struct<year int, severity_index double>>")
    return matrix.select("position", "state_abb", inline(typed_cells), "row_mean")


def worst_states_by_year(readings: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` non-null states with the highest index in each year."""
    index_df = yearly_index(readings.filter(all_not_null(READING_KEY))).filter(
        col("severity_index").isNotNull()
    )
    top_states = get_top_rows(
        index_df, state_ranking_order("severity_index"), count, within=["year"]
    )
    return top_states.select("year", "position", "state_abb", "severity_index")


def build_scorecard(readings: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Compute the mean area in drought, change between periods and peak month per non-null state.

    All three are rolled up from one table of monthly sums, so no join is needed.
    """
    drought_area = when(in_drought(), col("area_pct"))
    monthly_totals = (
        readings.filter(col("state_abb").isNotNull())
        .groupBy("state_abb", month_of("map_date").alias("month"))
        .agg(
            F.sum(drought_area).alias("area_sum"),
            F.count(drought_area).alias("area_count"),
            severity_index().alias("index"),
        )
    )

    def mean_area(condition: Column) -> Column:
        area_sum, area_count = (
            when(condition, col(name)) for name in ("area_sum", "area_count")
        )
        return try_divide(F.sum(area_sum), F.sum(area_count))

    period = period_label("month", split_year)
    earliest_month_tiebreaker = -unix_date("month")
    candidate = struct(
        round_for_comparison("index"), earliest_month_tiebreaker, "month", "index"
    )
    peak = F.max(when(all_not_null(["month", "index"]), candidate))
    return monthly_totals.groupBy("state_abb").agg(
        mean_area(lit(True)).alias("mean_area_pct"),
        (mean_area(period == AFTER) - mean_area(period == BEFORE)).alias("change"),
        month_label(peak["month"]).alias("peak_month"),
        peak["index"].alias("peak_index"),
    )


def trend(readings: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each non-null state's weekly index, in points per decade.

    Unlike the period comparison, this needs no split year. The slope is null for a single reading.
    """
    decades = unix_date("map_date") / _DAYS_PER_DECADE
    return (
        weekly_index(readings)
        .filter(all_not_null(["state_abb", "severity_index"]))
        .groupBy("state_abb")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("map_date").alias("first_date"),
            F.max("map_date").alias("last_date"),
            avg("severity_index").alias("mean_severity"),
            regr_slope("severity_index", decades).alias("change_per_decade"),
        )
    )


def find_drought_spells(df: DataFrame, min_level: str = "D2") -> DataFrame:
    """Find runs of consecutive weeks in which a non-null state has area at ``min_level`` or worse.

    A run ends at a missing week or a week with no such area. Duplicates do not affect the result.
    Each window partition holds one state's distinct dates, so it is bounded by the date range.
    """
    state_window = Window.partitionBy("state_abb").orderBy("map_date")
    follows_gap = (
        datediff("map_date", lag("map_date").over(state_window)) > DAYS_PER_WEEK
    )
    is_severe = at_levels(LEVELS[LEVELS.index(min_level) :]) & (col("area_pct") > 0)
    return (
        df.filter(is_severe & all_not_null(READING_KEY))
        .groupBy(*READING_KEY)
        .agg(F.max(level_weight()).alias("weight"))
        .withColumn("spell_no", count_if(follows_gap).over(state_window) + 1)
        .groupBy("state_abb", "spell_no")
        .agg(
            F.min("map_date").alias("first_date"),
            F.max("map_date").alias("last_date"),
            F.count("*").alias("n_readings"),
            level_for_weight(F.max("weight")).alias("worst_level"),
        )
    )


def _monthly_index_with_date_counts(readings: DataFrame) -> DataFrame:
    """Compute the ``index`` and distinct date count, ``n_dates``, per state and ``month``.

    Distinct days are tracked in an integer bitmask to avoid an extra shuffle by date.
    """
    day_bit = bit_mask(dayofmonth("map_date"))
    return (
        _drop_null_dates(readings)
        .groupBy("state_abb", month_of("map_date").alias("month"))
        .agg(
            bit_count(bit_or(day_bit)).alias("n_dates"), severity_index().alias("index")
        )
    )


def _drop_null_dates(readings: DataFrame) -> DataFrame:
    return readings.filter(col("map_date").isNotNull())
