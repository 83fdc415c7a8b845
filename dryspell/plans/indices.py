"""Jobs that compute the weighted severity index and the tables derived from it."""

from pyspark.sql import DataFrame, SparkSession

from dryspell.operators import cleaning, severity
from dryspell.operators.combining import union_tables
from dryspell.plans.readings import read_aggregated, read_cleaned
from dryspell.sources import tables
from dryspell.sources.outputs import OutputFolder


def severity_index_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the level-weighted drought area per state and calendar month."""
    return severity.monthly_index(read_cleaned(spark, data_dir))


def severity_index_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the level-weighted drought area per state and calendar year."""
    return severity.yearly_index(read_cleaned(spark, data_dir))


def severity_index_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity index and worst drought level for each weekly reading."""
    return read_aggregated(spark, data_dir, severity.weekly_index)


def severity_per_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the index per reading, so that periods with more readings don't score higher."""
    return severity.index_per_reading(read_cleaned(spark, data_dir))


def severity_map_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly frames of an animated severity map.

    Writes the frames to ``severity_map_frames`` in chronological order.
    """
    frames = severity.map_frames(read_cleaned(spark, data_dir))
    return OutputFolder(spark, output_dir).write("severity_map_frames", frames)


def severity_year_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the index into a state-by-year matrix for 2001 to 2021, most affected states first.

    Writes the matrix to ``severity_year_heatmap``.
    """
    matrix = severity.year_heatmap(read_cleaned(spark, data_dir))
    return OutputFolder(spark, output_dir).write("severity_year_heatmap", matrix)


def extend_year_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the index into a state-by-year matrix for all years in the readings or the feed.

    Writes the matrix to ``extended_year_heatmap`` and returns it unpivoted, one row per cell.
    """
    raw = union_tables(
        [tables.read_raw(spark, data_dir), tables.read_feed(spark, data_dir)]
    )
    matrix = severity.year_heatmap(cleaning.clean(raw), years=None)
    stored = OutputFolder(spark, output_dir).write("extended_year_heatmap", matrix)
    return severity.unpivot_heatmap(stored)


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute severity z-scores against each state's baseline for the calendar month."""
    return severity.seasonal_anomalies(read_cleaned(spark, data_dir))


def worst_states_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by severity index for each year."""
    return severity.worst_states_by_year(read_cleaned(spark, data_dir))


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state with mean drought area, change between periods and peak month."""
    return severity.build_scorecard(read_cleaned(spark, data_dir))


def severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each state's weekly index to show where drought is worsening."""
    return read_aggregated(spark, data_dir, severity.trend)


def drought_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's runs of consecutive weeks with severe drought (D2 or worse)."""
    return severity.find_drought_spells(
        cleaning.parse(tables.read_raw(spark, data_dir))
    )
