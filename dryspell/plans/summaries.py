"""Jobs that aggregate the mean area in drought by week, level, state and period."""

from pyspark.sql import DataFrame, SparkSession

from dryspell.operators import exploration, periods
from dryspell.operators.combining import union_with_source
from dryspell.plans.readings import read_cleaned
from dryspell.schema import ROW_KEY
from dryspell.sources.outputs import OutputFolder


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean area in drought at seven grains in a single pass over the cleaned rows.

    Writes each section as a table under ``exploration`` and returns their union.
    """
    sections = exploration.build_report_sections(read_cleaned(spark, data_dir))
    written_tables = (
        OutputFolder(spark, output_dir).subfolder("exploration").write_all(sections)
    )
    return union_with_source(written_tables, "section").select(
        "section", *ROW_KEY, "mean_area_pct", "mean_pop_pct"
    )


def national_weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly mean area in drought across all states."""
    return exploration.weekly_mean(read_cleaned(spark, data_dir))


def national_weighted_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly national area and population shares per level, weighting states by size."""
    return exploration.weighted_shares(read_cleaned(spark, data_dir))


def stacked_level_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stacked area chart bands from the weekly level means, mildest level first."""
    return exploration.stacked_bands(read_cleaned(spark, data_dir))


def weekly_level_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the weekly means to one column per drought level."""
    return exploration.weekly_level_matrix(read_cleaned(spark, data_dir))


def area_vs_population_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean area share with the mean population share at each level."""
    return exploration.level_means(read_cleaned(spark, data_dir))


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by their mean area in drought."""
    return exploration.state_ranking(read_cleaned(spark, data_dir))


def most_and_least_affected_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five states by mean area in drought."""
    return exploration.extreme_states(read_cleaned(spark, data_dir))


def state_level_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each state's mean area by drought level, ranking the most affected states first."""
    return exploration.state_level_heatmap(read_cleaned(spark, data_dir))


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's mean area in drought through 2011 and after 2011."""
    return periods.means(read_cleaned(spark, data_dir))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each state's mean area in drought between the two periods."""
    return periods.change(read_cleaned(spark, data_dir))


def largest_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states whose mean area in drought increased most between the periods."""
    return periods.largest_increases(read_cleaned(spark, data_dir))
