"""Jobs that compute distribution statistics and correlations for the measures."""

from pyspark.sql import DataFrame, SparkSession

from dryspell.operators import correlation, distribution
from dryspell.plans.readings import read_cleaned, sample_drought_rows


def correlation_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between affected area and affected population at each level."""
    return correlation.correlate_by_level(read_cleaned(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the four measures across all levels."""
    return correlation.matrix(read_cleaned(spark, data_dir))


def level_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for the affected area at each drought level."""
    return distribution.compute_box_stats(read_cleaned(spark, data_dir))


def sampled_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box plot statistics for the affected area from a 10% sample."""
    return distribution.sample_box_stats(sample_drought_rows(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute affected-area box plot statistics over all rows, using approximate quartiles."""
    return distribution.compute_approx_box_stats(read_cleaned(spark, data_dir))
