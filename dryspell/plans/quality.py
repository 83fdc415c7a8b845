"""Data quality jobs that validate the long table and reconcile it with its companion tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dryspell.operators import cleaning, reconciliation, validation
from dryspell.plans.loading import load_sources
from dryspell.plans.readings import read_aggregated, read_cleaned
from dryspell.sources import tables
from dryspell.sources.outputs import OutputFolder


def validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks before and after cleaning and return a one-row summary.

    Writes ``summary``, ``column_types``, ``null_counts``, ``measure_ranges`` and
    ``distinct_values`` under ``validation``.
    """
    raw = tables.read_raw(spark, data_dir)
    reports = validation.run_quality_checks(raw, cleaning.clean(raw))
    return (
        OutputFolder(spark, output_dir)
        .subfolder("validation")
        .write_all(reports)["summary"]
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each analysed column, treating invalid dates as null."""
    return validation.null_counts(cleaning.parse(tables.read_raw(spark, data_dir)))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the four raw measures to expose invalid values."""
    return validation.describe(tables.read_raw(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows per level and per state to detect inconsistent spellings."""
    return validation.distinct_values(read_cleaned(spark, data_dir))


def incomplete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that don't consist of exactly one row for each of the six levels."""
    return read_aggregated(spark, data_dir, validation.incomplete_readings)


def unbalanced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complete readings whose percentages don't sum to 100; the index assumes they do."""
    return read_aggregated(spark, data_dir, validation.unbalanced_readings)


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting rows after cleaning, which every index double-counts."""
    return read_aggregated(spark, data_dir, validation.conflicting_readings)


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative measures and percentages above 100 per state."""
    return validation.count_out_of_range(tables.read_raw(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's missing weeks, which lower its summed index."""
    return validation.find_reporting_gaps(tables.read_raw(spark, data_dir))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reading, state and date counts per source table as a quick sanity check."""
    companions = tables.read_companions(spark, data_dir)
    sources = {
        tables.COMPANIONS[measure]: table for measure, table in companions.items()
    }
    return reconciliation.estimate_key_counts(
        {tables.READINGS: tables.read_raw(spark, data_dir), **sources}
    )


def reconcile_csv_sources(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the five CSV files and reconcile companion row counts. Mismatches don't fail the job.

    ``files`` overrides paths by table name. Writes the long file's records to ``raw_readings``,
    quarantining malformed ones, and their counts to ``record_counts``. Also writes and returns
    ``companion_counts``.
    """
    folder = OutputFolder(spark, output_dir)
    return folder.write_all(load_sources(folder, csv_dir, files).reports())[
        "companion_counts"
    ]


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (date, state) key mismatches between each companion table and the long table."""
    return reconciliation.compare_keys(
        tables.read_raw(spark, data_dir), tables.read_companions(spark, data_dir)
    )


def reconcile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find value mismatches between each companion table and the long table."""
    return reconciliation.compare_values(
        tables.read_raw(spark, data_dir), tables.read_companions(spark, data_dir)
    )


def companions_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the companion tables to rebuild the long table when it is missing or unreliable."""
    return reconciliation.to_long(tables.read_companions(spark, data_dir))
