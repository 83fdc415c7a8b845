"""Jobs that clean the long table and then write, export, label or sample its rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dryspell.functions.levels import in_drought
from dryspell.operators import (
    cleaning,
    ordering,
    periods,
    sampling,
    severity,
    validation,
)
from dryspell.operators.combining import aggregate_in_partitions
from dryspell.schema import ROW_KEY
from dryspell.sources import tables
from dryspell.sources.outputs import OutputFolder
from dryspell.sources.yearly_table import YearlyTable

# Cleaning and aggregation hold four hash tables per task, each with up to one entry per row.
_ROWS_PER_SHARE = 300_000


def read_cleaned(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> DataFrame:
    """Return the cleaned long table as a lazy plan for downstream jobs, sorted if ``in_order``."""
    return cleaning.clean(tables.read_raw(spark, data_dir), in_order)


def read_aggregated(
    spark: SparkSession, data_dir: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Clean and aggregate the long table per partition. ``aggregate`` must group by state.

    Intended for jobs with one group per reading. Cleaning the whole table first would shuffle each
    reading's rows across partitions, leaving every task with nearly one group per input row.
    """
    raw = tables.read_raw(spark, data_dir)
    return aggregate_in_partitions(
        raw, "state_abb", lambda df: aggregate(cleaning.clean(df)), _ROWS_PER_SHARE
    )


def clean_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the long table and write the result.

    Writes and returns ``clean_readings``. Also writes the duplicate count to ``removed_rows``.
    If ``strict``, an invalid date fails the job before any existing output is overwritten.
    """
    raw = tables.read_raw(spark, data_dir)
    if strict:
        cleaning.require_valid_dates(raw)
    folder = OutputFolder(spark, output_dir)
    stored = folder.write("clean_readings", cleaning.clean(raw))
    folder.write("removed_rows", validation.removed_rows(raw, stored))
    return stored


def store_readings_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned rows partitioned by year, so downstream jobs can read individual years.

    Writes ``readings_by_year``, reads it back and returns a per-year summary.
    """
    readings = cleaning.with_year(read_cleaned(spark, data_dir))
    table = YearlyTable(
        OutputFolder(spark, output_dir), "readings_by_year", readings.schema
    )
    table.write(readings)
    return validation.year_summary(table.read())


def export_sorted_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned rows as CSV, globally sorted by date, state, level and measures.

    Reading the ``sorted_readings`` files in filename order yields rows ordered by ``position``.
    """
    numbered = ordering.add_row_numbers(
        read_cleaned(spark, data_dir, in_order=True), order=()
    )
    OutputFolder(spark, output_dir).write_numbered_csv("sorted_readings", numbered)
    return numbered


def preview_readings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` cleaned rows in a deterministic order, with nulls last."""
    preview = cleaning.preview(tables.read_raw(spark, data_dir), count)
    return preview.select("position", *ROW_KEY, "area_pct")


def weighted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the level weight and severity index contribution to each cleaned row."""
    return severity.with_weights(read_cleaned(spark, data_dir))


def drought_rows_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to drought rows with a non-null date, labelled as before or after the end of 2011."""
    return periods.split(read_cleaned(spark, data_dir))


def sample_drought_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform 10% sample of the cleaned drought rows for plotting."""
    drought_rows = cleaning.normalize(tables.read_raw(spark, data_dir)).filter(
        in_drought()
    )
    return cleaning.deduplicate(sampling.sample_rows(drought_rows))


def sample_readings_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of readings by key, keeping all rows of each sampled reading.

    A reading's membership in the sample is stable as the table grows.
    """
    normalized = cleaning.normalize(tables.read_raw(spark, data_dir))
    return cleaning.deduplicate(sampling.sample_whole_readings(normalized))
