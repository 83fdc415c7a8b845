"""Streaming jobs that consume the feed of weekly deliveries. Each returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from dryspell.functions.levels import at_levels
from dryspell.operators import cleaning, deliveries, exploration, severity, validation
from dryspell.schema import FEED_SCHEMA
from dryspell.sources import tables
from dryspell.sources.outputs import OutputFolder
from dryspell.sources.scratch import cached
from dryspell.sources.yearly_table import YearlyTable
from dryspell.streaming.repeats import deduplicate_stream
from dryspell.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    append_to_table,
    overwrite_table_per_batch,
    read_stream,
    run_stream,
)


def stream_clean_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Normalize and deduplicate incoming deliveries and append them to ``streamed_readings``."""
    readings_df = deduplicate_stream(
        cleaning.normalize(_read_feed(spark, data_dir, pace))
    )
    return append_to_table(
        readings_df, OutputFolder(spark, output_dir), "streamed_readings", pace
    )


def stream_severity_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the monthly severity index in ``streamed_severity``, including late-arriving data.

    Each micro-batch upserts new totals for the affected states and months only. Writing totals
    rather than increments makes the upsert idempotent.
    """
    table_name = "streamed_severity"
    folder = OutputFolder(spark, output_dir)
    readings_df = deduplicate_stream(
        cleaning.normalize(_read_feed(spark, data_dir, pace))
    )
    index_df = severity.monthly_index(readings_df).drop("month")
    table = YearlyTable(folder, table_name, index_df.schema)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(batch_df, ["state_abb", "year_month"])

    run_stream(
        index_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        table_name,
        pace,
    )
    return folder.read(table_name, index_df.schema).drop("year")


def stream_weekly_level_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the weekly mean area and population percentages per level in ``streamed_means``."""
    readings_df = deduplicate_stream(
        cleaning.normalize(_read_feed(spark, data_dir, pace)).filter(at_levels())
    )
    means_df = exploration.weekly_level_means(readings_df)
    return overwrite_table_per_batch(
        means_df, OutputFolder(spark, output_dir), "streamed_means", pace
    )


def stream_validation_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of invalid and late records per arrival date in ``daily_faults``."""
    # Rows that share a record_id are identical, so full-row deduplication leaves one per record.
    flagged_df = deduplicate_stream(
        validation.flag_quality_issues(_read_feed(spark, data_dir, pace))
    )
    counts_df = validation.count_issues_per_day(flagged_df)
    return overwrite_table_per_batch(
        counts_df, OutputFolder(spark, output_dir), "daily_faults", pace
    )


def stream_current_severity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the severity index of each state's latest reading in ``current_severity``.

    Only each state's latest delivery is retained between micro-batches, so memory usage stays
    bounded. The retained rows alternate between two tables: each batch reads one and writes the
    other, which leaves its input intact for a retry.
    """
    table_name = "current_severity"
    folder = OutputFolder(spark, output_dir)
    readings_df = cleaning.normalize(
        _read_feed(spark, data_dir, pace), keep=["received_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            batch_df = batch_df.unionByName(
                folder.read(f"newest_rows_{(batch_id - 1) % 2}", readings_df.schema)
            )
        latest_df = folder.write(
            f"newest_rows_{batch_id % 2}", deliveries.get_latest_rows(batch_df)
        )
        folder.write(table_name, deliveries.compute_index_per_delivery(latest_df))

    run_stream(
        readings_df.writeStream.foreachBatch(process_batch), folder, table_name, pace
    )
    return folder.read(
        table_name, deliveries.compute_index_per_delivery(readings_df).schema
    )


def _read_feed(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return read_stream(spark, data_dir, tables.FEED, FEED_SCHEMA, pace)
