"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from dryspell.operators import csv_lines
from dryspell.schema import LINES_SCHEMA
from dryspell.sources import tables
from dryspell.sources.outputs import OutputFolder
from dryspell.streaming.running import AVAILABLE_NOW, Pace, append_to_table, read_stream


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest incoming CSV lines and track per-file row counts across restarts.

    Appends to ``streamed_exports``: parsed rows to ``status=accepted`` and invalid lines to
    ``status=quarantined``, in a single commit. Returns the accepted and rejected counts per file.
    """
    validated_df = csv_lines.validate_lines(
        read_stream(spark, data_dir, tables.LINES, LINES_SCHEMA, pace)
    )
    folder = OutputFolder(spark, output_dir)
    output_df = append_to_table(
        validated_df, folder, "streamed_exports", pace, partition_by=["status"]
    )
    return csv_lines.count_outcomes(output_df, "file_name")
