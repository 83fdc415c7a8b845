"""Jobs that ingest CSV exports of the long table, line by line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from dryspell.operators import cleaning, csv_lines, csv_records, severity
from dryspell.operators.combining import union_tables
from dryspell.sources import csv_files, tables
from dryspell.sources.outputs import OutputFolder
from dryspell.sources.scratch import materialize


def import_csv_exports(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a folder of CSV exports into the table of numbered lines used by downstream jobs.

    Writes ``drought_lines.parquet``, so the output folder can serve as their input.
    """
    numbered = csv_lines.with_line_numbers(csv_files.read_text_lines(spark, export_dir))
    lines = numbered.select(csv_files.file_name(), "line_no", "line_text")
    return OutputFolder(spark, output_dir).write(f"{tables.LINES}.parquet", lines)


def load_csv_deliveries(
    spark: SparkSession, paths: str | Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Load deliveries of arbitrarily named CSV files and reconcile their record counts.

    ``paths`` are files or folders. Files in a delivery share a filename prefix up to the first
    underscore. A file with the long table's ten columns, in any order, is loaded line by line into
    ``loaded_records``, partitioned into ``status=accepted`` and ``status=quarantined``. Any other
    file is treated as a companion, and its lines are only counted. Writes and returns
    ``file_report``: total and rejected record counts per file, and whether each companion has one
    record per date and state.
    """
    folder = OutputFolder(spark, output_dir)
    lines = csv_files.read_text_lines(spark, paths)
    headers = materialize(csv_records.find_headers(lines))
    is_long = csv_records.is_long_file()
    validated = csv_lines.validate_records(
        csv_records.get_data_lines(lines, headers.filter(is_long))
    )
    stored = folder.write("loaded_records", validated, partition_by=["status"])
    companions = csv_records.get_data_lines(lines, headers.filter(~is_long))
    record_counts = (
        union_tables([stored.select("file", "status"), companions.select("file")])
        .groupBy("file")
        .agg(
            count("*").alias("n_records"),
            count_if(col("status") == csv_lines.QUARANTINED).alias("n_rejected"),
        )
    )
    files = csv_files.list_files(spark, paths).select("file", csv_files.file_name())
    report = csv_records.reconcile_file_counts(
        files.join(headers, "file", "left"),
        record_counts,
        csv_lines.get_accepted_rows(stored),
    )
    return folder.write("file_report", report)


def ingest_csv_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse lines that match the schema into typed columns and quarantine the rest.

    Writes ``loaded_exports`` in a single pass: typed rows to ``status=accepted``, and malformed
    lines with their source file and text to ``status=quarantined``. Returns the accepted rows.
    """
    return csv_lines.get_accepted_rows(
        _load(spark, data_dir, OutputFolder(spark, output_dir))
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List lines that fail schema validation, with the reason, so the sender can correct them.

    Writes the result to the quarantine table ``rejected_lines``.
    """
    rejected = csv_lines.get_rejected_lines(
        csv_lines.validate_lines(tables.read_lines(spark, data_dir))
    )
    return OutputFolder(spark, output_dir).write("rejected_lines", rejected)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's schema to show where a bad value widens a numeric column to string."""
    return csv_lines.infer_schemas(tables.read_lines(spark, data_dir))


def csv_to_severity_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the monthly severity index from raw CSV lines.

    Loads the lines as ``ingest_csv_readings`` does, then writes and returns ``exported_severity``.
    Also writes the accepted and rejected line counts to ``line_counts``.
    """
    folder = OutputFolder(spark, output_dir)
    loaded = _load(spark, data_dir, folder)
    index = severity.monthly_index(cleaning.clean(csv_lines.get_accepted_rows(loaded)))
    results = {
        "exported_severity": index.drop("year", "month"),
        "line_counts": csv_lines.count_outcomes(loaded),
    }
    return folder.write_all(results)["exported_severity"]


def _load(spark: SparkSession, data_dir: str, folder: OutputFolder) -> DataFrame:
    validated = csv_lines.validate_lines(tables.read_lines(spark, data_dir))
    return folder.write("loaded_exports", validated, partition_by=["status"])
