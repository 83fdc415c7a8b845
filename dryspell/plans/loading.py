"""Shared loader for jobs that read the five source CSV files."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_join, col, lit, nullif, when

from dryspell.operators import csv_lines, csv_records, reconciliation
from dryspell.operators.combining import union_tables, union_with_source
from dryspell.schema import RAW_SCHEMA
from dryspell.sources import csv_files
from dryspell.sources.outputs import OutputFolder, unsorted_writes
from dryspell.sources.scratch import materialize
from dryspell.sources.tables import COMPANIONS, READINGS


@dataclass(frozen=True)
class Sources:
    """The long file's accepted and quarantined records, plus each companion table's records."""

    checked: DataFrame
    companions: Mapping[str, DataFrame]

    @property
    def raw(self) -> DataFrame:
        """The long table's accepted rows, projected to the raw schema."""
        return csv_lines.get_accepted_rows(self.checked).select(*RAW_SCHEMA.names)

    def reports(self) -> dict[str, DataFrame]:
        """Return accepted and rejected record counts and the companion row count reconciliation."""
        return {
            "record_counts": csv_lines.count_outcomes(self.checked),
            "companion_counts": reconciliation.compare_counts(
                self.raw, self.companions
            ),
        }


def load_sources(
    folder: OutputFolder, csv_dir: str, files: Mapping[str, str] | None = None
) -> Sources:
    """Load each table from ``<csv_dir>/<table>.csv``; ``files`` overrides paths by table name.

    Files are read in input splits. The long file's columns are resolved by name, and its records
    are written to ``raw_readings``: parsed values to ``status=accepted``, and malformed records to
    ``status=quarantined`` with their source file, text and rejection reason. Companion schemas
    are not enforced.
    """
    paths = {
        name: csv_files.csv_path(csv_dir, name)
        for name in (READINGS, *COMPANIONS.values())
    }
    if unknown := set(files or ()) - paths.keys():
        raise ValueError(f"not among the source tables: {', '.join(sorted(unknown))}")
    records = _read_records(folder.spark, {**paths, **(files or {})})
    by_table = {name: records.filter(col("table_name") == name) for name in paths}
    validated = csv_lines.validate_records(by_table[READINGS], verbatim=True)
    with unsorted_writes(folder.spark, len(csv_lines.STATUSES)):
        stored = folder.write("raw_readings", validated, partition_by=["status"])
    return Sources(
        stored, {measure: by_table[name] for measure, name in COMPANIONS.items()}
    )


def _read_records(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read all tables' records, using multiline parsing only for files with an unclosed quote."""
    by_table = {
        name: csv_files.read_text_lines(spark, path) for name, path in paths.items()
    }
    lines = union_with_source(by_table, "table_name")
    headers = materialize(csv_records.find_headers(lines, ["table_name"]))

    missing_names = array_join(array_except(lit(RAW_SCHEMA.names), "names"), ", ")
    missing_required = when(
        col("table_name") == READINGS, nullif(missing_names, lit(""))
    )
    # Safe to collect: the result is no longer than the file listing Spark builds for the scan.
    flagged_headers = headers.filter(
        col("leaves_quote_open") | missing_required.isNotNull()
    )
    flagged_files = dict(flagged_headers.select("file", missing_required).collect())
    for file, missing_columns in flagged_files.items():
        if missing_columns:
            raise ValueError(f"{file} lacks the columns {missing_columns}")

    headers = headers.dropDuplicates(["file"])
    if flagged_files:
        lines_with_endings = {
            name: csv_files.read_lines_with_endings(spark, path, list(flagged_files))
            for name, path in paths.items()
        }
        merged = csv_records.merge_multiline_records(
            union_with_source(lines_with_endings, "table_name"), headers
        )
        lines = union_tables([lines.filter(~col("file").isin(*flagged_files)), merged])
    return csv_records.get_data_lines(lines, headers)
