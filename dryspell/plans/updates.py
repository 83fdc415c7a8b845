"""Jobs that incrementally update stored tables from the delivery feed.

Each job initializes its table from the long table on the first run and only updates it afterwards.
All jobs are idempotent and safe to rerun after an interrupted run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from dryspell.operators import cleaning, deliveries, severity
from dryspell.plans.readings import read_cleaned
from dryspell.sources import tables
from dryspell.sources.outputs import OutputFolder
from dryspell.sources.scratch import materialize
from dryspell.sources.yearly_table import YearlyTable


def append_new_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append feed rows to the ``all_readings`` table, skipping duplicates.

    A revision is appended without replacing the original row. Returns the rows added by this run.
    """
    folder = OutputFolder(spark, output_dir)
    read_sorted = partial(_read_cleaned_with_year, spark, data_dir, in_order=True)
    table = _open(
        folder, "all_readings", _read_cleaned_with_year(spark, data_dir), read_sorted
    )
    incoming = cleaning.with_year(cleaning.normalize(tables.read_feed(spark, data_dir)))
    # Checkpoint first: if recomputed after the append, these rows would no longer count as new.
    new_rows = materialize(
        deliveries.find_new_rows(table.read_years_of(incoming), incoming)
    )
    table.append(new_rows)
    return new_rows.drop("year")


def upsert_revised_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed rows into the ``revised_readings`` table, keeping the latest revision per key.

    Feed rows without a date, state or level are written unchanged to ``keyless_deliveries``.
    Returns the full table.
    """
    folder = OutputFolder(spark, output_dir)
    readings = _read_cleaned_with_year(spark, data_dir).withColumn(
        "received_at", lit(None).cast("timestamp")
    )
    table = _open(folder, "revised_readings", readings)
    valid_rows, invalid_key_rows = deliveries.split_by_key_validity(
        tables.read_feed(spark, data_dir)
    )
    folder.write("keyless_deliveries", invalid_key_rows)
    incoming = cleaning.with_year(cleaning.normalize(valid_rows, keep=["received_at"]))
    table.rewrite_years(
        deliveries.apply_revisions(table.read_years_of(incoming), incoming)
    )
    return table.read().drop("year")


def refresh_severity_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the ``monthly_severity`` table for the states and months with new rows in the feed.

    Their index is recomputed from the long table and the full feed rather than incremented.
    Returns the affected months with their old and new index values.
    """
    raw = tables.read_raw(spark, data_dir)
    monthly_index = (
        severity.monthly_index(cleaning.clean(raw))
        .filter(isnotnull("year"))
        .drop("month")
    )
    table = _open(OutputFolder(spark, output_dir), "monthly_severity", monthly_index)
    incoming = cleaning.normalize(tables.read_feed(spark, data_dir))
    affected_rows = cleaning.normalize(
        deliveries.filter_raw_to_affected_months(raw, incoming)
    )
    changes = materialize(deliveries.compute_index_changes(affected_rows, incoming))
    updates = changes.withColumnRenamed("new_index", "severity_index").select(
        *monthly_index.columns
    )
    table.upsert(updates, ["state_abb", "year_month"])
    return changes.drop("year")


def _read_cleaned_with_year(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> DataFrame:
    return cleaning.with_year(read_cleaned(spark, data_dir, in_order))


def _open(
    folder: OutputFolder,
    name: str,
    initial_rows: DataFrame,
    read_sorted: Callable[[], DataFrame] | None = None,
) -> YearlyTable:
    """Open the table, initializing it with ``initial_rows`` if it doesn't exist.

    ``read_sorted`` returns the same rows sorted by date, which avoids a shuffle on write. Planning
    that sort scans the long table, so it is only called for the initial load.
    """
    table = YearlyTable(folder, name, initial_rows.schema)
    if not table.exists():
        table.write(
            read_sorted() if read_sorted else initial_rows,
            in_order=read_sorted is not None,
        )
    return table
