"""Utilities for writing a job's results as named tables in its output folder."""

import logging
import posixpath
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dryspell.sources.csv_files import csv_reader, csv_writer
from dryspell.sources.files import Location
from dryspell.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)

_CONCURRENT_ACTIONS = 8

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Spark zero-pads part file numbers to five digits, so a sixth would break lexicographic order.
_MOST_FILES_IN_NAME_ORDER = 100_000

Key = TypeVar("Key")
Result = TypeVar("Result")


class OutputFolder:
    """A folder of tables, each stored in a subfolder named after the table.

    Writing a table overwrites any existing table of that name and leaves the rest of the folder
    untouched. ``root`` defaults to a new path under the shared scratch folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the named table's path, validating the name to prevent path traversal."""
        if not re.fullmatch(r"\w+(\.\w+)?", name):
            raise ValueError(f"not a table name: {name!r}")
        return posixpath.join(self.root, name)

    def subfolder(self, name: str) -> "OutputFolder":
        """Return a nested output folder."""
        return OutputFolder(self.spark, self.path(name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table, or return an empty DataFrame if it doesn't exist yet."""
        if not Location(self.spark, self.path(name)).exists():
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and read it back, so that using the result doesn't recompute it."""
        path = self.path(name)
        is_csv = file_format == "csv"
        writer = csv_writer(df) if is_csv else df.write
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(path, file_format, mode="overwrite")
        _log.info("wrote %s", path)
        reader = csv_reader(self.spark, multi_line=True) if is_csv else self.spark.read
        return reader.load(path, file_format, df.schema)

    def write_numbered_csv(self, name: str, numbered: DataFrame) -> None:
        """Write the output of ``add_row_numbers`` as CSV files whose names sort in row order."""
        if numbered.rdd.getNumPartitions() > _MOST_FILES_IN_NAME_ORDER:
            range_partitioned = numbered.repartitionByRange(
                _MOST_FILES_IN_NAME_ORDER, "position"
            )
            numbered = range_partitioned.sortWithinPartitions("position")
        self.write(name, numbered, "csv")

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and return them as read back from storage."""
        writes = {name: partial(self.write, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)


@contextmanager
def unsorted_writes(spark: SparkSession, subfolders: int) -> Iterator[None]:
    """Temporarily let each task keep a file open in up to ``subfolders`` partition folders.

    Otherwise Spark buffers all of a task's rows to sort them by partition. An open Parquet file
    buffers at most one compressed row group. A task that encounters more partitions falls back to
    sorting its remaining rows.
    """
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    # Add 1 because Spark falls back to sorting when the limit is reached, not when it is exceeded.
    spark.conf.set(_OPEN_FILES_SETTING, subfolders + 1)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so that short stages don't leave the cluster idle.

    The actions inherit the caller's job group and scheduler pool. If one fails, its exception is
    raised after the others have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
