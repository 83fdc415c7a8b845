"""A Parquet table partitioned by year that supports appends, partition overwrites and upserts."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from dryspell.functions.values import null_safe_isin
from dryspell.sources.files import SUCCESS_MARKER, Location
from dryspell.sources.outputs import OutputFolder, unsorted_writes

_PUBLISHED_MARKER = "_PUBLISHED"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# A sorted range partition only spans more years than this when those years have few rows.
_MAX_OPEN_YEARS = 16


class YearlyTable:
    """A table in an output folder, partitioned by its ``year`` column.

    Updates read and write only the affected partitions. The next read recovers an interrupted
    update, so jobs are safe to rerun. Only one job may use a table at a time.
    """

    def __init__(self, folder: OutputFolder, name: str, schema: StructType) -> None:
        self._spark = folder.spark
        self._schema = schema
        self._location = Location(folder.spark, folder.path(name))
        self._staging = self._location / "_staged"

    def exists(self) -> bool:
        """Return whether the table has been fully written, based on its success marker."""
        return (self._location / SUCCESS_MARKER).exists()

    def read(self) -> DataFrame:
        """Read the full table after recovering any interrupted writes."""
        self._settle()
        return self._load(self._location)

    def read_years_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the years present in ``df``, pruning all others."""
        years = [year for (year,) in df.select("year").distinct().collect()]
        return self.read().filter(null_safe_isin(col("year"), years))

    def write(self, df: DataFrame, in_order: bool = False) -> None:
        """Overwrite the table. Input sorted by year (``in_order``) skips the shuffle and sort."""
        with (
            unsorted_writes(self._spark, _MAX_OPEN_YEARS) if in_order else nullcontext()
        ):
            self._writer(df, "static", in_order).parquet(
                self._location.path, mode="overwrite"
            )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self._writer(df, "static").parquet(self._location.path, mode="append")

    def rewrite_years(self, df: DataFrame) -> None:
        """Overwrite the partitions for the years in ``df``, which may be derived from this table.

        Overwriting a partition deletes it first, so the data is fully staged beforehand. The
        staged copy is retained on failure.
        """
        with self._staging.staging_folder() as staged:
            df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(staged.path)
            self._publish(staged)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows on a unique key that determines the year. Key matching is null-safe."""
        if not self.exists():
            self.write(df)
            return
        join_key = struct(*keys).alias("_key")
        unmatched_df = (
            self.read_years_of(df)
            .select("*", join_key)
            .join(df.select(join_key), "_key", "left_anti")
        )
        self.rewrite_years(unmatched_df.drop("_key").unionByName(df))

    def _settle(self) -> None:
        for staged in self._staging.children():
            if (staged / SUCCESS_MARKER).exists() and not (
                staged / _PUBLISHED_MARKER
            ).exists():
                self._publish(staged)
                (staged / _PUBLISHED_MARKER).touch()
        if (self._location / "_temporary").exists():
            # A killed append leaves its completed tasks' files here, and Spark's next append
            # would commit them along with its own. Run an empty append to commit them now.
            self.append(self._load(self._location).limit(0))

    def _publish(self, staged: Location) -> None:
        self._writer(self._load(staged), "dynamic").parquet(
            self._location.path, mode="overwrite"
        )

    def _load(self, location: Location) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(location.path)
        return df.select(*self._schema.names)

    @staticmethod
    def _writer(
        df: DataFrame, overwrite_mode: str, in_order: bool = False
    ) -> DataFrameWriter:
        # Range partitioning balances the tasks and gives each only a few years, which keeps the
        # file count low even when the data is skewed by year.
        partitioned_df = (
            df if in_order else df.repartitionByRange("year", *df.drop("year").columns)
        )
        writer = partitioned_df.write.partitionBy("year")
        return writer.options(
            **_SUCCESS_MARKER_OPTIONS, partitionOverwriteMode=overwrite_mode
        )
