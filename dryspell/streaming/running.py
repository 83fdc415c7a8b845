"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dryspell.sources.files import Location
from dryspell.sources.outputs import OutputFolder
from dryspell.sources.tables import table_path

# Use RocksDB to keep unbounded state on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    With an ``interval``, such as "10 minutes", the query keeps running. Without one, it processes
    the available data and stops. ``max_files`` limits the number of files per micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType,
    trigger_config: Pace,
) -> DataFrame:
    """Read a Parquet table as a stream of its existing and newly arriving files."""
    if not Location(spark, table_path(data_dir, table_name)).exists():
        raise FileNotFoundError(table_path(data_dir, table_name))
    # By default, Spark skips new files with timestamps over a week older than the latest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if trigger_config.max_files:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files)
    # A streaming source path must be a directory or a glob. A glob also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


def run_stream(
    writer: DataStreamWriter, folder: OutputFolder, name: str, trigger_config: Pace
) -> None:
    """Run the query from its checkpoint in the output folder until it terminates or fails."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    checkpoint_dir = folder.subfolder("checkpoints").path(name)
    with _use_default_settings(folder.spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    df: DataFrame,
    folder: OutputFolder,
    table_name: str,
    trigger_config: Pace,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the stream to a table with exactly-once semantics and return the table."""
    writer = df.writeStream.format("parquet").option("path", folder.path(table_name))
    run_stream(writer.partitionBy(*partition_by), folder, table_name, trigger_config)
    return folder.read(table_name, df.schema)


def overwrite_table_per_batch(
    agg_df: DataFrame, folder: OutputFolder, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Overwrite a table with the complete aggregate after each micro-batch and return the table.

    Intended for results whose size is bounded by the number of calendar periods.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        folder.write(table_name, batch_df)

    run_stream(
        agg_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        folder,
        table_name,
        trigger_config,
    )
    return folder.read(table_name, agg_df.schema)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
