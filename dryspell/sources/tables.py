"""Readers for the source tables at ``<data_dir>/<name>.parquet`` (a file or a directory)."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from dryspell.schema import (
    COMPANION_SCHEMA,
    FEED_SCHEMA,
    LINES_SCHEMA,
    MEASURES,
    RAW_SCHEMA,
)

READINGS = "drought_readings"
COMPANIONS = {measure: f"drought_{measure}" for measure in MEASURES}
FEED = "drought_feed"
LINES = "drought_lines"
VECTORS = "embeddings"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the given table."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw long-format readings table."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, READINGS))


def read_companions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four wide-format companion tables, keyed by measure."""
    return {
        measure: spark.read.schema(COMPANION_SCHEMA).parquet(
            table_path(data_dir, table_name)
        )
        for measure, table_name in COMPANIONS.items()
    }


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all incremental deliveries received since the initial readings table."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, FEED))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV exports of the readings table, one row per line."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, LINES))


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, an ``embedding`` array and a group ``label``."""
    return spark.read.parquet(table_path(data_dir, VECTORS))
