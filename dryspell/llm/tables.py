"""Parquet readers for the corpus tables, and the train/test split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from dryspell.sources.tables import table_path

_FOLDS, _HELD_OUT_FOLD = 4, 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must not leak into training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``toxic`` for the labelled documents in the training split."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.select("doc_id", "toxic").filter(~held_out())


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% held out from training. False for null ids."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS
    return fold.eqNullSafe(_HELD_OUT_FOLD).alias("held_out")
