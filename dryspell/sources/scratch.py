"""Checkpointing, caching and scratch paths on shared storage for intermediate results."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Where the setting is missing, a folder given to ``setCheckpointDir`` will do. Only a session
    that runs on a single machine falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dryspell-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return posixpath.join(get_checkpoint_dir(spark), f"dryspell-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint.

    The result preserves its partitioning and ordering, even after executor loss.
    """
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    # Spark only reads this setting at startup.
    if posixpath.normpath(urlsplit(checkpoint_dir).path) not in (
        sc.getCheckpointDir() or ""
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
