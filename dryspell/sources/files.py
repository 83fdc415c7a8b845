"""Hadoop file system operations that Spark's readers and writers don't provide."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Marker file that Spark creates in an output folder when the write completes.
SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or folder path, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._handle.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme and absolute path."""
        return self._system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._handle)

    def children(self) -> list["Location"]:
        """List the folder's entries, or return an empty list if it doesn't exist."""
        entries = self._system.listStatus(self._handle) if self.exists() else []
        return [self / entry.getPath().getName() for entry in entries]

    def touch(self) -> None:
        """Create an empty file if it doesn't already exist."""
        self._system.createNewFile(self._handle)

    @contextmanager
    def staging_folder(self) -> Iterator["Location"]:
        """Yield a unique staging subfolder that is deleted on success and kept on failure."""
        folder = self / uuid.uuid4().hex
        yield folder
        # Delete the marker first so that a partially deleted copy never appears complete.
        self._system.delete((folder / SUCCESS_MARKER)._handle, False)
        self._system.delete(folder._handle, True)
