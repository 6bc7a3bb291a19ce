"""Path utilities for Hadoop-compatible file systems and the cluster's shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def sibling(self, name: str) -> Location:
        return Location(self.spark, self.uri.removesuffix(self.name) + name)

    @cached_property
    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, path = self._hadoop
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._hadoop
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._hadoop
        return fs.getContentSummary(path).getLength()

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds, according to the file system's clock."""
        fs, path = self._hadoop
        return fs.getFileStatus(path).getModificationTime() / 1000

    def children(self) -> dict[str, float]:
        """Map each direct child's name to its modification time. Empty if the directory does not exist."""
        fs, path = self._hadoop
        entries = fs.listStatus(path) if fs.exists(path) else []
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def read_text(self) -> str:
        fs, path = self._hadoop
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._hadoop
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def new_child(self, prefix: str) -> Location:
        """Return a unique path under this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Yield a unique path under this directory and delete it on exit."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            fs, path = child._hadoop
            fs.delete(path, True)

    def application_child(self, prefix: str) -> Location:
        """Create a unique subdirectory that is deleted when the Spark application ends."""
        child = self.new_child(prefix)
        fs, path = child._hadoop
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_scratch_dir(spark: SparkSession) -> Location:
    """The application's own folder under ``spark.checkpoint.dir``, which only a local session may leave unset.

    It is removed, with all that is in it, when the application ends.
    """
    parent = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not parent and not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_application_dir(spark, parent or f"file:{tempfile.gettempdir()}")


@cache
def _get_application_dir(spark: SparkSession, parent: str) -> Location:
    return Location(spark, parent).application_child("numeraire")


def materialize(
    df: DataFrame, directory: Location | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss and gives Spark size statistics for join planning.
    """
    spark = df.sparkSession
    path = (directory or get_shared_scratch_dir(spark)).new_child("rows").uri
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
