"""Folder listings, marker files and input sizes on any file system that Spark can access.

PySpark has no public API for these, so this is the only module that calls the JVM directly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

UNKNOWN_BYTES = 2**63 - 1


class Location:
    """A path on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    def qualified(self) -> Location:
        """Return the fully qualified location: an absolute path with the file system scheme."""
        filesystem, path = self._resolve()
        return Location(self.spark, filesystem.makeQualified(path).toString())

    def uri(self) -> str:
        """Return the absolute, encoded URI, in the form Spark uses to report file paths."""
        return self._hadoop_path(self.qualified().path).toUri().toString().rstrip("/")

    def identifier(self) -> str:
        """Return a deterministic SQL identifier that is unique to this folder."""
        return f"at_{hashlib.sha256(self.uri().encode()).hexdigest()[:12]}"

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def make_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in filesystem.listStatus(path)
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching files and folders."""
        filesystem, path = self._resolve()
        return [
            entry.getPath().toString() for entry in filesystem.globStatus(path) or []
        ]

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        filesystem, path = self._resolve()
        stream = filesystem.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small text file atomically."""
        filesystem, path = self._resolve()
        Location(self.spark, f"{self}.pending").create_file(text.encode())
        if not filesystem.rename(path.suffix(".pending"), path):
            raise OSError(f"Could not publish {self}")

    def create_owned_folder(self) -> TemporaryFolder:
        """Create this folder, which must not exist, and return the only handle that can delete it."""
        filesystem, path = self._resolve()
        if filesystem.exists(path):
            raise FileExistsError(self.path)
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
        return TemporaryFolder(self.spark, self.path)

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def _resolve(self):
        path = self._hadoop_path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Location):
    """A folder created by this run and deleted on application exit, unless released earlier."""

    def release(self) -> None:
        filesystem, path = self._resolve()
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's auto broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df` without running a job.

    Returns a very large value if the size is unknown.
    """

    def sum_leaf_bytes(plan) -> int:
        leaves = plan.collectLeaves()
        return sum(
            int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
        )

    execution = df._jdf.queryExecution()
    size = sum_leaf_bytes(execution.analyzed())
    # A partitioned catalog table has no size estimate until the optimizer prunes its partitions.
    return size if size < UNKNOWN_BYTES else sum_leaf_bytes(execution.optimizedPlan())
