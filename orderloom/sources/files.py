"""Read and write small text files on the same file systems that Spark uses."""

from __future__ import annotations

from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path(self.location).getFileSystem(hadoop_conf)
        self._reserved: set[str] = set()

    @property
    def qualified(self) -> str:
        """The fully qualified URI, in the format used by Spark's file sources."""
        return self._files.makeQualified(self._path(self.location)).toString()

    @property
    def size(self) -> int:
        """The total size in bytes of all files at or under the location."""
        return self._files.getContentSummary(self._path(self.location)).getLength()

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return a PyArrow file system and the folder's path on it, for use in Python tasks."""
        scheme, _, path = self.qualified.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + path.lstrip("/")
        return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """List names matching a glob pattern in ascending order, optionally only the `last` N."""
        statuses = self._files.globStatus(self._child(pattern))
        count = 0 if statuses is None else len(statuses)
        start = 0 if last is None else max(count - last, 0)
        return [statuses[index].getPath().getName() for index in range(start, count)]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` rather than overwriting."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name} was written by someone else")
        self._reserved.add(name)

    def reserve(self) -> str:
        """Reserve and return a unique subfolder name owned by this instance."""
        name = uuid4().hex
        self._reserved.add(name)
        return name

    @property
    def reserved(self) -> frozenset[str]:
        """The files and subfolders owned by this instance. Only their owner may delete them."""
        return frozenset(self._reserved)

    def release(self, name: str) -> None:
        """Delete a `reserved` file or subfolder. Raise `KeyError` for any other name."""
        self._reserved.remove(name)
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path(f"{self.location}/{name}")
