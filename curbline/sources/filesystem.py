"""Lightweight file and metadata operations on any file system that Spark can write to."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder on local, HDFS or object storage. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._as_path = self._jvm.org.apache.hadoop.fs.Path
        self.path = str(path).rstrip("/")
        self._root = self._as_path(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def matching_uris(self) -> list[str]:
        """Return the fully qualified URI of this path if it exists, otherwise the URIs it matches as a glob."""
        if self._files.exists(self._root):
            return [self._files.makeQualified(self._root).toUri().toASCIIString()]
        return [
            status.getPath().toUri().toASCIIString()
            for status in self._files.globStatus(self._root) or []
        ]

    def contains(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._as_path(self._root, name))

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Call ``write`` on a hidden temporary path, then rename it to ``name`` so readers never see partial output."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        write(f"{self.path}/{temp_name}")
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry within this folder. The destination must not exist."""
        target = self._as_path(self._root, new_name)
        self._files.mkdirs(target.getParent())
        if self.contains(new_name) or not self._files.rename(
            self._as_path(self._root, old_name), target
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was published by another run"
            )

    def publish_text(self, name: str, text: str) -> None:
        """Publish a small UTF-8 file."""

        def write(path: str) -> None:
            stream = self._files.create(self._as_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.publish(name, write)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._as_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder now instead of on exit."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)

    def remove_entry(self, name: str) -> None:
        """Delete a direct child of the folder now, if it exists."""
        if name in self.names():
            self._files.delete(self._as_path(self._root, name), True)
