"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A path on any Hadoop file system available to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def size(self) -> int:
        """Return the total size of the file or directory tree in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def move_to(self, path: str) -> None:
        """Rename the file or directory; fails if ``path`` exists."""
        target = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"cannot move {self.qualified()} to {path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file; fails if the file exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedDirectory(StoragePath):
    """A directory created and owned by this process. Only owned directories may be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
