"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system the session can access, such as ``hdfs://``. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def glob(self, pattern: str) -> Iterator[str]:
        """Return the relative paths matching ``pattern`` in reverse alphabetical order."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return (
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in reversed(statuses)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._child(name))

    def read(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Create a small text file. Existing files are never overwritten."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if the destination exists or the rename fails."""
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(self._child(new_name).toString())

    def _child(self, name: str):
        return self._path(self._root, name)


class TemporaryFolder(Folder):
    """A temporary directory created with a random name. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir.rstrip('/')}/wingledger-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)
