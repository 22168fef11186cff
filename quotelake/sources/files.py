"""Read and write small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# By default, a file stream source ignores files over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


class Folder:
    """A directory that may not exist yet; ``address`` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.address = self._fs.makeQualified(self._path).toString()

    def create(self) -> str:
        """Create the directory if it does not exist and return its fully qualified path."""
        self._fs.mkdirs(self._path)
        return self.address

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def subfolders(self) -> list[str]:
        entries = self._fs.listStatus(self._path)
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the current job just created."""
        self._fs.delete(self._path, True)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            created = not self.has(name) and self._fs.rename(
                temp_path, self._child(name)
            )
        except Py4JJavaError:
            if not self.has(name):
                raise
            created = False
        if not created:
            raise FileExistsError(self._child(name).toString())

    def _child(self, name: str):
        return self._hadoop.Path(self._path, name)
