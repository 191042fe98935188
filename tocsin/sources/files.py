"""Helpers for small files and directories on any Hadoop-compatible file system."""

from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# Rename overwrites an existing file on some file systems, so serialize publishing within a process.
_PUBLISH_LOCK = Lock()


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI for non-Hadoop libraries."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Atomically create the file with ``text``; return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            is_published = not self.exists() and self._fs.rename(temp_path, self._path)
        if not self.exists():
            raise OSError(f"could not create {self.qualified()}")
        return is_published

    def remove(self) -> None:
        """Delete the path recursively."""
        self._fs.delete(self._path, True)

    def create_until_exit(self) -> None:
        """If the directory is missing, create it and mark it for deletion on application exit."""
        if not self.exists():
            self._fs.mkdirs(self._path)
            self._fs.deleteOnExit(self._path)
