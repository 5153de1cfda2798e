"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API with the session's configuration, so they work on any storage
Spark can access.
"""

import uuid
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str, parent: "Location | None" = None):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}", self)

    @cached_property
    def _resolved(self):
        """The Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        if self._parent:
            return self._parent._resolved[0], path
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    @property
    def full_uri(self) -> str:
        """The fully qualified URI, so non-Hadoop readers resolve it to the same location."""
        fs, path = self._resolved
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolved
        return fs.exists(path)

    def names(self) -> Iterator[str]:
        """Lazily yield the names of a directory's direct children, or a file's own name."""
        fs, path = self._resolved
        if fs.exists(path):
            entries = fs.listStatusIterator(path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def holds_data(self) -> bool:
        """Return whether this is or recursively contains a non-empty file, skipping hidden entries."""
        fs, path = self._resolved
        if not fs.exists(path):
            return False
        status = fs.getFileStatus(path)
        if status.isFile():
            return status.getLen() > 0
        return any(
            (self / name).holds_data() for name in self.names() if name[0] not in "_."
        )

    def write_bytes(self, content: bytes) -> None:
        """Overwrite this file with ``content``. Intended for small files."""
        fs, path = self._resolved
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        """Overwrite this file with a short string."""
        self.write_bytes(text.encode())

    def read_note(self) -> str:
        """Return this file's text, or an empty string if it does not exist."""
        fs, path = self._resolved
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder(Location):
    """A new, uniquely named directory. This is the only kind of path the library deletes."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")
        fs, path = self._resolved
        fs.mkdirs(path)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        fs, path = self._resolved
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. DataFrames can read from it until then."""
        fs, path = self._resolved
        fs.deleteOnExit(path)
