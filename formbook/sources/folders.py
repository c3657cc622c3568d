"""File system operations not covered by Spark's readers and writers.

These use the Hadoop FileSystem API, so paths resolve the same way as in Spark.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible to the session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def subfolders(self) -> list[str]:
        """List immediate subdirectory paths, skipping hidden ones as Spark does."""
        fs, path = self._resolve()
        subdirs = [
            status.getPath() for status in fs.listStatus(path) if status.isDirectory()
        ]
        return [d.toString() for d in subdirs if not d.getName().startswith(("_", "."))]

    def read_text(self) -> str:
        """Read a small text file into memory."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def set_aside(self) -> "Location":
        """Move this file or directory to a unique sibling path and return the new location."""
        backup = Location(
            self.spark, f"{self.path.rstrip('/')}.leftover-{uuid.uuid4().hex}"
        )
        fs, path = self._resolve()
        if not fs.rename(path, backup._resolve()[1]):
            raise OSError(f"Could not rename {self.path}")
        return backup

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subdirectory location."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator["Location"]:
        """Yield a temporary subdirectory, deleted on success and kept for recovery on error."""
        temp_dir = self.new_subfolder(prefix)
        yield temp_dir
        temp_dir.remove()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


class OwnFolder(Location):
    """A directory created by the current run, and the only kind of location it may delete."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
