"""File operations missing from the Spark API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """A folder's file count and total size in bytes."""

    files: int
    size: int


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs. Names with one prefix sort by creation time."""
    return f"{prefix}{datetime.now(UTC):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"


class Folder:
    """A folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI of the folder."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def names(self, prefix: str | tuple[str, ...] = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``; empty for a missing folder."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def any_file(self) -> str:
        """Return the name of any non-hidden file found recursively, or an empty string if none."""
        file_iterator = (
            self._files.listFiles(self._path, True)
            if self._files.exists(self._path)
            else None
        )
        while file_iterator and file_iterator.hasNext():
            name = file_iterator.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return ""

    def usage(self) -> StorageUsage:
        """Return the count and total bytes of the non-hidden files directly in the folder."""
        sizes = [
            entry.getLen()
            for entry in self._files.listStatus(self._path)
            if entry.isFile() and not entry.getPath().getName().startswith(("_", "."))
        ]
        return StorageUsage(len(sizes), sum(sizes))

    def move_to(self, target: str) -> None:
        """Rename the folder to a path that doesn't exist yet."""
        if not self._files.rename(self._path, self._to_path(target)):
            raise OSError(f"Could not move {self._path} to {target}.")

    def remove_files(self, names: Iterable[str]) -> None:
        """Delete the named files from the folder."""
        for name in names:
            self._files.delete(self._to_path(self._path, name), False)

    def remove_if_empty(self) -> bool:
        """Delete the folder if it is empty apart from ``_SUCCESS``; return True if deleted."""
        if set(self.names()) - {"_SUCCESS"}:
            return False
        self.remove_files(["_SUCCESS"])
        return self._files.delete(self._path, False)

    def create_scratch(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the Spark application exits; return its name."""
        name = generate_unique_name(prefix)
        scratch_path = self._to_path(self._path, name)
        self._files.mkdirs(scratch_path)
        self._files.deleteOnExit(scratch_path)
        return name
