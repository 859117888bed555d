"""Clean up table files that the current run wrote and has since replaced.

A run may only delete files it wrote itself, so it tracks them in memory for its lifetime. This
prevents a long-running stream that repeatedly rewrites a partition from filling the disk. Files
from other runs are never deleted: :meth:`Table.retired_files` lists them for a retention policy.
"""

import time
from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import SparkSession

from hourcast.storage.folders import Folder

# Grace period for queries that started before a rewrite to finish reading the old files.
GRACE_SECONDS = 1800


class _FileSet(NamedTuple):
    folder: str
    names: Collection[str]


class RunFileTracker:
    """Tracks the files the current run wrote to one table, by partition."""

    def __init__(self):
        self._live: dict[str | None, list[_FileSet]] = defaultdict(list)
        self._replaced: list[tuple[float, _FileSet]] = []
        self._folders: set[str] = set()

    def add_folder(self, folder: str) -> None:
        """Register a folder that is about to be created, so it is deleted with its last file."""
        self._folders.add(folder)

    def add(self, partition: str | None, folder: str, names: Collection[str]) -> None:
        """Register newly written files."""
        self._live[partition].append(_FileSet(folder, names))

    def retire(self, partition: str | None) -> None:
        """Mark a partition's files as no longer referenced by the table."""
        self._replaced += [
            (time.monotonic(), file_set) for file_set in self._live.pop(partition, ())
        ]

    def free(self, spark: SparkSession, grace_seconds: float | None = None) -> None:
        """Delete retired files whose grace period has expired."""
        cutoff = time.monotonic() - (
            GRACE_SECONDS if grace_seconds is None else grace_seconds
        )
        while self._replaced and self._replaced[0][0] <= cutoff:
            _, file_set = self._replaced.pop(0)
            Folder(spark, file_set.folder).remove_files(file_set.names)
            self._remove_emptied(spark, file_set.folder)

    def _remove_emptied(self, spark: SparkSession, folder: str) -> None:
        while any(
            f"{folder}/".startswith(f"{tracked_folder}/")
            for tracked_folder in self._folders
        ):
            if not Folder(spark, folder).remove_if_empty():
                return
            self._folders.discard(folder)
            folder = folder.rpartition("/")[0]


_BY_TABLE: dict[str, RunFileTracker] = defaultdict(RunFileTracker)


def get_file_tracker(root: str) -> RunFileTracker:
    """Return the current run's file tracker for the table at ``root``."""
    return _BY_TABLE[root]
