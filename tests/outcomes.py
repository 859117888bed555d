"""Test helpers for inspecting job output and injecting mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from hourcast.storage.tables import Table


def listed(source: DataFrame | Table, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    df = source.read() if isinstance(source, Table) else source
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def files(table: Table, partition_prefix: str) -> list[str]:
    """Return the data files of all partitions matching a prefix, such as a day or a month."""
    partitions = [
        value for value in table.partitions() if value.startswith(partition_prefix)
    ]
    paths_df = table.read(partitions).select("_metadata.file_path")
    paths = sorted({path for (path,) in paths_df.collect()})
    assert paths
    return paths


def corrupt_partitions(table: Table, *partitions: str) -> None:
    """Overwrite the partitions' files with invalid data so that any job reading them fails."""
    for file in [file for partition in partitions for file in files(table, partition)]:
        Path(file.removeprefix("file:")).write_bytes(b"not Parquet")


def has_cached_data(spark: SparkSession) -> bool:
    """Return whether any DataFrame is marked as cached."""
    return not spark._jsparkSession.sharedState().cacheManager().isEmpty()


@contextmanager
def stopped_at_switch(spark: SparkSession, number: int) -> Iterator[None]:
    """Inject and expect a failure before the ``number``-th ``ALTER TABLE ... LOCATION``."""
    switch_counter, original_sql = count(1), spark.sql

    def run_or_fail(statement: str) -> DataFrame:
        is_location_switch = (
            statement.startswith("ALTER TABLE") and " LOCATION " in statement
        )
        if is_location_switch and next(switch_counter) == number:
            raise InterruptedError("stopped by the test")
        return original_sql(statement)

    with patch.object(spark, "sql", run_or_fail), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield


@contextmanager
def stopped_after_append(number: int) -> Iterator[None]:
    """Inject and expect a failure after the ``number``-th call to ``Table.append``."""
    append_counter = count(1)
    original_append = Table.append

    def append_then_fail(*args, **kwargs) -> None:
        original_append(*args, **kwargs)
        if next(append_counter) == number:
            raise InterruptedError("stopped by the test")

    append_patch = patch.object(Table, "append", append_then_fail)
    with append_patch, pytest.raises(Exception, match="stopped by the"):
        yield
