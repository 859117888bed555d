"""Compact the small files produced by appends into fewer, larger files."""

import math
from collections.abc import Collection, Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, map_from_arrays, pmod

from hourcast.storage.folders import Folder, StorageUsage
from hourcast.storage.tables import Table

TARGET_FILE_BYTES = 128 << 20

# Adjacent rows are similar and compress better when kept together.
_ROUND_ROBIN_BATCH_ROWS = 64

# The partition name Spark uses for null or empty partition values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FileCounts(NamedTuple):
    """The number of data files in a partition before and after compaction, and their final size."""

    partition: str
    files_before: int
    files_after: int
    bytes_after: int


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    partitions: Collection | None = None,
) -> list[FileCounts]:
    """Compact all partitions, or the given ones, to the target file size without changing rows.

    An unpartitioned table is treated as one partition. Partitions that are already compact are not
    read. The rest are rewritten in a single job with one task per output file and swapped in one
    at a time, so an interruption neither loses nor duplicates rows.
    """
    usage_before = _get_partition_usage(table, partitions)
    target_counts = {
        value: max(1, math.ceil(usage.size / target_bytes))
        for value, usage in usage_before.items()
    }
    to_compact = {
        value: count
        for value, count in target_counts.items()
        if count < usage_before[value].files
    }
    usage_after = usage_before
    if to_compact:
        _rewrite_partitions(table, to_compact)
        usage_after = usage_before | _get_partition_usage(table, to_compact)
    return [
        FileCounts(
            _format_partition_value(value),
            usage.files,
            usage_after[value].files,
            usage_after[value].size,
        )
        for value, usage in usage_before.items()
    ]


def _format_partition_value(partition: str | None) -> str:
    return "" if partition in (None, _HIVE_DEFAULT_PARTITION) else partition


def _get_partition_usage(
    table: Table, partitions: Collection | None
) -> dict[str | None, StorageUsage]:
    folders = table.folders(partitions)
    return {
        value: Folder(table.spark, folder).usage() for value, folder in folders.items()
    }


def _rewrite_partitions(table: Table, file_counts: dict[str | None, int]) -> None:
    """Rewrite partitions, repartitioning rows by an output file ID unique across all of them."""
    *file_offsets, total_files = accumulate(file_counts.values(), initial=0)
    # Round-robin per input file: balanced even for duplicate rows, and deterministic on task retry.
    round_robin_index = expr(
        f"hash(_metadata.file_path) + _metadata.row_index DIV {_ROUND_ROBIN_BATCH_ROWS}"
    )

    def repartition_by_file(df: DataFrame, file_id: Column) -> DataFrame:
        assigned_df = df.withColumn("_file", file_id.cast("int"))
        return assigned_df.repartitionById(total_files, "_file").drop("_file")

    if not table.partition_column:
        table.replace(
            repartition_by_file(table.read(), pmod(round_robin_index, total_files))
        )
        return

    partition = coalesce(
        col(table.partition_column).cast("string"), lit(_HIVE_DEFAULT_PARTITION)
    )

    def lookup_by_partition(values: Iterable[int]) -> Column:
        return map_from_arrays(lit(list(file_counts)), lit(list(values)))[partition]

    file_id = lookup_by_partition(file_offsets) + pmod(
        round_robin_index, lookup_by_partition(file_counts.values())
    )
    table.replace_partitions(
        repartition_by_file(
            table.read().filter(partition.isin(list(file_counts))), file_id
        )
    )
