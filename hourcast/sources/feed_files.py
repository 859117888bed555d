"""Read a folder of JSON Lines feed files, and restore one from archived lines."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from hourcast.operators.numbering import with_row_number
from hourcast.session import partitioned_write
from hourcast.sources.schemas import FEED_KEYS
from hourcast.storage.folders import Folder

# A line's sortable position across all files, used for lines without a numeric ID.
LINE_POSITION_TYPE = (
    "STRUCT<file_name: STRING, file_path: STRING, block: BIGINT, line: BIGINT>"
)

# Each restored file is a partition of this column, with one part file, or several if very large.
RESTORED_FILE_COLUMN = "landed_file"

_FILE_NAME = f"""
    coalesce(
        nullif(regexp_extract(_metadata.file_path, '/{RESTORED_FILE_COLUMN}=([^/]+)/[^/]+$'), ''),
        url_decode(replace(_metadata.file_name, '+', '%2B'))) AS file_name"""
_LANDED_AT = """
    TIMESTAMP_NTZ '1970-01-01'
    + make_dt_interval(0, 0, 0, unix_seconds(_metadata.file_modification_time)) AS landed_at"""

_JSON_FILE_PATTERN = r"\.(json|jsonl|ndjson)(\.\w+)?/?$"
_SAMPLE_LINE_COUNT = 1000


def contains_feed_records(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains JSON with feed keys rather than bulletin table columns.

    Samples the first lines. A path with no lines counts as a feed if it ends in ``.jsonl``.
    """
    if path.startswith("table:") or path.rstrip("/").endswith((".parquet", ".orc")):
        return False
    if not any(
        re.search(_JSON_FILE_PATTERN, name)
        for name in (path, Folder(spark, path).any_file())
    ):
        return False
    sample_df = spark.read.text(path, recursiveFileLookup=True).limit(
        _SAMPLE_LINE_COUNT
    )
    feed_key_pattern = "|".join(key for key in FEED_KEYS.values() if key != "type")
    (has_feed_keys,) = sample_df.agg(
        bool_or(col("value").rlike(rf'"({feed_key_pattern})"\s*:'))
    ).first()
    return (
        path.rstrip("/").endswith(".jsonl") if has_feed_keys is None else has_feed_keys
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``raw_line`` of a batch or streaming text source with file and block metadata."""
    return text_df.selectExpr(
        _FILE_NAME,
        _LANDED_AT,
        "value AS raw_line",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS block",
    )


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines of a file or folder recursively, with IDs from :func:`with_line_position`."""
    return with_line_position(
        with_file_metadata(spark.read.text(folder, recursiveFileLookup=True))
    )


def with_line_position(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that orders freshly read lines by file name and position in the file.

    The ID is a :data:`LINE_POSITION_TYPE` struct, not a number, so no sort or count is needed.
    """
    position = struct("file_name", "file_path", "block", monotonically_increasing_id())
    line_id = position.cast(LINE_POSITION_TYPE).alias("line_id")
    return lines.select(line_id, "file_name", "landed_at", "raw_line")


def assign_line_ids(
    lines: DataFrame, first_line_id: int = 1, *, by_arrival: bool = True
) -> DataFrame:
    """Convert line positions to sequential IDs, ordering first by arrival if ``by_arrival``."""
    order_by = ["landed_at", "line_id"] if by_arrival else ["line_id"]
    return with_row_number(lines, order_by, "number").selectExpr(
        f"number + {first_line_id - 1} AS line_id", "file_name", "landed_at", "raw_line"
    )


def stored_names(lines: DataFrame) -> DataFrame:
    """Map each ``file_name`` to the ``stored_name`` to restore it under and its ``first_landed``.

    Original names may be invalid on a file system. A stored name is the sanitized name prefixed
    with its zero-padded rank, so stored names are unique and preserve the original sort order.
    """
    files_df = lines.groupBy("file_name").agg(F.min("landed_at").alias("first_landed"))
    sanitized_name = "regexp_replace(substr(file_name, 1, 100), '[^A-Za-z0-9._-]', '_')"
    stored_name = (
        f"concat(lpad(string(number), 12, '0'), '-', {sanitized_name}) AS stored_name"
    )
    numbered_df = with_row_number(files_df, ["file_name"], "number")
    return numbered_df.selectExpr("file_name", stored_name, "first_landed")


@partitioned_write()
def restore_feed_folder(lines: DataFrame, names: DataFrame, folder: str) -> None:
    """Restore the files listed by :func:`stored_names` from archived lines into a new folder.

    Lines are deduplicated and written in ascending ID order. Embedded line breaks are replaced
    with spaces. So is a leading byte order mark, since readers strip it from whichever line comes
    first.
    """
    sanitized_line = expr(
        r"regexp_replace(coalesce(raw_line, ''), r'[\r\n]|^(?=\x{FEFF})', ' ') AS value"
    )
    (
        lines.distinct()
        .join(names, "file_name")
        .select(
            col("stored_name").alias(RESTORED_FILE_COLUMN), "line_id", sanitized_line
        )
        .repartitionByRange(RESTORED_FILE_COLUMN, "line_id")
        .sortWithinPartitions(RESTORED_FILE_COLUMN, "line_id")
        .drop("line_id")
        .write.partitionBy(RESTORED_FILE_COLUMN)
        .text(folder)
    )
