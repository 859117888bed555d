"""Read the input tables from any location, or from a data directory of ``<name>.parquet``.

A location is a file or a folder, read as Parquet unless its name ends in ``.orc``, ``.json`` or
``.jsonl``. JSON must be well formed and match the table schema, except that bulletins may also be
raw feed records. In batch jobs, ``table:NAME`` refers to a catalog table, such as the output of
another job. A row with a null ID fails the job, as it indicates the wrong input dataset.
"""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType

from hourcast.plans.feed import parse_lines
from hourcast.session import limit_partition_sizes
from hourcast.sources import schemas
from hourcast.sources.feed_files import (
    contains_feed_records,
    assign_line_ids,
    read_feed_folder,
)

_TABLE_PREFIX = "table:"
_JSON = {"format": "json", "mode": "FAILFAST"}
_OPTIONS_BY_SUFFIX = {".orc": {"format": "orc"}, ".json": _JSON, ".jsonl": _JSON}


def get_reader_options(path: str) -> Mapping[str, str]:
    """Return the reader options for a location, for both batch and streaming reads."""
    return _OPTIONS_BY_SUFFIX.get(PurePosixPath(path).suffix, {"format": "parquet"})


def require_non_null_id(df: DataFrame, path: str) -> DataFrame:
    """Fail at read time on a null in the first column, which indicates a schema mismatch."""
    id_column = df.columns[0]
    missing_id_error = raise_error(
        f"{path} has a row without {id_column}; it isn't the input of this job."
    )
    return df.withColumn(id_column, coalesce(id_column, missing_id_error))


def scan_bulletins(spark: SparkSession, path: str) -> DataFrame:
    """Read raw bulletins from any location, including feed records and tables of ingested lines.

    Records are numbered by file name and line. A corrupt record yields a bulletin with null fields.
    """
    limit_partition_sizes(spark)
    if contains_feed_records(spark, path):
        lines = assign_line_ids(read_feed_folder(spark, path), by_arrival=False)
        return _lines_to_bulletins(parse_lines(lines).filter("status != 'blank'"))
    if path.startswith(_TABLE_PREFIX) and "seq" not in _table(spark, path).columns:
        return _lines_to_bulletins(_table(spark, path))
    return _scan(spark, path, schemas.BULLETINS_SCHEMA)


def scan_withdrawals(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``seq`` of each bulletin to withdraw from any location."""
    return _scan(spark, path, "seq BIGINT")


def scan_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read raw weather observations from any location."""
    return _scan(spark, path, schemas.OBSERVATIONS_SCHEMA)


def scan_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed feed lines from any location."""
    return _scan(spark, path, schemas.FEED_LINES_SCHEMA)


def scan_legacy_hours(spark: SparkSession, path: str) -> DataFrame:
    """Read the legacy append-only summary table from any location."""
    return _scan(spark, path, schemas.LEGACY_HOURS_SCHEMA)


def scan_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read the station reference table from any location."""
    return _scan(spark, path, schemas.STATIONS_SCHEMA)


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def read_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw forecast bulletins from the data directory."""
    return scan_bulletins(spark, get_table_path(data_dir, "bulletins"))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read relay gateway feed lines from the data directory."""
    return scan_feed_lines(spark, get_table_path(data_dir, "feed_lines"))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw weather observations from the data directory."""
    return scan_observations(spark, get_table_path(data_dir, "observations"))


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station reference table from the data directory."""
    return scan_stations(spark, get_table_path(data_dir, "stations"))


def bulletins_from_records(
    spark: SparkSession, records: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Build raw bulletins from a few feed records for ad hoc use; ``received_at`` is set to now."""
    now = datetime.now(UTC).replace(tzinfo=None)
    rows = [
        (seq, *(record.get(key) for key in schemas.FEED_KEYS.values()), now)
        for seq, record in enumerate(records)
    ]
    return spark.createDataFrame(rows, schemas.BULLETINS_SCHEMA)


def _scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    limit_partition_sizes(spark)
    if path.startswith(_TABLE_PREFIX):
        return _table(spark, path).select(*StructType.fromDDL(schema).names)
    return require_non_null_id(
        spark.read.load(path, schema=schema, **get_reader_options(path)), path
    )


def _table(spark: SparkSession, path: str) -> DataFrame:
    return spark.table(path.removeprefix(_TABLE_PREFIX))


def _lines_to_bulletins(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "line_id AS seq", *schemas.BULLETIN_TEXT_COLUMNS, "landed_at AS received_at"
    )
