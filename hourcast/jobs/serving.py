"""Serve the summaries to SQL users and downstream services."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from hourcast.functions import utc
from hourcast.jobs.summary_tables import (
    HOUR_COLUMNS,
    STATION_HOUR_COLUMNS,
    SummaryTable,
)
from hourcast.operators.numbering import with_row_number
from hourcast.plans import coverage
from hourcast.plans.bulletins import layers, typed
from hourcast.plans.hours import spine
from hourcast.plans.summary import build_daily_documents, summarise, winner_layers
from hourcast.session import partitioned_write
from hourcast.sources.inputs import scan_bulletins
from hourcast.storage.releases import swapping_in
from hourcast.storage.tables import Table

DAY_DOCUMENT_SCHEMA = """
    station_id STRING, forecast_date DATE, hour_count INT,
    hours ARRAY<STRUCT<hour_label: STRING, wind_speed: DECIMAL(3, 1), wind_direction: INT,
        max_cover: FLOAT, avg_base_height: INT>>"""

# Summary pipeline stages exposed as SQL views, each built from the raw bulletins.
VIEWS = {
    "typed_bulletins": typed,
    "cloud_layers": layers,
    "hour_spine": spine,
    "hour_layers": winner_layers,
    "hourly_summary": lambda raw_df: summarise(raw_df, per_station=False).select(
        *HOUR_COLUMNS
    ),
    "station_summary": lambda raw_df: summarise(raw_df, per_station=True).select(
        *STATION_HOUR_COLUMNS
    ),
}

# The summary's cloud measures, grouped by cloud type.
CLOUDS_BY_TYPE_SQL = """
    SELECT hour_label, cloud_type, count(*) AS layer_count, max(cover) AS max_cover,
        min(base_height) AS min_base_height,
        double(sum(CAST(base_height AS DECIMAL(28, 0)))) / count(base_height) AS avg_base_height
    FROM hour_layers
    WHERE layer_no > 0
    GROUP BY hour_label, cloud_type"""


def create_views(bulletins: DataFrame, names: Collection[str] = tuple(VIEWS)) -> None:
    """Register summary pipeline stages as temporary views. No job runs until one is queried."""
    for name in names:
        VIEWS[name](bulletins).createOrReplaceTempView(name)


def read_period(spark: SparkSession, table: str, start: str, end: str) -> DataFrame:
    """Return the station summary rows with hour labels in ``[start, end)``, in time order.

    Partition pruning limits the scan to the months that overlap the period.
    """
    month = col("year_month")
    hour = col("hour_label")
    partition_filter = (month >= start[:7]) & (concat(month, lit("-01 00:00:00")) < end)
    stored_df = SummaryTable(spark, table).read().filter(partition_filter)
    period_df = stored_df.filter((hour >= start) & (hour < end)).select(
        *STATION_HOUR_COLUMNS
    )
    numbered_df = with_row_number(period_df, ["hour_label", "station_id"], "row_no")
    return numbered_df.select("row_no", *STATION_HOUR_COLUMNS)


@partitioned_write()
def export_station_days(
    spark: SparkSession, source: str, folder: str, *, compression: str = "gzip"
) -> None:
    """Overwrite ``folder`` with one JSON document per station and day, partitioned by month.

    The export is fully staged before the first ``year_month=...`` partition is swapped in. Replaced
    partitions are retained in a ``_previous-...`` subfolder, which readers ignore. The JSON Lines
    files consist mostly of repeated keys, so they are gzip-compressed unless ``compression`` is
    ``none`` or another codec.
    """
    documents_df = build_daily_documents(
        summarise(scan_bulletins(spark, source), per_station=True)
    )
    export_df = documents_df.withColumn(
        "year_month", utc.month_of_label("forecast_date")
    )
    with swapping_in(spark, folder, "year_month=") as staging_path:
        writer = export_df.write.partitionBy("year_month")
        writer.json(staging_path, compression=compression, ignoreNullFields=False)


def read_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported station-day documents from ``folder``."""
    return spark.read.schema(DAY_DOCUMENT_SCHEMA).json(folder).drop("year_month")


def store_daily_coverage(spark: SparkSession, source: str, table: str) -> Table:
    """Store a compact daily summary of the stations and hours that have a forecast."""
    return Table.save(coverage.daily_summaries(scan_bulletins(spark, source)), table)
