"""Schemas and partitioning of the summary tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hourcast.functions import utc
from hourcast.functions.literals import sql_in_predicate
from hourcast.plans.summary import MEASURES
from hourcast.storage.tables import Table

# User-facing names of the summary columns.
DISPLAY_NAMES = {
    "hour_label": "Hour",
    "average_wind_speed": "Average wind speed (knots)",
    "most_common_wind_direction": "Most common wind direction (degree)",
    "maximum_cloud_coverage": "Maximum cloud coverage (%)",
    "average_cloud_base_height": "Average cloud base height (feet)",
}

HOUR_COLUMNS = ("hour_label", *MEASURES)
STATION_HOUR_COLUMNS = ("station_id", *HOUR_COLUMNS)

DATE_OF_HOUR = "substr(hour_label, 1, 10)"

# Data types of all columns that a summary table can be created with.
_COLUMN_TYPES = {
    "station_id": "STRING",
    "hour_label": "STRING",
    "average_wind_speed": "DECIMAL(3, 1)",
    "most_common_wind_direction": "INT",
    "maximum_cloud_coverage": "FLOAT",
    "average_cloud_base_height": "INT",
    "issue_time": "TIMESTAMP_LTZ",
    "seq": "BIGINT",
    "load_id": "STRING",
    "change": "STRING",
    "line_id": "BIGINT",
    "file_name": "STRING",
    "run_id": "BIGINT",
    "rows_dropped": "BIGINT",
    "run_no": "INT",
    "year_month": "STRING",
    "forecast_date": "STRING",
    "run_month": "STRING",
}

# All-station summaries have few rows, so monthly partitions are a reasonable size. Per-station
# summaries are much larger and are also partitioned by day, so that a load rewrites only the days
# it covers.
MONTH_PARTITION_COLUMNS = ("year_month",)
DAY_PARTITION_COLUMNS = ("year_month", "forecast_date")


class SummaryTable(Table):
    """A table that stores the hour and measure columns under their display names."""

    stored_names = DISPLAY_NAMES

    def is_per_station(self) -> bool:
        """Return whether the table's grain is station and hour, rather than hour alone."""
        return "station_id" in self.schema.names

    def pick(self, df: DataFrame, *, dated: bool = False) -> DataFrame:
        """Select the columns of ``df`` in the table schema, deriving month and date from the hour.

        If ``dated`` is set, the existing month and date columns are preserved, so the writer can
        detect whether the rows are already sorted by them.
        """
        if not dated:
            month = utc.month_of_label("hour_label")
            date = expr(DATE_OF_HOUR)
            df = df.withColumns({"year_month": month, "forecast_date": date})
        input_columns = set(df.columns)
        return df.select(
            *(column for column in self.schema.names if column in input_columns)
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by day if the table is partitioned by day, to avoid small files."""
        is_partitioned_by_day = self.partition_columns == DAY_PARTITION_COLUMNS
        return (
            df.hint("rebalance", self.partition_column) if is_partitioned_by_day else df
        )

    def rewrite_days(
        self, dates: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the rows for ``dates`` and overwrite them with the result.

        Only the affected partitions are read and written. In a table partitioned only by month,
        that includes the month's other days. The write does not repartition, so ``transform``
        should pass any rows it shuffles through :meth:`gathered`.
        """
        date_predicate = sql_in_predicate(DATE_OF_HOUR, dates)
        if self.partition_columns == DAY_PARTITION_COLUMNS:
            affected_partitions = dates
            updated_df = transform(self.read(dates))
        else:
            affected_partitions = {date[:7] for date in dates}
            stored_df = self.read(affected_partitions)
            unchanged_df = stored_df.filter(f"NOT {date_predicate}")
            updated_df = transform(stored_df.filter(date_predicate)).unionByName(
                unchanged_df
            )
        self.replace_partitions(updated_df, affected_partitions)


def ensure_summary_table(
    spark: SparkSession,
    name: str,
    *columns: str,
    partition_by: Sequence[str] = (),
    seq_type: str = _COLUMN_TYPES["seq"],
) -> SummaryTable:
    """Get or create a summary table, adding any missing columns.

    By default, a new table is partitioned by month, and also by day if it is per station.
    """
    per_station = "station_id" in columns
    partition_columns = partition_by or (
        DAY_PARTITION_COLUMNS if per_station else MONTH_PARTITION_COLUMNS
    )
    types = _COLUMN_TYPES | {"seq": seq_type}
    schema = StructType.fromDDL(
        ", ".join(f"{c} {types[c]}" for c in (*columns, *partition_columns))
    )
    summary = SummaryTable.ensure(spark, name, schema, partition_columns)
    if summary.is_per_station() != per_station:
        raise ValueError(
            f"{name} can't hold both hours per station and hours of all stations."
        )
    summary.widen(schema[: len(columns)])
    if "seq" in columns and summary.schema["seq"].dataType != schema["seq"].dataType:
        raise ValueError(
            f"{name} can't rank both numbered bulletins and lines of files."
        )
    return summary
