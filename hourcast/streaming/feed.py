"""Route incoming feed lines to the bulletin table or the quarantine table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hourcast.jobs.feed_loading import LINEAGE_COLUMNS
from hourcast.operators.reuse import cached
from hourcast.plans import feed
from hourcast.plans.bulletins import (
    TYPED_COLUMNS,
    VALIDITY_ERROR_SQL,
    with_times,
    with_wind,
)
from hourcast.sources.schemas import FEED_LINES_SCHEMA
from hourcast.storage.tables import Table
from hourcast.streaming.runner import read_inbox, run_stream


class RoutedLines(NamedTuple):
    """Accepted, typed bulletins and quarantined lines with their raw text and ``reason``."""

    accepted: DataFrame
    quarantined: DataFrame

    def count_per_file(self) -> DataFrame:
        """Count the accepted, unusable, corrupt and blank lines in each file."""
        quarantine_category_sql = (
            "if(reason IN ('corrupt', 'blank'), reason, 'unusable')"
        )
        categories = ("accepted", "unusable", "corrupt", "blank")
        return (
            self.accepted.selectExpr("file_name", "'accepted' AS kind")
            .union(self.quarantined.selectExpr("file_name", quarantine_category_sql))
            .groupBy("file_name")
            .agg(
                *(
                    expr(f"count_if(kind = '{category}') AS {category}_lines")
                    for category in categories
                )
            )
        )


def route_lines(
    spark: SparkSession,
    inbox: str,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> RoutedLines:
    """Append usable bulletins from incoming feed lines to a table and quarantine the rest.

    Rejected lines go to ``<table>_quarantine``. Both tables are partitioned by the date a line
    first landed, which its duplicates share. Redelivered lines, however late, and retried batches
    can therefore be deduplicated against that partition alone.
    """
    lines = read_inbox(spark, inbox, FEED_LINES_SCHEMA)
    lines = lines.withColumn("landed_on", expr("string(date(landed_at))"))
    table_names = (table, f"{table}_quarantine")
    output_dfs = _route_lines(_validate_lines(lines))
    targets = [
        Table.ensure(spark, name, df.schema, "landed_on")
        for name, df in zip(table_names, output_dfs, strict=True)
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_validate_lines(feed.deduplicate_lines(batch_df))) as validated_df:
            days = [
                day for (day,) in validated_df.select("landed_on").distinct().collect()
            ]
            for target, routed_df in zip(
                targets, _route_lines(validated_df), strict=True
            ):
                new_df = routed_df.join(
                    target.read(days), list(LINEAGE_COLUMNS), "left_anti"
                )
                target.append(new_df.hint("rebalance", "landed_on"), into=days)

    run_stream(lines, process_batch, checkpoint, interval)
    return RoutedLines(*(target.read().drop("landed_on") for target in targets))


def _validate_lines(lines: DataFrame) -> DataFrame:
    return with_wind(with_times(feed.parse_lines(lines))).selectExpr(
        *lines.columns,
        *TYPED_COLUMNS,
        f"if(status = 'ok', {VALIDITY_ERROR_SQL}, status) AS reason",
    )


def _route_lines(validated_df: DataFrame) -> RoutedLines:
    return RoutedLines(
        validated_df.filter("reason IS NULL").select(
            *LINEAGE_COLUMNS, *TYPED_COLUMNS, "landed_on"
        ),
        validated_df.filter("reason IS NOT NULL").select(
            *LINEAGE_COLUMNS, "raw_line", "reason", "landed_on"
        ),
    )
