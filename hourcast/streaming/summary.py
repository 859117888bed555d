"""Incrementally update a summary table as bulletin files arrive.

The table serves as the state: each row stores the rank of its selected bulletin, so any hour can
still be revised and batch retries are idempotent. Only the partitions affected by a batch are
rewritten. Rejected bulletins go to ``<table>_quarantine``.
"""

from pyspark.sql import DataFrame, SparkSession

from hourcast.jobs.feed_hours import FILE_LINE_COLUMNS
from hourcast.jobs.maintenance import open_for_loads, upsert_bulletins
from hourcast.jobs.summary_tables import SummaryTable
from hourcast.operators.reuse import cached
from hourcast.plans import feed
from hourcast.plans.bulletins import deduplicate_by_validity, get_rejected_bulletins
from hourcast.sources.feed_files import (
    LINE_POSITION_TYPE,
    contains_feed_records,
    with_line_position,
)
from hourcast.sources.schemas import BULLETINS_SCHEMA
from hourcast.streaming.runner import BatchLog, read_inbox, read_text_inbox, run_stream

_QUARANTINE_SCHEMA = f"{BULLETINS_SCHEMA}, reason STRING"
_LINE_QUARANTINE_SCHEMA = "file_name STRING, raw_line STRING, reason STRING"


def update_hourly_summary(
    spark: SparkSession,
    inbox: str,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> SummaryTable:
    """Upsert incoming bulletins into the hourly summary across all stations.

    An inbox of JSON Lines files with the feed's field names is read as in ``stream-files``.
    """
    if contains_feed_records(spark, inbox):
        return update_from_files(spark, inbox, table, checkpoint, interval=interval)
    summary = open_for_loads(spark, table, per_station=False)
    quarantine = BatchLog(spark, f"{table}_quarantine", _QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_by_validity(batch_df)) as bulletins:
            quarantine.add(
                get_rejected_bulletins(bulletins).hint("rebalance"), batch_id
            )
            upsert_bulletins(summary, bulletins, f"batch {batch_id}")

    run_stream(
        read_inbox(spark, inbox, BULLETINS_SCHEMA),
        process_batch,
        checkpoint,
        interval,
        [quarantine.table],
    )
    return summary


def update_from_files(
    spark: SparkSession,
    inbox: str,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> SummaryTable:
    """Update the hourly summary across all stations from incoming JSON Lines feed files.

    Ties between equally recent bulletins are broken by the greatest file name, regardless of
    arrival order, then by the later line. Corrupt lines are also quarantined, with their file name
    and raw text.
    """
    summary = open_for_loads(
        spark, table, per_station=False, seq_type=LINE_POSITION_TYPE
    )
    quarantine = BatchLog(spark, f"{table}_quarantine", _LINE_QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(feed.parse_lines(with_line_position(batch_df))) as parsed_df:
            quarantine.add(
                feed.get_rejected_lines(parsed_df, FILE_LINE_COLUMNS).hint("rebalance"),
                batch_id,
            )
            upsert_bulletins(summary, feed.to_bulletins(parsed_df), f"batch {batch_id}")

    run_stream(
        read_text_inbox(spark, inbox),
        process_batch,
        checkpoint,
        interval,
        [quarantine.table],
    )
    return summary


def update_station_summary(
    spark: SparkSession,
    inbox: str,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> SummaryTable:
    """Upsert incoming bulletins into the per-station hourly summary."""
    summary = open_for_loads(spark, table)
    quarantine = BatchLog(spark, f"{table}_quarantine", _QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.add(
                get_rejected_bulletins(batch_df, need_station=True).hint("rebalance"),
                batch_id,
            )
            upsert_bulletins(summary, batch_df, f"batch {batch_id}")

    run_stream(
        read_inbox(spark, inbox, BULLETINS_SCHEMA),
        process_batch,
        checkpoint,
        interval,
        [quarantine.table],
    )
    return summary
