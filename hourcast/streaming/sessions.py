"""Sessionize bulletins to track when each station is active or inactive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from hourcast.operators.reuse import cached
from hourcast.operators.runs import merge_intervals
from hourcast.plans.hours import STATION_KEYS, drop_missing_stations
from hourcast.sources.schemas import BULLETINS_SCHEMA
from hourcast.storage.tables import Table
from hourcast.streaming.runner import read_inbox, run_stream

# An inactivity gap longer than this ends a session.
_SESSION_GAP = "INTERVAL 30 HOURS"

_SESSIONS_SCHEMA = """
    station_id STRING, first_received TIMESTAMP_NTZ, last_received TIMESTAMP_NTZ,
    bulletin_count BIGINT, last_day STRING"""


def track_sessions(
    spark: SparkSession,
    inbox: str,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain and return a table with one row per station and session, including open sessions.

    The table is partitioned by the date of each session's last bulletin. A batch can only extend or
    merge sessions that end no more than 30 hours before its earliest bulletin, so only those
    partitions are rewritten. The new rows are first staged in ``<table>_last_batch``, and a retry
    reuses them to avoid double counting. Spark's session windows are unsuitable because they can
    only emit open sessions by re-emitting all other sessions too.
    """
    sessions = Table.ensure(spark, table, _SESSIONS_SCHEMA, "last_day")
    staging_table = Table.ensure(
        spark, f"{table}_last_batch", f"{_SESSIONS_SCHEMA}, batch_id BIGINT"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_daily_sessions(batch_df)) as daily_df:
            first_day_sql = f"string(date(min(first_received) - {_SESSION_GAP}))"
            (first_day,) = daily_df.selectExpr(first_day_sql).first()
            days = [
                day for day in sessions.partitions() if first_day and day >= first_day
            ]
            if staging_table.read().filter(col("batch_id") == batch_id).isEmpty():
                merged_df = _merge_sessions(
                    sessions.read(days).drop("last_day").unionByName(daily_df)
                )
                staging_table.replace(merged_df.withColumn("batch_id", lit(batch_id)))
        staged_df = staging_table.read().drop("batch_id")
        sessions.replace_partitions(staged_df.hint("rebalance", "last_day"), days)

    run_stream(
        read_inbox(spark, inbox, BULLETINS_SCHEMA),
        process_batch,
        checkpoint,
        interval,
        [sessions],
    )
    return sessions.read().drop("last_day")


def _aggregate_daily_sessions(bulletins: DataFrame) -> DataFrame:
    """Pre-aggregate per station and day, which is safe as a day is shorter than the session gap."""
    return (
        drop_missing_stations(bulletins)
        .groupBy("station_id", expr("date(received_at) AS received_on"))
        .agg(
            expr("min(received_at) AS first_received"),
            expr("max(received_at) AS last_received"),
            expr("count(*) AS bulletin_count"),
        )
        .drop("received_on")
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    total_count = expr("sum(bulletin_count) AS bulletin_count")
    bounds = ("first_received", "last_received")
    merged_df = merge_intervals(
        partial_sessions, STATION_KEYS, *bounds, total_count, reach=_SESSION_GAP
    )
    return merged_df.withColumn("last_day", expr("string(date(last_received))"))
