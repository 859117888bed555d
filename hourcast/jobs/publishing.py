"""Publish summary tables built from bulletins.

Bulletins that are not eligible for any hour are quarantined. They are written unchanged, along with
the rejection reason, to ``<table>_quarantine``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hourcast.functions import utc
from hourcast.functions.literals import sql_in_predicate
from hourcast.jobs.feed_hours import publish_file_summary
from hourcast.jobs.summary_tables import (
    DAY_PARTITION_COLUMNS,
    MONTH_PARTITION_COLUMNS,
    HOUR_COLUMNS,
    STATION_HOUR_COLUMNS,
    SummaryTable,
    ensure_summary_table,
)
from hourcast.operators.latest import get_latest_per_key
from hourcast.operators.reuse import cached, checkpointed
from hourcast.plans.bulletins import (
    RANK_COLUMNS,
    deduplicate_by_validity,
    get_rejected_bulletins,
)
from hourcast.plans.summary import summarise, summarise_by_day, summarise_by_group
from hourcast.sources.feed_files import contains_feed_records
from hourcast.sources.inputs import scan_bulletins
from hourcast.storage.compaction import compact
from hourcast.storage.tables import Table

log = logging.getLogger(__name__)


def publish_hourly_summary(
    spark: SparkSession, source: str, table: str
) -> SummaryTable:
    """Append one row per hour, computed across all stations, and compact the table.

    This job is not idempotent, so each run must receive only new bulletins. The source may also be
    JSON Lines with the feed's field names, as for ``publish-files``.
    """
    if contains_feed_records(spark, source):
        return publish_file_summary(spark, source, table)
    summary = ensure_summary_table(spark, table, *HOUR_COLUMNS)
    with cached(deduplicate_by_validity(scan_bulletins(spark, source))) as bulletins:
        rejected_df = get_rejected_bulletins(bulletins).hint("rebalance")
        Table.ensure(spark, f"{table}_quarantine", rejected_df.schema).append(
            rejected_df
        )
        summary.append(summary.pick(summarise(bulletins, per_station=False)))
    compact(summary)
    return summary


def publish_station_summary(
    spark: SparkSession, source: str, table: str
) -> SummaryTable:
    """Overwrite the table with one row per station and hour in the source. Safe to rerun."""
    bulletins = scan_bulletins(spark, source)
    summary = store_station_summary(bulletins, table)
    Table.save(
        get_rejected_bulletins(bulletins, need_station=True).hint("rebalance"),
        f"{table}_quarantine",
    )
    return summary


def store_station_summary(bulletins: DataFrame, table: str) -> SummaryTable:
    """Overwrite the table, storing each winning bulletin's rank so later loads can upsert."""
    summary = ensure_summary_table(
        bulletins.sparkSession, table, *STATION_HOUR_COLUMNS, *RANK_COLUMNS
    )
    summary.replace(
        summary.pick(summarise_by_day(bulletins, per_station=True), dated=True)
    )
    return summary


def append_monthly_runs(spark: SparkSession, source: str, table: str) -> SummaryTable:
    """Backfill monthly runs, each covering only the bulletins received in its month.

    Each run appends its hourly summary as a new ``run_month`` partition. The latest stored run
    stays open: new bulletins for its month are upserted by rank, even if the source no longer has
    the earlier ones. Older runs are immutable. Hours that late-arriving bulletins would have
    changed in those runs are written to ``<table>_late``, and a warning is logged.
    """
    summary = ensure_summary_table(
        spark, table, *HOUR_COLUMNS, *RANK_COLUMNS, partition_by=["run_month"]
    )
    closed_predicate = sql_in_predicate("run_month", sorted(summary.partitions())[:-1])
    received_month = utc.month_of_label("date(received_at)")
    bulletins = scan_bulletins(spark, source).withColumn("run_month", received_month)
    stored_df = summary.read().withColumn("is_stored", lit(True))
    incoming_df = summary.pick(summarise_by_group(bulletins, "run_month"))
    incoming_df = incoming_df.withColumn("is_stored", lit(False))
    key_columns = ("run_month", "hour_label")
    merged_df = checkpointed(
        get_latest_per_key(
            stored_df.unionByName(incoming_df),
            key_columns,
            (*RANK_COLUMNS, "is_stored"),
        )
    )

    changes_df = merged_df.filter("NOT is_stored").drop("is_stored")
    changed_months = sorted(
        changes_df.selectExpr("run_month", f"{closed_predicate} AS is_closed")
        .distinct()
        .collect()
    )
    if any(is_closed for _, is_closed in changed_months):
        late_table = SummaryTable.ensure(spark, f"{table}_late", changes_df.schema)
        late_table.replace(
            get_latest_per_key(
                late_table.read().unionByName(changes_df.filter(closed_predicate)),
                key_columns,
                RANK_COLUMNS,
            )
        )
        log.warning(
            "%s has bulletins for runs that are closed; see %s.",
            source,
            late_table.name,
        )
    for run_month in (
        run_month for run_month, is_closed in changed_months if not is_closed
    ):
        run_df = merged_df.filter(col("run_month") == run_month).drop("is_stored")
        summary.replace_partitions(run_df.hint("rebalance"))
    compact(summary)
    return summary


def append_station_summary(
    spark: SparkSession, source: str, table: str, *, carry: str = ""
) -> SummaryTable:
    """Append one row per station and hour, with extra columns from the winning bulletin.

    ``carry`` is a comma-separated list of those columns, e.g. ``bulletin_type,layer_count``. Any
    that are missing from the table are added to its schema.
    """
    summary_df = summarise_by_day(scan_bulletins(spark, source), per_station=True)
    extra_columns = [name.strip() for name in carry.split(",") if name.strip()]
    output_df = summary_df.select(
        *STATION_HOUR_COLUMNS, *extra_columns, *DAY_PARTITION_COLUMNS
    )
    return append_station_hours(output_df, table, dated=True)


def append_station_hours(
    df: DataFrame, table: str, *, dated: bool = False
) -> SummaryTable:
    """Append station summary rows with schema evolution; new columns are null in existing rows.

    If ``dated`` is set, ``df`` already has month and date columns, used only for partitioning.
    """
    summary = ensure_summary_table(
        df.sparkSession,
        table,
        *STATION_HOUR_COLUMNS,
        partition_by=MONTH_PARTITION_COLUMNS,
    )
    summary.widen((df.drop(*DAY_PARTITION_COLUMNS) if dated else df).schema)
    summary.append(summary.pick(df, dated=dated))
    return summary
