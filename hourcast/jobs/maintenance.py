"""Summary table maintenance: upserts, backfills, compaction and legacy table migration.

All jobs rewrite only the affected partitions and are safe to rerun after a failure.
"""

import re
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from hourcast.functions import utc
from hourcast.functions.literals import sql_string_literal
from hourcast.jobs.summary_tables import (
    DATE_OF_HOUR,
    HOUR_COLUMNS,
    STATION_HOUR_COLUMNS,
    SummaryTable,
    ensure_summary_table,
)
from hourcast.jobs.withdrawal import exclude_withdrawn
from hourcast.operators.bloom import split_by_bloom_filter
from hourcast.operators.day_pieces import explode_hours, explode_hours_sorted_by_date
from hourcast.operators.reuse import cached_adaptively
from hourcast.operators.upsert import upsert
from hourcast.plans.bulletins import RANK_COLUMNS
from hourcast.plans.hours import get_covered_dates
from hourcast.plans.summary import MEASURES, summarise_by_day, partition_winners_by_day
from hourcast.sources.inputs import scan_bulletins, scan_legacy_hours
from hourcast.storage.compaction import FileCounts, compact
from hourcast.storage.tables import Table


def open_for_loads(
    spark: SparkSession,
    table: str,
    *,
    per_station: bool = True,
    seq_type: str = "BIGINT",
) -> SummaryTable:
    """Open a summary table that records each row's rank and the load that last changed it."""
    output_columns = STATION_HOUR_COLUMNS if per_station else HOUR_COLUMNS
    return ensure_summary_table(
        spark,
        table,
        *output_columns,
        *RANK_COLUMNS,
        "load_id",
        "change",
        seq_type=seq_type,
    )


def upsert_bulletins(
    summary: SummaryTable,
    bulletins: DataFrame,
    load_id: str,
    *,
    replace_unranked: bool = False,
) -> None:
    """Upsert the hours covered by new bulletins, keeping the higher-ranked row on a match.

    Each stored row includes its bulletin's rank, so earlier bulletins are not reread, late-arriving
    data never overwrites a more recently issued bulletin, and reloading is idempotent. If a matched
    row has no rank, the load fails before making any changes, unless ``replace_unranked`` is set.
    Bulletins previously withdrawn from the table are excluded.
    """
    error_message = f"{summary.name} has hours of unknown issue time, which may be newer than this load."
    on_match = f"""
        CASE
            WHEN old.seq IS NULL AND NOT {replace_unranked} THEN raise_error({sql_string_literal(error_message)})
            WHEN {_qualified_struct_sql("new", RANK_COLUMNS)} > {_qualified_struct_sql("old", RANK_COLUMNS)} THEN 'updated'
        END"""
    _merge_bulletins(
        summary, exclude_withdrawn(bulletins, summary.name), load_id, on_match
    )


def load_bulletins(
    spark: SparkSession,
    source: str,
    table: str,
    load_id: str,
    *,
    replace_unranked: bool = False,
) -> SummaryTable:
    """Upsert newly arrived bulletins from the source into a station summary.

    Migrated and appended rows have no issue time. The load fails if it matches one of these
    unranked rows, unless ``replace_unranked`` is set.
    """
    summary = open_for_loads(spark, table)
    bulletins = scan_bulletins(spark, source)
    upsert_bulletins(summary, bulletins, load_id, replace_unranked=replace_unranked)
    return summary


def merge_recomputed(
    spark: SparkSession, source: str, table: str, load_id: str
) -> SummaryTable:
    """Overwrite the stored station hours covered by the source, regardless of rank.

    Rows whose recomputed measures are identical are marked ``unchanged``.
    """
    # On a rerun, rows already written by this load keep their change label.
    on_match = f"""
        CASE
            WHEN {_qualified_struct_sql("new", MEASURES)} != {_qualified_struct_sql("old", MEASURES)} THEN 'updated'
            WHEN NOT old.load_id <=> new.load_id THEN 'unchanged'
        END"""
    summary = open_for_loads(spark, table)
    _merge_bulletins(summary, scan_bulletins(spark, source), load_id, on_match)
    return summary


def get_load_changes(summary: SummaryTable, load_id: str) -> DataFrame:
    """Return all rows with ``change`` set to the latest load's action, or ``kept`` if untouched."""
    change = when(col("load_id") == load_id, col("change")).otherwise("kept")
    return summary.read().withColumn("change", change)


def backfill_month(
    spark: SparkSession, source: str, table: str, month: str
) -> SummaryTable:
    """Rebuild one month (yyyy-MM) of a station summary, clearing it if no bulletin covers it.

    Bulletins from any month are eligible. Days outside the month are dropped before the shuffle.
    """
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is not a month of the form yyyy-MM.")
    summary = ensure_summary_table(spark, table, *STATION_HOUR_COLUMNS, *RANK_COLUMNS)
    hourly_df = summarise_by_day(
        scan_bulletins(spark, source), per_station=True, month=month
    )
    month_partitions = [
        value for value in summary.partitions() if value.startswith(month)
    ]
    summary.replace_partitions(summary.pick(hourly_df, dated=True), month_partitions)
    return summary


def migrate_legacy_table(spark: SparkSession, source: str, table: str) -> SummaryTable:
    """Migrate the legacy append-only table to the display column names and deduplicate it.

    Each station hour keeps the entire row from its latest run. ``rows_dropped`` counts the rows
    from earlier runs and retried writes that it replaces.
    """
    latest_runs = (
        scan_legacy_hours(spark, source)
        # Avoid map-side aggregation: each hour has few rows, and it would sort each task's input.
        .repartition("station_id", "hour_label")
        .groupBy("station_id", "hour_label")
        .agg(
            F.max(struct("run_id", *MEASURES)).alias("last_run"),
            expr("count(*) - 1 AS rows_dropped"),
        )
        .select("*", "last_run.*")
    )
    summary = ensure_summary_table(
        spark, table, *STATION_HOUR_COLUMNS, "run_id", "rows_dropped"
    )
    summary.replace(
        summary.pick(latest_runs).hint("rebalance", summary.partition_column)
    )
    return summary


def compact_table(spark: SparkSession, table: str) -> list[FileCounts]:
    """Compact the small files of a partitioned or unpartitioned table into a few large ones."""
    return compact(Table(spark, table))


def list_retired(spark: SparkSession, table: str) -> list[str]:
    """List the data files a table no longer references, for cleanup by a retention policy."""
    return Table(spark, table).retired_files()


def _merge_bulletins(
    summary: SummaryTable, bulletins: DataFrame, load_id: str, on_match: str
) -> None:
    per_station = summary.is_per_station()
    incoming_df = partition_winners_by_day(
        bulletins, per_station=per_station
    ).withColumn("load_id", lit(load_id))
    incoming_df = incoming_df.drop(
        *set(incoming_df.columns) - {"day", "phase", "hours", *summary.schema.names}
    )
    dates = [
        date
        for (date,) in get_covered_dates(bulletins, per_station=per_station).collect()
    ]

    def merge_with_existing(existing_df: DataFrame) -> DataFrame:
        if not per_station:
            updates_df = summary.pick(explode_hours(incoming_df))
            return summary.gathered(
                upsert(existing_df, updates_df, ("hour_label",), on_match)
            )
        # Station days that are new to the table need no join and are already partitioned correctly.
        incoming_days = incoming_df.withColumn("_date", utc.day_label("day"))
        existing_days = existing_df.withColumn("_date", expr(DATE_OF_HOUR))
        candidate_days, new_days = split_by_bloom_filter(
            incoming_days, existing_days, "station_id", "_date"
        )
        updates_df = summary.pick(explode_hours(candidate_days))
        upserted_df = upsert(
            existing_df, updates_df, ("station_id", "hour_label"), on_match
        )
        inserts_df = new_days.withColumn("change", lit("inserted"))
        return explode_hours_sorted_by_date(
            inserts_df, among=summary.gathered(upserted_df)
        )

    # The upsert and insert branches both read incoming_df. Spark doesn't reuse shuffles downstream
    # of a cache (such as a streaming micro-batch), so each would otherwise rank and parse it again.
    with cached_adaptively(incoming_df, eager=True) if per_station else nullcontext():
        summary.rewrite_days(
            dates, lambda df: merge_with_existing(df).select(*df.columns)
        )


def _qualified_struct_sql(alias: str, columns: Sequence[str]) -> str:
    return "struct(" + ", ".join(f"{alias}.{column}" for column in columns) + ")"
