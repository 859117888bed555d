"""Withdraw bulletins from an already published summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourcast.functions import utc
from hourcast.jobs.summary_tables import (
    DATE_OF_HOUR,
    STATION_HOUR_COLUMNS,
    SummaryTable,
)
from hourcast.operators.bloom import split_by_bloom_filter
from hourcast.operators.reuse import checkpointed, evaluate_once
from hourcast.plans.hours import explode_dates
from hourcast.plans.summary import summarise
from hourcast.sources.inputs import scan_bulletins, scan_withdrawals
from hourcast.storage.tables import Table

_KEY_COLUMNS = ["station_id", "hour_label"]
_WITHDRAWN_HOURS_SCHEMA = "station_id STRING, hour_label STRING, withdrawn_seq BIGINT"


def withdraw_listed(
    spark: SparkSession, source: str, withdrawals: str, table: str
) -> SummaryTable:
    """Withdraw the bulletins whose ``seq`` is listed at the location ``withdrawals``.

    ``source`` must contain all the bulletins that the station summary was built from.
    """
    return apply_withdrawals(
        scan_bulletins(spark, source), scan_withdrawals(spark, withdrawals), table
    )


def apply_withdrawals(
    bulletins: DataFrame, withdrawals: DataFrame, table: str
) -> SummaryTable:
    """Recompute each hour won by a withdrawn bulletin, or delete it if no bulletin remains.

    Withdrawals are first appended to ``<table>_withdrawn``, and that entire log is then applied. A
    rerun therefore completes an interrupted job, and no later withdrawal or load can restore a
    bulletin. Only the affected stations and days are recomputed, and only those days are rewritten.
    Unaffected hours are copied without a shuffle.
    """
    spark = bulletins.sparkSession
    summary = SummaryTable(spark, table)
    withdrawal_log = Table.ensure(spark, f"{table}_withdrawn", "seq BIGINT")
    withdrawal_log.append(
        withdrawals.select("seq")
        .distinct()
        .join(withdrawal_log.read(), "seq", "left_anti")
    )

    maybe_withdrawn_df, _ = split_by_bloom_filter(
        summary.read(), withdrawal_log.read(), "seq"
    )
    withdrawn_df = maybe_withdrawn_df.join(withdrawal_log.read(), "seq", "left_semi")
    affected_hours_df = checkpointed(
        withdrawn_df.select(*_KEY_COLUMNS, col("seq").alias("withdrawn_seq"))
    )
    history_table = Table.ensure(
        spark, f"{table}_withdrawn_hours", _WITHDRAWN_HOURS_SCHEMA
    )
    history_table.append(
        affected_hours_df.join(history_table.read(), _KEY_COLUMNS, "left_anti")
    )

    dates = [
        date
        for (date,) in affected_hours_df.selectExpr(DATE_OF_HOUR).distinct().collect()
    ]
    if not dates:
        return summary
    # Checkpoint because summarising takes three passes, each of which would reparse all bulletins.
    candidates_df = checkpointed(
        exclude_withdrawn(
            _find_replacement_candidates(bulletins, affected_hours_df), table
        )
    )
    recomputed_df = summarise(candidates_df, per_station=True)
    recomputed_df = recomputed_df.filter(utc.day_label("day").isin(dates))
    replacements_df = summary.pick(recomputed_df).join(
        affected_hours_df, _KEY_COLUMNS, "left_semi"
    )

    def replace_affected_hours(stored_df: DataFrame) -> DataFrame:
        maybe_affected_df, unaffected_df = split_by_bloom_filter(
            stored_df, affected_hours_df, *_KEY_COLUMNS
        )
        retained_df = maybe_affected_df.join(
            affected_hours_df, _KEY_COLUMNS, "left_anti"
        )
        merged_df = retained_df.unionByName(replacements_df, allowMissingColumns=True)
        return unaffected_df.unionByName(summary.gathered(merged_df))

    summary.rewrite_days(dates, replace_affected_hours)
    return summary


def exclude_withdrawn(bulletins: DataFrame, table: str) -> DataFrame:
    """Filter out the bulletins that have been withdrawn from a summary table."""
    spark = bulletins.sparkSession
    log_table_name = f"{table}_withdrawn"
    if not spark.catalog.tableExists(log_table_name):
        return bulletins
    return bulletins.join(spark.table(log_table_name), "seq", "left_anti")


def withdrawal_report(summary: SummaryTable) -> DataFrame:
    """Return each current or deleted hour with its first withdrawn ``seq`` and its ``change``."""
    change_expr = """
        CASE
            WHEN withdrawn_seq IS NULL THEN 'kept'
            WHEN seq IS NULL THEN 'deleted'
            ELSE 'replaced'
        END AS change"""
    affected_hours_df = summary.spark.table(f"{summary.name}_withdrawn_hours")
    maybe_affected_df, unaffected_df = split_by_bloom_filter(
        summary.read(), affected_hours_df, *_KEY_COLUMNS
    )
    hours_df = maybe_affected_df.join(
        affected_hours_df, _KEY_COLUMNS, "full"
    ).unionByName(unaffected_df, allowMissingColumns=True)
    return hours_df.selectExpr(
        *STATION_HOUR_COLUMNS, "seq", "withdrawn_seq", change_expr
    )


def _find_replacement_candidates(
    bulletins: DataFrame, affected_hours_df: DataFrame
) -> DataFrame:
    """Return all bulletins for affected station-days, with some duplicates and false positives."""
    affected_days_df = affected_hours_df.selectExpr(
        "station_id", f"{DATE_OF_HOUR} AS date"
    )
    candidates_df, _ = split_by_bloom_filter(
        explode_dates(bulletins), affected_days_df, "station_id", "date"
    )
    # Prevent a later join on seq, and its shuffle, from being pushed below the Bloom filter.
    return evaluate_once(candidates_df.drop("date"), "seq", col("seq"))
