"""Queries for the summary table lifecycle: publishing, updating, serving and maintenance."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from hourcast.functions import utc
from hourcast.jobs import (
    feed_hours,
    feed_loading,
    maintenance,
    publishing,
    serving,
    withdrawal,
)
from hourcast.jobs.summary_tables import (
    MONTH_PARTITION_COLUMNS,
    HOUR_COLUMNS,
    STATION_HOUR_COLUMNS,
    ensure_summary_table,
)
from hourcast.operators.reuse import checkpointed
from hourcast.plans.bulletins import with_delay, with_times
from hourcast.plans.summary import summarise
from hourcast.sources.feed_files import restore_feed_folder, stored_names
from hourcast.sources.inputs import (
    get_table_path,
    read_bulletins,
    read_feed_lines,
    scan_legacy_hours,
)
from hourcast.sources.schemas import BULLETIN_TEXT_COLUMNS, BULLETINS_SCHEMA
from hourcast.storage.compaction import FileCounts, compact
from hourcast.storage.tables import Table
from hourcast.storage.workspace import Workspace


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job: append one row of wind and cloud per hour to a table, then compact it."""
    source_path = get_table_path(data_dir, "bulletins")
    summary = publishing.publish_hourly_summary(
        spark, source_path, _new_table_name(spark)
    )
    return summary.read().select(*HOUR_COLUMNS)


def station_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job per station, writing to a table partitioned by month."""
    source_path = get_table_path(data_dir, "bulletins")
    summary = publishing.publish_station_summary(
        spark, source_path, _new_table_name(spark)
    )
    return summary.read().select(*STATION_HOUR_COLUMNS)


def feed_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station summary directly from the feed, with each hour's source file and line."""
    source_path = get_table_path(data_dir, "feed_lines")
    summary = feed_loading.publish_feed_summary(
        spark, source_path, _new_table_name(spark)
    )
    return summary.read().select(*STATION_HOUR_COLUMNS, "line_id", "file_name")


def feed_folder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the feed's JSON Lines files from the archive and run the full job on them."""
    lines = read_feed_lines(spark, data_dir)
    landing_dir = Workspace(spark).path("landed")
    restore_feed_folder(lines, stored_names(lines), landing_dir)
    summary = feed_hours.publish_file_summary(
        spark, landing_dir, _new_table_name(spark)
    )
    return summary.read().select(*HOUR_COLUMNS)


def feed_new_fields_append(
    spark: SparkSession, data_dir: str, second_run_from: str = "2024-11-10 00:00:00"
) -> DataFrame:
    """Append the feed's hours in two runs; the second adds visibility and gust columns."""
    lines = read_feed_lines(spark, data_dir)
    table = _new_table_name(spark)
    is_before_cutoff = col("landed_at") < lit(second_run_from).cast("timestamp_ntz")
    feed_hours.append_run(lines.filter(is_before_cutoff), table, run_no=1)
    summary = feed_hours.append_run(
        lines.filter(~is_before_cutoff), table, ["visibility", "windGust"], 2
    )
    return summary.read().select("run_no", *HOUR_COLUMNS, "visibility", "wind_gust")


def summary_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table produced by monthly runs in append mode."""
    source_path = get_table_path(data_dir, "bulletins")
    summary = publishing.append_monthly_runs(spark, source_path, _new_table_name(spark))
    return summary.read().select("run_month", *HOUR_COLUMNS)


def summary_incremental_upsert(
    spark: SparkSession, data_dir: str, second_load_from: str = "2024-11-10 00:00:00"
) -> DataFrame:
    """Upsert the station summary in two loads by arrival time; report the second's row changes."""
    bulletins = read_bulletins(spark, data_dir)
    summary = maintenance.open_for_loads(spark, _new_table_name(spark))
    is_before_cutoff = col("received_at") < lit(second_load_from).cast("timestamp_ntz")
    maintenance.upsert_bulletins(summary, bulletins.filter(is_before_cutoff), "first")
    maintenance.upsert_bulletins(summary, bulletins.filter(~is_before_cutoff), "second")
    return maintenance.get_load_changes(summary, "second").select(
        *STATION_HOUR_COLUMNS, "seq", "change"
    )


def summary_bulletin_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw bulletins dated after their arrival and report the effect on each station hour."""
    bulletins = read_bulletins(spark, data_dir)
    table = publishing.store_station_summary(bulletins, _new_table_name(spark)).name
    postdated = with_delay(with_times(bulletins)).filter("delay_micros < 0")
    return withdrawal.withdrawal_report(
        withdrawal.apply_withdrawals(bulletins, postdated, table)
    )


def summary_schema_evolution(
    spark: SparkSession, data_dir: str, wider_from: str = "2024-11"
) -> DataFrame:
    """Write the station summary in two appends, adding two columns from month ``wider_from``."""
    station_hours = summarise(read_bulletins(spark, data_dir), per_station=True)
    table = _new_table_name(spark)
    is_before_cutoff = col("year_month") < wider_from
    evolved_columns = (*STATION_HOUR_COLUMNS, "bulletin_type", "layer_count")
    publishing.append_station_hours(
        station_hours.filter(is_before_cutoff).select(*STATION_HOUR_COLUMNS), table
    )
    summary = publishing.append_station_hours(
        station_hours.filter(~is_before_cutoff).select(*evolved_columns), table
    )
    return summary.read().select(*evolved_columns)


def legacy_table_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy append-only table to the display names, keeping each hour's latest run."""
    source_path = get_table_path(data_dir, "legacy_hours")
    summary = maintenance.migrate_legacy_table(
        spark, source_path, _new_table_name(spark)
    )
    return summary.read().select(*STATION_HOUR_COLUMNS, "run_id", "rows_dropped")


def legacy_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recomputed station hours into the migrated table and report each row's change type."""
    source_path = get_table_path(data_dir, "bulletins")
    table = _create_migrated_table(spark, data_dir)
    summary = maintenance.merge_recomputed(spark, source_path, table, "merge")
    return maintenance.get_load_changes(summary, "merge").select(
        *STATION_HOUR_COLUMNS, "change"
    )


def summary_month_backfill(
    spark: SparkSession, data_dir: str, month: str = "2024-10"
) -> DataFrame:
    """Return the migrated table with one month backfilled from the bulletins."""
    source_path = get_table_path(data_dir, "bulletins")
    table = _create_migrated_table(spark, data_dir)
    summary = maintenance.backfill_month(spark, source_path, table, month)
    origin_sql = "if(run_id IS NULL, 'rebuilt', 'legacy') AS origin"
    return summary.read().selectExpr(*STATION_HOUR_COLUMNS, origin_sql)


def summary_compaction(
    spark: SparkSession, data_dir: str, writers: int = 16
) -> DataFrame:
    """Write the legacy rows in parallel, compact them, and return monthly totals and file counts."""
    month = utc.month_of_label("hour_label").alias("year_month")
    legacy_hours = scan_legacy_hours(
        spark, get_table_path(data_dir, "legacy_hours")
    ).select("*", month)
    columns = ("run_id", *STATION_HOUR_COLUMNS)
    summary = ensure_summary_table(
        spark, _new_table_name(spark), *columns, partition_by=MONTH_PARTITION_COLUMNS
    )
    summary.append(
        legacy_hours.repartition(max(writers, spark.sparkContext.defaultParallelism))
    )
    file_counts = _file_counts_to_df(spark, compact(summary))
    speed_sum_sql = (
        "CAST(sum(CAST(average_wind_speed AS DECIMAL(10, 1))) AS DECIMAL(20, 1))"
    )
    totals = (
        summary.read()
        .groupBy(month)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT station_id, hour_label) AS station_hours"),
            expr(f"{speed_sum_sql} AS speed_sum"),
            expr("sum(average_cloud_base_height) AS base_height_sum"),
        )
    )
    return totals.join(file_counts, "year_month")


def unpartitioned_table_compaction(
    spark: SparkSession,
    data_dir: str,
    second_from: str = "2024-11-10 00:00:00",
    writers: int = 16,
) -> DataFrame:
    """Append to, compact and vacuum an unpartitioned table twice; return totals for each round."""
    bulletins = read_bulletins(spark, data_dir)
    store = Table.ensure(spark, Workspace(spark).table("bulletins"), BULLETINS_SCHEMA)
    is_before_cutoff = col("received_at") < lit(second_from).cast("timestamp_ntz")
    null_count_sql = " + ".join(
        f"int({column} IS NULL)" for column in BULLETIN_TEXT_COLUMNS
    )

    def append_and_compact(round_no: int, batch: DataFrame) -> DataFrame:
        store.append(
            batch.repartition(max(writers, spark.sparkContext.defaultParallelism))
        )
        (compaction_counts,) = maintenance.compact_table(spark, store.name)
        # This table has no concurrent readers, so no grace period is needed.
        store.free_replaced(grace_seconds=0)
        file_counts = compaction_counts._asdict() | {
            "leftover_files": len(store.retired_files())
        }
        totals = store.read().selectExpr(
            f"{round_no} AS round_no",
            "count(*) AS row_count",
            "count(DISTINCT seq) AS seq_count",
            f"coalesce(sum({null_count_sql}), 0) AS null_texts",
            f"coalesce(sum(length(concat_ws('', {', '.join(BULLETIN_TEXT_COLUMNS)}))), 0) AS text_length",
            *(
                f"{count}L AS {name}"
                for name, count in file_counts.items()
                if name != "partition"
            ),
        )
        return checkpointed(totals)

    first_totals = append_and_compact(1, bulletins.filter(is_before_cutoff))
    return first_totals.union(
        append_and_compact(2, bulletins.filter(~is_before_cutoff))
    )


def summary_period_read(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-10-25 00:00:00",
    end: str = "2024-11-05 00:00:00",
) -> DataFrame:
    """Read a forecast period from the stored station summary, ordered by time."""
    summary = publishing.store_station_summary(
        read_bulletins(spark, data_dir), _new_table_name(spark)
    )
    return serving.read_period(spark, summary.name, start, end)


def station_day_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested JSON document per station and day, and read the export back."""
    export_dir = Workspace(spark).path("export")
    serving.export_station_days(
        spark, get_table_path(data_dir, "bulletins"), export_dir
    )
    return serving.read_station_days(spark, export_dir)


def _new_table_name(spark: SparkSession) -> str:
    return Workspace(spark).table("summary")


def _create_migrated_table(spark: SparkSession, data_dir: str) -> str:
    source_path = get_table_path(data_dir, "legacy_hours")
    return maintenance.migrate_legacy_table(
        spark, source_path, _new_table_name(spark)
    ).name


def _file_counts_to_df(spark: SparkSession, counts: list[FileCounts]) -> DataFrame:
    schema = pa.schema(
        {"partition": "string", "files_before": "int64", "files_after": "int64"}
    )
    arrow_table = pa.Table.from_pylist(
        [partition_counts._asdict() for partition_counts in counts], schema
    )
    return spark.createDataFrame(arrow_table).withColumnRenamed(
        "partition", "year_month"
    )
