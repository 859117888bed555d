"""Queries that replay historical data through the streaming jobs, restarting after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hourcast.jobs.summary_tables import HOUR_COLUMNS, STATION_HOUR_COLUMNS
from hourcast.sources.feed_files import restore_feed_folder, stored_names
from hourcast.sources.inputs import (
    get_table_path,
    read_bulletins,
    read_feed_lines,
    read_observations,
)
from hourcast.storage.workspace import Workspace
from hourcast.streaming import busts, feed, monitor, resends, sessions, summary
from hourcast.streaming.replay import replay


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly summary incrementally as bulletin files arrive."""
    input_dir, sink_options = _create_stream_locations(spark)
    job = partial(summary.update_hourly_summary, spark, input_dir, **sink_options)
    table = replay({input_dir: read_bulletins(spark, data_dir)}, "received_at", job)
    return table.read().select(*HOUR_COLUMNS)


def stream_station_summary(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-11-10 00:00:00"
) -> DataFrame:
    """Update the station summary incrementally, restarting the stream at ``stop_at``."""
    input_dir, sink_options = _create_stream_locations(spark)
    job = partial(summary.update_station_summary, spark, input_dir, **sink_options)
    table = replay(
        {input_dir: read_bulletins(spark, data_dir)}, "received_at", job, [stop_at]
    )
    return table.read().select(*STATION_HOUR_COLUMNS, "seq")


def stream_feed_folder_summary(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-11-10 00:00:00"
) -> DataFrame:
    """Update the hourly summary as feed files land, restarting the stream at ``stop_at``."""
    input_dir, sink_options = _create_stream_locations(spark)
    lines = read_feed_lines(spark, data_dir)
    file_names = stored_names(lines)
    is_before_cutoff = col("first_landed") < lit(stop_at).cast("timestamp_ntz")
    for batch_index, batch_filter in enumerate([is_before_cutoff, ~is_before_cutoff]):
        restore_feed_folder(
            lines,
            file_names.filter(batch_filter),
            f"{input_dir}/delivery-{batch_index}",
        )
        table = summary.update_from_files(spark, input_dir, **sink_options)
    return table.read().select(*HOUR_COLUMNS)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each feed line exactly once and count the lines by file and destination."""
    input_dir, sink_options = _create_stream_locations(spark)
    job = partial(feed.route_lines, spark, input_dir, **sink_options)
    return replay(
        {input_dir: read_feed_lines(spark, data_dir)}, "landed_at", job
    ).count_per_file()


def stream_bulletin_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bulletin stream, regardless of how often or how late resends arrive."""
    input_dir, sink_options = _create_stream_locations(spark)
    job = partial(resends.pass_first_copies, spark, input_dir, **sink_options)
    return replay({input_dir: read_bulletins(spark, data_dir)}, "received_at", job)


def stream_issue_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issued, late and unusable bulletins per region over six-hour sliding windows."""
    input_dir, sink_options = _create_stream_locations(spark)
    stations_path = get_table_path(data_dir, "stations")
    job = partial(
        monitor.update_issue_counts, spark, input_dir, stations_path, **sink_options
    )
    return replay({input_dir: read_bulletins(spark, data_dir)}, "received_at", job)


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's bulletins into activity sessions."""
    input_dir, sink_options = _create_stream_locations(spark)
    job = partial(sessions.track_sessions, spark, input_dir, **sink_options)
    return replay({input_dir: read_bulletins(spark, data_dir)}, "received_at", job)


def stream_forecast_busts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on observations whose wind differs from the forecast in effect by ten knots or more."""
    input_dir, sink_options = _create_stream_locations(spark)
    history_by_dir = {
        f"{input_dir}/bulletins": read_bulletins(spark, data_dir),
        f"{input_dir}/observations": read_observations(spark, data_dir),
    }
    return replay(
        history_by_dir,
        "received_at",
        partial(busts.update_alerts, spark, *history_by_dir, **sink_options),
    )


def _create_stream_locations(spark: SparkSession) -> tuple[str, dict[str, str]]:
    workspace = Workspace(spark)
    sink_options = {
        "table": workspace.table("result"),
        "checkpoint": workspace.path("progress"),
    }
    return workspace.path("inbox"), sink_options
