"""Queries on hourly bulletin coverage and the winning bulletin for each hour."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.jobs import serving
from hourcast.plans import consensus, coverage, hours, quality, summary, versions
from hourcast.sources.inputs import get_table_path, read_bulletins
from hourcast.storage.workspace import Workspace


def hour_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per usable bulletin and hour of its validity period."""
    return hours.spine(read_bulletins(spark, data_dir))


def latest_bulletin_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning bulletin and the number of candidates for each hour."""
    return summary.get_winners_with_candidate_counts(read_bulletins(spark, data_dir))


def hour_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``hour_layers`` view: each hour's winner with its cloud layers."""
    serving.create_views(read_bulletins(spark, data_dir), ["hour_layers"])
    return spark.table("hour_layers")


def hourly_cloud_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``hour_layers`` view in SQL for hourly cloud measures by cloud type."""
    serving.create_views(read_bulletins(spark, data_dir), ["hour_layers"])
    return spark.sql(serving.CLOUDS_BY_TYPE_SQL)


def all_bulletin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four hourly measures over all covering bulletins, not just the latest."""
    return consensus.hourly_metrics(read_bulletins(spark, data_dir))


def wind_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the forecast wind directions for each hour."""
    return consensus.direction_counts(read_bulletins(spark, data_dir))


def wind_direction_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station hour's modal wind direction and the agreement between issues."""
    return consensus.direction_mode(read_bulletins(spark, data_dir))


def approx_wind_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of forecast wind speed per station and month."""
    return consensus.speed_quantiles(read_bulletins(spark, data_dir))


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many stations and station hours have a forecast per day, month and overall."""
    table = Workspace(spark).table("daily_coverage")
    daily_coverage = serving.store_daily_coverage(
        spark, get_table_path(data_dir, "bulletins"), table
    )
    return coverage.rollup_by_period(daily_coverage.read())


def partition_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of month, hour and station as partition keys for the bulletin hours."""
    return quality.profile_key_skew(read_bulletins(spark, data_dir))


def fixed_lead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station hour's forecast as of six hours earlier."""
    return versions.forecast_as_of_lead(read_bulletins(spark, data_dir))


def forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each station hour's forecast."""
    return versions.revision_history(read_bulletins(spark, data_dir))


def forecast_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure wind speed stability across successive issues, per station and month."""
    return versions.stability(read_bulletins(spark, data_dir))


def prevailing_and_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station hour's prevailing forecast and the worst case from the same issue."""
    return versions.prevailing_and_worst_case(read_bulletins(spark, data_dir))


def tie_decided_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station hours whose published values depend on the input-order tiebreaker."""
    return versions.find_conflicting_ties(read_bulletins(spark, data_dir))
