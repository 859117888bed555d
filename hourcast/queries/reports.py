"""Reports on each station's current forecast."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.plans import alternates, regions, series, stations, weather_systems
from hourcast.plans.hours import get_current_forecast
from hourcast.sources.inputs import read_bulletins, read_stations


def clock_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one forecast per station and whole clock hour."""
    return series.build_hourly_series(_load_forecast(spark, data_dir))


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-overlapping intervals, each with the one bulletin in effect."""
    return series.build_timeline(_load_forecast(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a station has no forecast."""
    return series.find_gaps(_load_forecast(spark, data_dir))


def gap_filled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly series, forward-filled up to six hours into each gap."""
    return series.fill_gaps(_load_forecast(spark, data_dir))


def wind_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sharp changes in forecast wind between consecutive hours."""
    return series.wind_shifts(_load_forecast(spark, data_dir))


def rolling_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlook for the next 24 hours from each station hour."""
    return series.outlook(_load_forecast(spark, data_dir))


def low_ceiling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive hours with a ceiling below 1,000 feet."""
    return series.low_ceiling_spells(_load_forecast(spark, data_dir))


def convective_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive hours with convective cloud, which may bring thunderstorms."""
    return series.convective_spells(_load_forecast(spark, data_dir))


def low_ceiling_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group low ceilings that are adjacent in space and time into weather systems."""
    forecast = _load_forecast(spark, data_dir)
    return weather_systems.low_ceiling_systems(forecast, read_stations(spark, data_dir))


def nearest_alternate_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest alternate station for each station hour with a low ceiling."""
    return alternates.find_nearest_alternates(
        _load_forecast(spark, data_dir), read_stations(spark, data_dir)
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's share of hours by direction sector and speed band."""
    return stations.wind_rose(
        get_current_forecast(read_bulletins(spark, data_dir), read_once=True)
    )


def cloud_base_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each station's ceilings by hour of day."""
    return stations.ceiling_profile(_load_forecast(spark, data_dir))


def local_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind and cloud by station and local calendar day."""
    return stations.local_days(
        _load_forecast(spark, data_dir), read_stations(spark, data_dir)
    )


def region_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind and cloud by region and hour."""
    return regions.hourly_summary(
        _load_forecast(spark, data_dir), read_stations(spark, data_dir)
    )


def region_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up wind and cloud by region and month, with subtotals and a grand total."""
    return regions.month_rollup(
        _load_forecast(spark, data_dir), read_stations(spark, data_dir)
    )


def _load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_forecast(read_bulletins(spark, data_dir))
