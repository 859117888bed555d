"""Hourly summary of observed weather, for comparison with the forecast summary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, mode

from hourcast.functions import parsing, utc
from hourcast.operators.latest import get_latest_per_key
from hourcast.operators.reuse import evaluate_once
from hourcast.plans.bulletins import with_clouds, with_wind
from hourcast.plans.hours import drop_missing_stations


def get_valid_observations(observations: DataFrame) -> DataFrame:
    """Parse ``observed_time`` and keep the observations with a station and a valid time."""
    observed_time = parsing.parse_time("observed_time")
    parsed = evaluate_once(
        drop_missing_stations(observations), "observed_time", observed_time
    )
    return parsed.filter("observed_time IS NOT NULL")


def hourly_summary(observations: DataFrame) -> DataFrame:
    """Compute the four measures per station and clock hour from deduplicated observations.

    Only the last observation received for each station and time is kept, so corrections replace
    earlier values and redeliveries count once. This also limits an hour to one row per second.
    """
    latest_observations = get_latest_per_key(
        get_valid_observations(observations),
        ("station_id", "observed_time"),
        ("received_at", "obs_id"),
    )
    return (
        with_clouds(with_wind(latest_observations))
        .groupBy("station_id", utc.epoch_hour("observed_time").alias("hour_label"))
        .agg(
            expr("count(*) AS report_count"),
            expr("CAST(avg(wind_speed) AS DECIMAL(3, 1)) AS avg_wind_speed"),
            mode("wind_direction", deterministic=True).alias("common_direction"),
            expr("max(max_cover) AS max_cover"),
            expr("sum(base_sum) DIV nullif(sum(base_count), 0) AS avg_base_height"),
        )
        .withColumn("hour_label", utc.hour_label("hour_label"))
    )
