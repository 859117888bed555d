"""Per-station forecast climatology reports.

``forecast`` is the output of :func:`hourcast.plans.hours.get_current_forecast`. It is partitioned
by station, so these aggregates run without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.functions import wind
from hourcast.operators import histograms
from hourcast.operators.day_pieces import explode_hours
from hourcast.operators.reuse import filter_once
from hourcast.plans.bulletins import with_clouds
from hourcast.plans.totals import build_merge_aggregates, build_partial_aggregates

# Wind rose bins: sector width in degrees and the lower bound of each speed band in knots.
SECTOR_DEGREES = 30
SPEED_BANDS = (0, 5, 10, 20, 30)

# Ceiling height bands, in feet.
CEILING_BANDS = {
    "below_500": "ceiling_ft < 500",
    "from_500": "ceiling_ft BETWEEN 500 AND 999",
    "from_1000": "ceiling_ft BETWEEN 1000 AND 2999",
    "from_3000": "ceiling_ft >= 3000",
    "no_ceiling": "ceiling_ft IS NULL",
}


def wind_rose(forecast: DataFrame) -> DataFrame:
    """Count each station's hours by direction sector (labelled by its centre) and speed band."""
    sector_index_sql = (
        f"(wind_direction + {SECTOR_DEGREES // 2}) % 360 DIV {SECTOR_DEGREES}"
    )
    band_cases_sql = " ".join(
        f"WHEN wind_speed >= {lower_bound} THEN {lower_bound}"
        for lower_bound in reversed(SPEED_BANDS)
    )
    return (
        filter_once(forecast, wind.is_valid_wind("wind_direction", "wind_speed"))
        .groupBy(
            "station_id",
            expr(f"int({sector_index_sql}) * {SECTOR_DEGREES} AS sector"),
            expr(f"CASE {band_cases_sql} END AS speed_band"),
        )
        .agg(expr("sum(bit_count(hours)) AS hour_count"))
        .selectExpr(
            "*", "hour_count / sum(hour_count) OVER (PARTITION BY station_id) AS share"
        )
    )


def ceiling_profile(forecast: DataFrame) -> DataFrame:
    """Compute ceiling band counts, median ceiling and mean cover per station and UTC hour of day.

    Each group has one value per calendar day, which bounds the cost of the exact median.
    """
    return (
        explode_hours(with_clouds(forecast))
        .groupBy("station_id", "hour_of_day")
        .agg(
            *(
                expr(f"count_if({predicate}) AS {band}")
                for band, predicate in CEILING_BANDS.items()
            ),
            expr("median(ceiling_ft) AS median_ceiling_ft"),
            expr("avg(max_cover) AS mean_max_cover"),
        )
    )


def local_days(forecast: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate wind and cloud per station and local date; DST transition days have 23 or 25 hours.

    Stations without a valid IANA time zone in the registry fall back to UTC.
    """
    valid_time_zones = stations.select("station_id", "time_zone").filter(
        "contains(time_zone, '/') AND NOT startswith(time_zone, 'SystemV/')"
        " AND try_make_timestamp_ltz(2000, 1, 1, 0, 0, 0, time_zone) IS NOT NULL"
    )
    forecast_with_zone = with_clouds(
        forecast.join(valid_time_zones, "station_id", "left")
    ).withColumn("zone_used", expr("coalesce(time_zone, 'UTC')"))
    local_seconds_sql = (
        "unix_seconds(from_utc_timestamp(timestamp_seconds(hour * 3600L), zone_used))"
    )
    group_keys = ("station_id", "local_date", "zone_used")
    min_max_metrics = ("max_wind_speed", "max_cover", "min_ceiling_ft")
    metrics = ("row_count", "speed_sum", "speed_count", *min_max_metrics)
    return (
        explode_hours(forecast_with_zone)
        .withColumn(
            "local_date",
            expr(f"date_from_unix_date(floor({local_seconds_sql} / 86400))"),
        )
        .groupBy(*group_keys, "wind_direction")
        .agg(*build_partial_aggregates(metrics))
        .groupBy(*group_keys)
        .agg(
            *build_merge_aggregates(metrics),
            histograms.weighted_mode("wind_direction", "row_count").alias("mode"),
        )
        .select(
            *group_keys,
            expr("row_count AS hour_count"),
            wind.mean_speed("speed_sum", "speed_count").alias("mean_wind_speed"),
            "max_wind_speed",
            expr("mode AS common_direction"),
            "max_cover",
            "min_ceiling_ft",
        )
    )
