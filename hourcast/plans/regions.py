"""Regional reports aggregated from each station's current forecast.

``forecast`` is the output of :func:`hourcast.plans.hours.get_current_forecast`. Stations that are
unregistered or have no region form one group with a null name. Large regions are pre-aggregated
by wind direction before any shuffle by region.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.functions import utc, wind
from hourcast.operators import histograms
from hourcast.operators.day_pieces import explode_hours
from hourcast.plans.bulletins import with_clouds
from hourcast.plans.totals import build_merge_aggregates, build_partial_aggregates


def with_region(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``region_name`` from the station registry.

    The registry grows with the data, so Spark is left to choose the join strategy by size.
    """
    return df.join(stations.select("station_id", "region_name"), "station_id", "left")


def hourly_summary(forecast: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the four measures per region and clock hour.

    Wind measures weight each station equally; the mean base height weights each layer equally.
    """
    metrics = (
        "row_count",
        "speed_sum",
        "speed_count",
        "max_cover",
        "base_sum",
        "base_count",
    )
    return (
        explode_hours(with_clouds(with_region(forecast, stations)))
        .groupBy("hour", "region_name", "wind_direction")
        .agg(*build_partial_aggregates(metrics))
        .groupBy("hour", "region_name")
        .agg(
            *build_merge_aggregates(metrics),
            histograms.weighted_mode("wind_direction", "row_count").alias("mode"),
        )
        .select(
            "region_name",
            utc.hour_label("hour").alias("hour_label"),
            expr("row_count AS station_count"),
            wind.rounded_mean_speed("speed_sum", "speed_count").alias("avg_wind_speed"),
            expr("mode AS common_direction"),
            "max_cover",
            expr("base_sum DIV nullif(base_count, 0) AS avg_base_height"),
        )
    )


def month_rollup(forecast: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up wind and cloud at each ``level``: region and month, region, month and grand total."""
    station_aggregates = (
        with_clouds(forecast)
        .withColumns(
            {
                "year_month": utc.month_of_day("day"),
                "tenths": wind.speed_to_tenths("wind_speed"),
            }
        )
        .groupBy("station_id", "year_month", "wind_direction")
        .agg(
            expr("sum(bit_count(hours)) AS row_count"),
            expr("sum(bit_count(hours) * tenths) AS speed_sum"),
            expr(
                "sum(bit_count(hours)) FILTER (WHERE tenths IS NOT NULL) AS speed_count"
            ),
            expr("max(max_cover) AS max_cover"),
        )
    )
    # Flag the first row per station and per station-month so distinct counts become additive.
    is_first_template = "row_number() OVER (PARTITION BY {} ORDER BY {}) = 1"
    flagged = station_aggregates.selectExpr(
        "*",
        f"{is_first_template.format('station_id', 'year_month, wind_direction')} AS opens_station",
        f"{is_first_template.format('station_id, year_month', 'wind_direction')} AS opens_month",
    )
    grouping_sets = (["region_name", "year_month"], ["region_name"], ["year_month"], [])
    level_sql = """
        CASE grouping(region_name) * 2 + grouping(year_month)
            WHEN 0 THEN 'region_month' WHEN 1 THEN 'region' WHEN 2 THEN 'month' ELSE 'total'
        END"""
    metrics = ("row_count", "speed_sum", "speed_count", "max_cover")
    group_keys = ("level", "region_name", "year_month")
    return (
        with_region(flagged, stations)
        .groupingSets(
            [[*keys, "wind_direction"] for keys in grouping_sets],
            *grouping_sets[0],
            "wind_direction",
        )
        .agg(
            *build_merge_aggregates(metrics),
            expr(f"{level_sql} AS level"),
            expr(
                "if(grouping(year_month) = 0, count_if(opens_month), count_if(opens_station))"
                " AS station_count"
            ),
        )
        .groupBy(*group_keys)
        .agg(
            expr("sum(row_count) AS hour_count"),
            expr("sum(station_count) AS station_count"),
            wind.mean_speed("sum(speed_sum)", "sum(speed_count)").alias(
                "mean_wind_speed"
            ),
            histograms.weighted_mode("wind_direction", "row_count").alias(
                "common_direction"
            ),
            expr("max(max_cover) AS max_cover"),
        )
    )
