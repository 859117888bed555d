"""Count the stations and station hours with a forecast, using one compact summary row per day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.functions import utc
from hourcast.plans.hours import grid_pieces, drop_missing_stations

# 2^14 registers give a standard error below one percent in about 16 KB.
_SKETCH_BITS = 14


def daily_summaries(bulletins: DataFrame) -> DataFrame:
    """Compute bulletin hours, distinct station hours and a sketch of station IDs per UTC day.

    Each station hour belongs to one day, so the counts are additive. Only stations recur across
    days and need a HyperLogLog sketch. IDs are hashed because the sketch ignores empty strings.
    """
    return (
        grid_pieces(drop_missing_stations(bulletins))
        .groupBy("station_id", "day", "phase")
        .agg(
            expr("sum(bit_count(hours)) AS spine_rows"), expr("bit_or(hours) AS hours")
        )
        .groupBy("day")
        .agg(
            expr("sum(spine_rows) AS spine_rows"),
            expr("sum(bit_count(hours)) AS station_hours"),
            expr(
                f"hll_sketch_agg(xxhash64(station_id), {_SKETCH_BITS}) AS station_sketch"
            ),
        )
        .withColumns(
            {"day": utc.day_label("day"), "year_month": utc.month_of_day("day")}
        )
    )


def rollup_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up :func:`daily_summaries` by day, by month and overall; ``level`` gives the grain."""
    periods_sql = "explode(map('day', day, 'month', year_month, 'total', 'all')) AS (level, period)"
    return (
        summaries.selectExpr("*", periods_sql)
        .groupBy("level", "period")
        .agg(
            expr("sum(spine_rows) AS spine_rows"),
            expr(
                "hll_sketch_estimate(hll_union_agg(station_sketch)) AS station_estimate"
            ),
            expr("sum(station_hours) AS station_hour_estimate"),
        )
    )
