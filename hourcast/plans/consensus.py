"""Metrics over all bulletins that cover an hour, including superseded and resent ones.

Bulletins that cover the same hours are pre-aggregated, and only the partial aggregates are exploded
into hours, so no query here produces a row per bulletin and hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr

from hourcast.functions import utc, wind
from hourcast.operators import histograms
from hourcast.operators.day_pieces import count_per_hour, explode_hours
from hourcast.plans.bulletins import with_clouds, with_wind
from hourcast.plans.hours import STATION_DAY_KEYS, grid_pieces, drop_missing_stations
from hourcast.plans.totals import build_merge_aggregates, build_partial_aggregates

_DIRECTION_WEIGHT_SQL = "if(wind_direction IS NULL, 0, counts[hour_of_day])"


def hourly_metrics(bulletins: DataFrame) -> DataFrame:
    """Compute mean speed, most common direction, maximum cover and mean cloud base per grid hour.

    Wind metrics count each bulletin once, regardless of its layers; cloud metrics count each layer.
    """
    metrics = (
        "row_count",
        "speed_sum",
        "speed_count",
        "max_cover",
        "base_sum",
        "base_count",
    )
    pieces = grid_pieces(with_clouds(with_wind(bulletins)))
    per_interval = pieces.groupBy("day", "phase", "hours", "wind_direction").agg(
        *build_partial_aggregates(metrics)
    )
    return (
        explode_hours(per_interval)
        .groupBy("hour_label", "wind_direction")
        .agg(*build_merge_aggregates(metrics))
        .groupBy("hour_label")
        .agg(
            *build_merge_aggregates(metrics),
            histograms.weighted_mode("wind_direction", "row_count").alias("mode"),
        )
        .select(
            "hour_label",
            expr("row_count AS bulletin_count"),
            wind.rounded_mean_speed("speed_sum", "speed_count").alias("avg_wind_speed"),
            expr("mode AS common_direction"),
            "max_cover",
            expr("try_divide(double(base_sum), base_count) AS avg_base_height"),
        )
    )


def direction_counts(bulletins: DataFrame) -> DataFrame:
    """Count and rank wind directions per grid hour; a null direction has count 0 and ranks last."""
    per_direction = count_per_hour(grid_pieces(with_wind(bulletins)), "wind_direction")
    window_sql = f"PARTITION BY hour, phase ORDER BY {_DIRECTION_WEIGHT_SQL} DESC, wind_direction"
    return explode_hours(per_direction).selectExpr(
        "hour_label",
        f"row_number() OVER ({window_sql}) AS direction_rank",
        "wind_direction",
        f"{_DIRECTION_WEIGHT_SQL} AS direction_count",
    )


def direction_mode(bulletins: DataFrame) -> DataFrame:
    """Return the most common wind direction per station hour, with counts of bulletin agreement.

    The 24 hours of each station day are aggregated as columns of one row and exploded at the end.
    """
    pieces = grid_pieces(with_wind(drop_missing_stations(bulletins)))
    per_direction = count_per_hour(pieces, "station_id", "wind_direction")
    vote_cols = {
        f"votes_{hour}": expr(
            f"if(wind_direction IS NOT NULL AND counts[{hour}] > 0, counts[{hour}], NULL)"
        )
        for hour in range(24)
    }
    hourly_aggregates = {
        "wind_direction": [
            histograms.weighted_mode("wind_direction", column) for column in vote_cols
        ],
        "votes": [expr(f"coalesce(max({column}), 0)") for column in vote_cols],
        "total_votes": [expr(f"coalesce(sum({column}), 0)") for column in vote_cols],
        "distinct_directions": [count(column) for column in vote_cols],
    }
    per_day = (
        per_direction.repartition(*STATION_DAY_KEYS)
        .withColumns(vote_cols)
        .groupBy(*STATION_DAY_KEYS, "phase")
        .agg(
            expr("bit_or(hours) AS hours"),
            *(array(*exprs).alias(name) for name, exprs in hourly_aggregates.items()),
        )
    )
    return explode_hours(per_day).selectExpr(
        "station_id",
        "hour_label",
        *(f"{name}[hour_of_day] AS {name}" for name in hourly_aggregates),
    )


def speed_quantiles(bulletins: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 wind speed per station and month, weighted by forecast hours.

    Wind speed has fewer than 2,000 distinct values, so an exact histogram is as small as a sketch.
    """
    keys = ("station_id", "year_month")
    histogram = (
        grid_pieces(with_wind(drop_missing_stations(bulletins)))
        .withColumn("year_month", utc.month_of_day("day"))
        .groupBy(*keys, "wind_speed")
        .agg(
            expr(
                "sum(bit_count(hours)) FILTER (WHERE wind_speed IS NOT NULL) AS weight"
            )
        )
        .filter("weight > 0")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        histograms.with_cumulative_weights(histogram, keys, "wind_speed", "weight")
        .groupBy(*keys)
        .agg(
            expr("sum(weight) AS value_count"),
            *(
                histograms.quantile("wind_speed", p).alias(name)
                for name, p in quantiles.items()
            ),
        )
    )
