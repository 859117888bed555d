"""Compute anomaly scores for well-formed bulletins to detect likely typos.

Wind speed, cloud base and validity duration are compared on a log scale, where a misplaced digit or
decimal point causes the same shift at any magnitude. A value is an outlier if it lies many standard
deviations from the station's other forecasts *and* neighbouring stations show no similar anomaly at
that time, since a real storm would affect them too. Impossible values are scored on the same scale,
as are issue times later than the arrival time, which would wrongly supersede other bulletins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from hourcast.operators.numbering import with_row_number
from hourcast.operators.reuse import checkpointed, filter_once
from hourcast.plans.bulletins import (
    HOURS_COVERED,
    IS_USABLE,
    with_clouds,
    with_delay,
    with_times,
    with_wind,
)
from hourcast.plans.hours import drop_missing_stations
from hourcast.plans.weather_systems import station_cells

# Log-transformed readings. The offsets keep values near zero from looking extreme.
_LOG_READING_EXPRS = {
    "speed": "if(wind_speed >= 0, ln(wind_speed + 5), NULL)",
    "base": "if(lowest_base_ft >= 0, ln(double(lowest_base_ft) + 500), NULL)",
    "length": "ln(hours_covered + 24)",
}

# Pseudo-count and standard deviation of the prior that smooths the variance of short histories.
_PRIOR_COUNT = 5
_PRIOR_SPREAD = 0.4

_PERIOD_HOURS = 6
_IMPOSSIBLE_SCORE = 10
_SCORE_PER_HOUR_EARLY = 0.5

_IS_IMPOSSIBLE = """
    wind_direction NOT BETWEEN 0 AND 360 OR wind_speed < 0
    OR exists(layers, layer -> layer.cover NOT BETWEEN 0 AND 100 OR layer.base_height < 0)"""

_VALUE_COLUMNS = ("wind_direction", "wind_speed", "lowest_base_ft", "hours_covered")
_OUTPUT_COLUMNS = ("seq", "station_id", "issue_time", *_VALUE_COLUMNS)
_CELL_PERIOD_KEYS = ("cell_lat", "cell_lon", "period")


def rank_by_implausibility(bulletins: DataFrame, stations: DataFrame) -> DataFrame:
    """Score and rank each usable bulletin that has a station and an issue time.

    ``score`` is the highest score across all checks, in standard deviations, and ``reason`` names
    that check. ``suspicion_rank`` orders bulletins by descending score.
    """
    readings = checkpointed(extract_readings(bulletins))
    score_exprs = {
        "unusual_wind_speed": _z_score_sql("speed"),
        "unusual_cloud_base": _z_score_sql("base"),
        "unusual_validity": _z_score_sql("length"),
        "impossible_value": f"if(is_impossible, {_IMPOSSIBLE_SCORE}, 0)",
        "issued_after_arrival": f"-delay_micros / 3.6e9 * {_SCORE_PER_HOUR_EARLY}",
    }
    score_structs = ", ".join(
        f"struct(coalesce(double({score}), 0) AS score, '{reason}' AS reason)"
        for reason, score in score_exprs.items()
    )
    scored = (
        _with_log_readings(
            readings.join(
                compute_context_stats(readings, stations), ["station_id", "period"]
            )
        )
        .selectExpr(*_OUTPUT_COLUMNS, f"greatest({score_structs}) AS worst")
        .selectExpr(
            *_OUTPUT_COLUMNS, "rint(worst.score * 1000) / 1000 AS score", "worst.reason"
        )
    )
    return with_row_number(scored, [desc("score"), "seq"], "suspicion_rank")


def extract_readings(bulletins: DataFrame) -> DataFrame:
    """Extract the typed values of each well-formed bulletin and the ``period`` it starts in."""
    is_well_formed = F.expr(f"{IS_USABLE} AND issue_time IS NOT NULL")
    well_formed = filter_once(
        with_times(drop_missing_stations(bulletins)), is_well_formed
    )
    return (
        with_delay(with_clouds(with_wind(well_formed)))
        .withColumn("lowest_base_ft", F.expr("array_min(layers.base_height)"))
        .withColumn("hours_covered", F.expr(HOURS_COVERED))
        .selectExpr(
            *_OUTPUT_COLUMNS,
            "delay_micros",
            f"floor(unix_seconds(valid_from) / {_PERIOD_HOURS * 3600}) AS period",
            f"{_IS_IMPOSSIBLE} AS is_impossible",
        )
    )


def _with_log_readings(readings: DataFrame) -> DataFrame:
    """Add log readings at the point of use to avoid shuffling them, as they compress poorly."""
    return readings.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _LOG_READING_EXPRS.items())
    )


def compute_context_stats(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute all-time station statistics and the mean neighbour anomaly per station and period."""
    cells = station_cells(stations)
    periods = checkpointed(
        _aggregate_station_periods(readings).join(cells, "station_id", "left")
    )
    nearby_means = [
        f"try_divide({name}_around - {name}_anomaly, {name}_stations - 1) AS {name}_nearby"
        for name in _LOG_READING_EXPRS
    ]
    # AQE splits a skewed cell only if the join doesn't follow an aggregation on the same keys.
    totals = checkpointed(_sum_neighbourhood_anomalies(periods))
    return periods.join(totals, list(_CELL_PERIOD_KEYS), "left").selectExpr(
        "*", *nearby_means
    )


def _aggregate_station_periods(readings: DataFrame) -> DataFrame:
    """Compute each reading's count, sum and sum of squares per station, and anomaly per period."""
    moments, anomalies = {}, []
    for name in _LOG_READING_EXPRS:
        moments[f"{name}_count"] = f"count({name})"
        moments[f"{name}_sum"] = f"sum({name})"
        moments[f"{name}_squares"] = f"sum({name} * {name})"
        period_mean = f"try_divide(period_{name}_sum, period_{name}_count)"
        anomalies.append(
            f"{period_mean} - try_divide({name}_sum, {name}_count) AS {name}_anomaly"
        )
    history = [
        f"sum(period_{name}) OVER (PARTITION BY station_id) AS {name}"
        for name in moments
    ]
    return (
        _with_log_readings(readings)
        .groupBy("station_id", "period")
        .agg(*(F.expr(f"{total} AS period_{name}") for name, total in moments.items()))
        .selectExpr("*", *history)
        .selectExpr("station_id", "period", *moments, *anomalies)
    )


def _sum_neighbourhood_anomalies(periods: DataFrame) -> DataFrame:
    """Sum the anomalies over each cell's 3x3 neighbourhood without a self-join on stations."""
    totals = {}
    for name in _LOG_READING_EXPRS:
        totals[f"{name}_around"] = f"sum({name}_anomaly)"
        totals[f"{name}_stations"] = f"count({name}_anomaly)"
    return (
        periods.groupBy(*_CELL_PERIOD_KEYS)
        .agg(*(F.expr(f"{total} AS {name}") for name, total in totals.items()))
        .withColumn("cell_lat", F.expr("explode(sequence(cell_lat - 1, cell_lat + 1))"))
        .withColumn("cell_lon", F.expr("explode(sequence(cell_lon - 1, cell_lon + 1))"))
        .groupBy(*_CELL_PERIOD_KEYS)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in totals))
    )


def _z_score_sql(name: str) -> str:
    """Build SQL for the smaller absolute z-score, with or without the nearby anomaly removed."""
    # Leave-one-out: exclude the value from the history it is compared against.
    count = f"({name}_count - 1)"
    total = f"({name}_sum - {name})"
    mean = f"try_divide({total}, {count})"
    sum_squared_deviations = f"{name}_squares - {name} * {name} - {total} * {mean}"
    prior_sum_squares = f"{_PRIOR_COUNT} * pow({_PRIOR_SPREAD}, 2)"
    variance = (
        f"({sum_squared_deviations} + {prior_sum_squares}) / ({count} + {_PRIOR_COUNT})"
    )
    return f"least(abs({name} - {mean}), abs({name} - {mean} - {name}_nearby)) / sqrt({variance})"
