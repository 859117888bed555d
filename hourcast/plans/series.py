"""Each station's forecast as a time series of clock hours.

``forecast`` is the output of :func:`hourcast.plans.hours.get_current_forecast`. It has at most one
row per station and calendar hour, which bounds every window partition here. Most reports operate
on ranges of consecutive hours won by the same bulletin, since values are constant within a range.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.functions import clouds, utc, wind
from hourcast.operators.day_pieces import explode_hours, explode_hour_ranges
from hourcast.operators.reuse import evaluate_once
from hourcast.operators.runs import merge_intervals
from hourcast.plans.bulletins import with_clouds
from hourcast.plans.hours import STATION_KEYS

_STATION_TIME_WINDOW = "OVER (PARTITION BY station_id ORDER BY first_hour)"
_WINNER_COLUMNS = ("seq", "wind_direction", "wind_speed", "ceiling_ft")

# Far larger than the epoch hour of any timestamp with a four-digit year.
_HOUR_SPAN = 10**10


def build_hourly_series(forecast: DataFrame) -> DataFrame:
    """Return the winning bulletin's wind, cover and ceiling per station and covered clock hour."""
    return explode_hours(with_clouds(forecast)).select(
        "station_id",
        "hour_label",
        "seq",
        "issue_time",
        "wind_direction",
        "wind_speed",
        "max_cover",
        "ceiling_ft",
    )


def build_timeline(forecast: DataFrame) -> DataFrame:
    """Merge consecutive station hours won by the same bulletin into non-overlapping periods."""
    hour_ranges = explode_hour_ranges(with_clouds(forecast))
    periods = merge_intervals(
        hour_ranges, (*STATION_KEYS, *_WINNER_COLUMNS), "first_hour", "last_hour"
    )
    return _format_periods(periods, *_WINNER_COLUMNS)


def low_ceiling_spells(forecast: DataFrame) -> DataFrame:
    """Return periods of consecutive low-ceiling hours, merged across bulletins."""
    low_ceiling_ranges = explode_hour_ranges(
        with_clouds(forecast).filter(clouds.is_low_ceiling("ceiling_ft"))
    )
    periods = merge_intervals(
        low_ceiling_ranges,
        STATION_KEYS,
        "first_hour",
        "last_hour",
        expr("min(ceiling_ft) AS min_ceiling_ft"),
        expr("max(wind_speed) AS max_wind_speed"),
        expr("count(DISTINCT seq) AS bulletin_count"),
    )
    return _format_periods(
        periods, "min_ceiling_ft", "max_wind_speed", "bulletin_count"
    )


def convective_spells(forecast: DataFrame) -> DataFrame:
    """Return periods of consecutive convective-cloud hours, with their cumulonimbus hour counts."""
    parsed = evaluate_once(
        forecast, "towers", clouds.convective_layers("cloud_coverage")
    )
    cumulonimbus_hours_sql = (
        "if(array_contains(towers.cloud_type, 'CB'), last_hour - first_hour + 1, 0)"
    )
    min_base_sql = "array_min(filter(towers.base_height, height -> height >= 0))"
    periods = merge_intervals(
        explode_hour_ranges(parsed.filter("array_size(towers) > 0")),
        STATION_KEYS,
        "first_hour",
        "last_hour",
        expr(f"sum({cumulonimbus_hours_sql}) AS cumulonimbus_hours"),
        expr(f"min({min_base_sql}) AS min_base_height"),
        expr("max(wind_speed) AS max_wind_speed"),
    )
    return _format_periods(
        periods, "cumulonimbus_hours", "min_base_height", "max_wind_speed"
    )


def find_gaps(forecast: DataFrame) -> DataFrame:
    """Return the gaps in each station's series, with the winning ``seq`` before and after each."""
    return (
        explode_hour_ranges(forecast)
        .selectExpr(
            "station_id",
            "last_hour",
            f"lead(first_hour) {_STATION_TIME_WINDOW} - last_hour - 1L AS missing_hours",
            "seq AS seq_before",
            f"lead(seq) {_STATION_TIME_WINDOW} AS seq_after",
        )
        .filter("missing_hours > 0")
        .select(
            "station_id",
            utc.hour_label("last_hour + 1").alias("first_missing"),
            utc.hour_label("last_hour + missing_hours").alias("last_missing"),
            "missing_hours",
            "seq_before",
            "seq_after",
        )
    )


def fill_gaps(forecast: DataFrame, max_stale_hours: int = 6) -> DataFrame:
    """Return the hourly series with each gap forward-filled for up to ``max_stale_hours``.

    ``hours_stale`` is the number of hours since the last covered hour, or 0 for a covered hour.
    No rows are added after a station's final hour.
    """
    gap_end_sql = f"coalesce(lead(first_hour) {_STATION_TIME_WINDOW} - 1, last_hour)"
    return (
        explode_hour_ranges(with_clouds(forecast))
        .selectExpr(
            "*", f"least(last_hour + {max_stale_hours}, {gap_end_sql}) AS carried_to"
        )
        .selectExpr("*", "explode(sequence(first_hour, carried_to)) AS hour")
        .select(
            "station_id",
            utc.hour_label("hour").alias("hour_label"),
            *_WINNER_COLUMNS,
            expr("greatest(hour - last_hour, 0) AS hours_stale"),
        )
    )


def wind_shifts(
    forecast: DataFrame, min_knots: int = 10, min_degrees: int = 60
) -> DataFrame:
    """Return the hours whose wind differs sharply from the previous hour's.

    A speed shift is a change of at least ``min_knots``. A direction shift is a change of at least
    ``min_degrees`` while either hour's speed is at least ``min_knots``; direction changes in light
    wind are ignored.
    """
    wind_struct_sql = "struct(last_hour, wind_speed, wind_direction)"
    is_windy = f"greatest(wind_speed, before.wind_speed) >= {min_knots}"
    is_speed_shift = f"abs(speed_change) >= {min_knots}"
    is_direction_shift = f"turn_degrees >= {min_degrees} AND {is_windy}"
    shift_kind_sql = f"""
        CASE
            WHEN {is_speed_shift} AND {is_direction_shift} THEN 'both'
            WHEN {is_speed_shift} THEN 'speed'
            WHEN {is_direction_shift} THEN 'direction'
        END"""
    return (
        explode_hour_ranges(forecast)
        .selectExpr("*", f"lag({wind_struct_sql}) {_STATION_TIME_WINDOW} AS before")
        .filter("before.last_hour = first_hour - 1")
        .withColumns(
            {
                "hour_label": utc.hour_label("first_hour"),
                "speed_change": expr("wind_speed - before.wind_speed"),
                "turn_degrees": wind.angular_difference(
                    "wind_direction", "before.wind_direction"
                ),
            }
        )
        .selectExpr(
            "station_id",
            "hour_label",
            "speed_change",
            "turn_degrees",
            f"{shift_kind_sql} AS shift_kind",
        )
        .filter("shift_kind IS NOT NULL")
    )


def outlook(forecast: DataFrame, reach_hours: int = 24) -> DataFrame:
    """Compute mean wind, peak wind and minimum ceiling over a lookahead window per station hour.

    The window spans ``reach_hours``, including the current hour. It is time-based, so gaps reduce
    the number of hours it contains.
    """
    lookahead_window = (
        "OVER (PARTITION BY station_id ORDER BY hour"
        f" RANGE BETWEEN CURRENT ROW AND {reach_hours - 1} FOLLOWING)"
    )
    # Sliding frames are re-aggregated for every row, so use only plain integers. Speed and hour
    # are packed into one value whose maximum decodes to the peak speed and its earliest hour.
    packed_peak_sql = f"tenths * {_HOUR_SPAN} - hour"
    return (
        explode_hours(
            with_clouds(forecast).withColumn(
                "tenths", wind.speed_to_tenths("wind_speed")
            )
        )
        .selectExpr(
            "station_id",
            "hour_label",
            f"count(*) {lookahead_window} AS hour_count",
            f"avg(tenths) {lookahead_window} / 10 AS mean_wind_speed",
            f"max({packed_peak_sql}) {lookahead_window} AS peak",
            f"min(ceiling_ft) {lookahead_window} AS min_ceiling_ft",
        )
        .selectExpr("*", f"smallint(rint(peak / {_HOUR_SPAN})) AS peak_tenths")
        .select(
            "station_id",
            "hour_label",
            "hour_count",
            "mean_wind_speed",
            expr("CAST(peak_tenths * 0.1 AS DECIMAL(3, 1)) AS max_wind_speed"),
            utc.hour_label(f"peak_tenths * {_HOUR_SPAN} - peak").alias("peak_hour"),
            "min_ceiling_ft",
        )
    )


def _format_periods(periods: DataFrame, *value_columns: str) -> DataFrame:
    return periods.select(
        "station_id",
        utc.hour_label("first_hour").alias("first_hour"),
        utc.hour_label("last_hour").alias("last_hour"),
        expr("last_hour - first_hour + 1L AS hour_count"),
        *value_columns,
    )
