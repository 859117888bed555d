"""Column expressions for parsed wind directions and speeds."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_valid_wind(direction: str, speed: str) -> Column:
    """Check that the direction is in [0, 360] and the speed is non-negative."""
    return expr(f"coalesce({direction} BETWEEN 0 AND 360 AND {speed} >= 0, false)")


def angular_difference(first: str, second: str) -> Column:
    """Return the smaller angle between two directions; null unless both are in [0, 360]."""
    return expr(
        f"CASE WHEN {first} BETWEEN 0 AND 360 AND {second} BETWEEN 0 AND 360"
        f" THEN 180 - abs(180 - abs({first} - {second})) END"
    )


def speed_to_tenths(speed: str) -> Column:
    """Convert a speed to integer tenths of a knot, which sum exactly and faster than decimals."""
    return expr(f"bigint({speed} * 10)")


def mean_speed(tenths_sum: str, count: str) -> Column:
    """Return the unrounded mean speed in knots, or null if ``count`` is zero."""
    return expr(f"try_divide({tenths_sum}, 10 * {count})")


def rounded_mean_speed(tenths_sum: str, count: str) -> Column:
    """Return the mean, rounded half-up to five decimals then one, like ``round(avg(speed), 1)``."""
    mean = f"try_divide(CAST({tenths_sum} AS DECIMAL(19, 0)), 10 * {count})"
    return expr(f"CAST(round(round({mean}, 5), 1) AS DECIMAL(3, 1))")
