"""Parse a bulletin's string fields into typed values.

Spark's casts accept far more than the feed's formats (``2024-1-1``, ``1e1``, ``NaN``), so each
string is validated against a regex first. Invalid input becomes null and never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Accepted formats, each allowing leading and trailing spaces.
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = rf"^ *\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|{_UTC_OFFSET_PATTERN})? *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?\d+(?:\.\d+)? *\z"

# Fast path: nearly all timestamps are whole minutes in UTC. For strings that pass this check,
# Spark's cast accepts only the canonical format, so skip the regex, which costs as much as the cast.
_IS_CANONICAL_TIMESTAMP_SQL = (
    "octet_length({0}) = 20 AND instr({0}, '-') = 5 AND endswith({0}, ':00Z')"
)


def parse_time(column: str) -> Column:
    """Parse an ISO-8601 timestamp, truncated to seconds. The time zone defaults to UTC."""
    trimmed = f"trim({column})"
    utc_offset = (
        f"if(substr({trimmed}, -6, 1) IN ('+', '-'), substr({trimmed}, -6), 'Z')"
    )
    normalized = f"""
        CASE
            WHEN {_IS_CANONICAL_TIMESTAMP_SQL.format(column)} THEN {column}
            WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN concat(substr({trimmed}, 1, 19), {utc_offset})
        END"""
    return expr(f"try_cast({normalized} AS TIMESTAMP_LTZ)")


def parse_direction(column: str) -> Column:
    """Parse integer degrees without a range check: ``090`` is 90, ``VRB`` and ``90.0`` are null."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({column} AS INT) END"
    )


def parse_speed(column: str) -> Column:
    """Knots as decimal(3,1), null from 100 on.

    Speeds are 32-bit floats rounded half-even, so ``4.25`` is 4.2 and ``4.35``, whose float lies
    just below the half, is 4.3. Ten times a float is exact as a double.
    """
    tenths = f"try_cast(rint(double(float({column})) * 10) AS SMALLINT)"
    speed = f"try_cast({tenths} * 0.1 AS DECIMAL(3, 1))"
    return expr(f"CASE WHEN {column} RLIKE r'{_DECIMAL_PATTERN}' THEN {speed} END")
