"""Date and time arithmetic in UTC, independent of the session time zone.

Days and hours are counted from the Unix epoch (1970-01-01). Labels are built from these numbers
because ``date_format`` and ``date_trunc`` use the session time zone, where a DST transition can
give two hours the same label.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def epoch_hour(timestamp: str) -> Column:
    """Convert a timestamp to hours since the epoch, rounded down."""
    return expr(f"int(floor(unix_seconds({timestamp}) / 3600))")


def epoch_day(timestamp: str) -> Column:
    """Convert a timestamp to days since the epoch, rounded down."""
    return expr(f"int(floor(unix_seconds({timestamp}) / 86400))")


def hour_label(hour: str) -> Column:
    """Format an epoch hour as ``yyyy-MM-dd HH:00:00``."""
    date = _date_string_sql(f"floor(({hour}) / 24)")
    return expr(
        f"concat({date}, ' ', lpad(string(pmod({hour}, 24)), 2, '0'), ':00:00')"
    )


def day_label(day: str) -> Column:
    """Format an epoch day as ``yyyy-MM-dd``."""
    return expr(_date_string_sql(day))


def month_of_day(day: str) -> Column:
    """Format an epoch day as ``yyyy-MM``."""
    return expr(f"substr({_date_string_sql(day)}, 1, 7)")


def month_of_label(label: str) -> Column:
    """Extract ``yyyy-MM`` from an hour label or a TIMESTAMP_NTZ."""
    return expr(f"substr(string({label}), 1, 7)")


def ntz_to_utc_timestamp(timestamp_ntz: str) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC, preserving microsecond precision."""
    seconds = (
        f"CAST({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(20, 6))"
    )
    return expr(f"timestamp_seconds({seconds})")


def timestamp_literal(text: str) -> Column:
    """Build a literal from an ISO-8601 date or timestamp. The time zone defaults to UTC."""
    timestamp = datetime.fromisoformat(text)
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def _date_string_sql(day: str) -> str:
    return f"string(date_from_unix_date(int({day})))"
