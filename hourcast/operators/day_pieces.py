"""Represent the hours of a time interval as one bitmask per day.

An interval covers its start and each subsequent hour up to and including its end. One row per hour
would grow the data tenfold, so intervals are only split at midnight (UTC), into *day pieces* with
three additional columns:

``day``
    Days since 1970-01-01.
``phase``
    Offset of the covered timestamps from the full hour, in seconds: 1800 for 05:30, 06:30, ...
``hours``
    A bitmask in which bit *h* is set if the piece covers hour *h* of that day.

For example, 22:30 to 01:30 becomes two pieces with phase 1800: one with bits 22 and 23, and one on
the next day with bits 0 and 1. Shuffles, joins and aggregations operate on pieces, which are
exploded into hourly rows last, if at all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, substring

from hourcast.functions import utc

_HOUR_SUFFIXES_SQL = "array(" + ", ".join(f"' {hour:02}'" for hour in range(24)) + ")"

_HOUR_SQL = {
    "hour": "day * 24 + hour_of_day",
    "hour_label": f"concat(_date, {_HOUR_SUFFIXES_SQL}[hour_of_day], _past)",
}


def split_intervals_by_day(
    df: DataFrame,
    start_col: str,
    end_col: str,
    *,
    keep: str = "true",
    on_clock: bool = False,
) -> DataFrame:
    """Split each row's closed interval between two timestamp columns into one piece per day.

    A row is dropped if its interval is reversed or has a null bound, or if the SQL predicate
    ``keep`` isn't true. With ``on_clock``, the start is first truncated to the hour.
    """
    phase_sql = "0" if on_clock else f"int(pmod(unix_seconds({start_col}), 3600))"
    days_sql = "sequence(int(floor(_first / 24)), int(floor(_last / 24)))"
    stop_bit_sql = "shiftleft(2, least(_last - day * 24, 23))"
    start_bit_sql = "shiftleft(1, greatest(_first - day * 24, 0))"
    return (
        df.selectExpr(
            "*",
            f"{phase_sql} AS phase",
            f"int(floor(unix_seconds({start_col}) / 3600)) AS _first",
            f"int(floor((unix_seconds({end_col}) - {phase_sql}) / 3600)) AS _last",
        )
        # Inline the predicate: a filter would be pushed down and parse both timestamps again.
        .selectExpr(
            "*",
            f"explode(if({start_col} <= {end_col} AND ({keep}), {days_sql}, NULL)) AS day",
        ).selectExpr(
            "* EXCEPT (_first, _last)", f"{stop_bit_sql} - {start_bit_sql} AS hours"
        )
    )


def hour_mask_from(epoch_hour: str) -> Column:
    """Return the piece's bitmask with the hours before ``epoch_hour`` cleared."""
    return expr(
        f"hours & shiftleft(-1, int(least(greatest(({epoch_hour}) - day * 24, 0), 24)))"
    )


def hour_mask_sql(epoch_hour: str) -> str:
    """Return SQL for the bitmask of ``epoch_hour``, which is 0 outside the piece's day."""
    position_sql = f"({epoch_hour}) - day * 24"
    return f"if({position_sql} BETWEEN 0 AND 23, shiftleft(1, int({position_sql})), 0)"


def count_per_hour(pieces: DataFrame, *keys: str) -> DataFrame:
    """Aggregate pieces by key, day and phase; ``counts[h]`` is the number that cover hour *h*."""
    counts_sql = ", ".join(f"sum(getbit(hours, {hour}))" for hour in range(24))
    return pieces.groupBy(*keys, "day", "phase").agg(
        expr("bit_or(hours) AS hours"), expr(f"array({counts_sql}) AS counts")
    )


def explode_hours(pieces: DataFrame) -> DataFrame:
    """Explode each piece into one row per covered hour.

    Adds ``hour_of_day``, ``hour`` (hours since the Unix epoch), ``hour_label`` and ``year_month``.
    The date and minutes are formatted once per piece rather than once per hour.
    """
    return explode_bits(_with_label_parts(pieces), "hours", "hour_of_day").selectExpr(
        "* EXCEPT (_date, _past)",
        *(f"{sql} AS {name}" for name, sql in _HOUR_SQL.items()),
        "substr(_date, 1, 7) AS year_month",
    )


def explode_hours_sorted_by_date(
    pieces: DataFrame, *, among: DataFrame | None = None
) -> DataFrame:
    """Like :func:`explode_hours`, with partitions sorted by ``year_month`` and ``forecast_date``.

    A write partitioned by these columns then needs no extra sort, so each task buffers its pieces
    instead of up to 24 times as many hourly rows. ``among`` holds rows that are already hourly.
    They are added unchanged before the sort, since a later union would lose the ordering.
    """
    partition_cols = {
        "year_month": substring("_date", 1, 7),
        "forecast_date": substring("_date", 1, 10),
    }
    df = _with_label_parts(pieces).withColumns(partition_cols | {"_mask": col("hours")})
    if among is not None:
        df = among.unionByName(df, allowMissingColumns=True)
    # Catalyst eliminates a sort before a join unless a nondeterministic filter separates them.
    sorted_df = df.sortWithinPartitions(*partition_cols).filter(
        "spark_partition_id() >= 0"
    )
    # Catalyst tracks output ordering through a broadcast join, but not through explode.
    hours_of_day = broadcast(
        pieces.sparkSession.range(0, 24, 1, 1).selectExpr("int(id) AS _bit")
    )
    hourly_df = sorted_df.join(hours_of_day, expr("getbit(_mask, _bit) = 1"), "left")
    for name, sql in {"hour_of_day": "_bit", **_HOUR_SQL}.items():
        value_sql = f"if(_mask IS NULL, {name}, {sql})" if name in df.columns else sql
        hourly_df = hourly_df.withColumn(name, expr(value_sql))
    return hourly_df.filter("_mask IS NULL OR _bit IS NOT NULL").drop(
        "_date", "_past", "_mask", "_bit"
    )


def _with_label_parts(pieces: DataFrame) -> DataFrame:
    minutes = "lpad(string(phase DIV 60), 2, '0')"
    seconds = "lpad(string(phase % 60), 2, '0')"
    return pieces.withColumns(
        {
            "_date": utc.day_label("day"),
            "_past": expr(f"concat(':', {minutes}, ':', {seconds})"),
        }
    )


def explode_hour_ranges(pieces: DataFrame) -> DataFrame:
    """Explode each piece into one row per contiguous range, ``first_hour`` to ``last_hour``."""
    # A range starts at each set bit whose next lower bit is clear.
    range_starts = pieces.selectExpr("*", "hours & ~shiftleft(hours, 1) AS _starts")
    # Adding one to the shifted mask clears only its trailing set bits, which make up the range.
    shifted_sql = "shiftright(hours, _start)"
    length_sql = f"bit_count({shifted_sql} & ~({shifted_sql} + 1))"
    return explode_bits(range_starts, "_starts", "_start").selectExpr(
        "* EXCEPT (_starts, _start)",
        "day * 24 + _start AS first_hour",
        f"day * 24 + _start + {length_sql} - 1 AS last_hour",
    )


def explode_bits(df: DataFrame, mask_col: str, position_col: str) -> DataFrame:
    """Return one row per set bit of ``mask_col``, with the bit index in ``position_col``."""
    # Only generate and test the positions from the lowest set bit to the highest.
    lowest_bit_sql = f"bit_count(({mask_col} & -{mask_col}) - 1)"
    highest_bit_sql = f"int(log2({mask_col} + 0.5D))"
    positions_sql = (
        f"if({mask_col} > 0, sequence({lowest_bit_sql}, {highest_bit_sql}), NULL)"
    )
    exploded = df.selectExpr("*", f"explode({positions_sql}) AS {position_col}")
    return exploded.filter(f"getbit({mask_col}, {position_col}) <=> 1")
