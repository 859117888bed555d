"""Compute the hours each bulletin covers and select the winning (latest) bulletin per hour.

There are two definitions of an hour. Published summaries use *grid hours*, which are aligned to
the start of the validity period: 05:30 to 07:00 covers 05:30 and 06:30. Reports need a regular
series and use *clock hours*: the same period covers 05:00, 06:00 and 07:00. Both are represented
as per-day segments (see :mod:`hourcast.operators.day_pieces`).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, isnull

from hourcast.functions import utc
from hourcast.operators.bloom import probe_bloom_filter, split_by_bloom_filter
from hourcast.operators.day_pieces import split_intervals_by_day, explode_hours
from hourcast.operators.latest import resolve_hour_overlaps, get_latest_time_and_seq
from hourcast.plans.bulletins import (
    IS_USABLE,
    RANK_COLUMNS,
    has_integer_seq,
    with_times,
    with_validity,
    with_wind,
)

STATION_KEYS = ("station_id",)
STATION_DAY_KEYS = ("station_id", "day")

# Bulletin count above which a station is a hot key (hub), too large for one task unless filtered.
HUB_BULLETINS = 10_000
_MAX_HOT_STATIONS = 1000


def drop_missing_stations(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``station_id``. Station codes are not normalised."""
    return df.filter("station_id IS NOT NULL")


def find_hot_stations(bulletins: DataFrame) -> DataFrame:
    """Return the ``station_id`` of each hot station. The result is small enough to broadcast."""
    station_counts = (
        drop_missing_stations(bulletins)
        .groupBy("station_id")
        .count()
        .filter(f"count > {HUB_BULLETINS}")
    )
    return (
        station_counts.orderBy(desc("count"), "station_id")
        .limit(_MAX_HOT_STATIONS)
        .select("station_id")
    )


def grid_pieces(bulletins: DataFrame) -> DataFrame:
    """Split usable bulletins into grid-hour segments. Wind and clouds stay unparsed."""
    return split_intervals_by_day(
        with_times(bulletins), "valid_from", "valid_to", keep=IS_USABLE
    )


def clock_pieces(bulletins: DataFrame, *, need_issue_time: bool = False) -> DataFrame:
    """Split usable bulletins with a station into clock-hour segments.

    Wind and clouds stay unparsed.
    """
    predicate = (
        f"{IS_USABLE} AND issue_time IS NOT NULL" if need_issue_time else IS_USABLE
    )
    parsed = with_times(drop_missing_stations(bulletins))
    return split_intervals_by_day(
        parsed, "valid_from", "valid_to", keep=predicate, on_clock=True
    )


def select_station_winners(
    bulletins: DataFrame,
    cut: Callable[[DataFrame], DataFrame],
    *,
    masks: Sequence[str] = ("hours",),
    colocate: Sequence[str] = STATION_DAY_KEYS,
) -> DataFrame:
    """Split bulletins into segments with ``cut`` and keep the hours each wins at its station.

    A first pass over a few columns finds the winners at hot stations, so that superseded bulletins
    can be dropped during the scan. This avoids sorting whole input partitions, which can be large.
    """
    bulletins = drop_missing_stations(bulletins)
    if not has_integer_seq(bulletins):
        return resolve_hour_overlaps(
            cut(bulletins), STATION_KEYS, RANK_COLUMNS, masks=masks, colocate=colocate
        )
    hot_stations = broadcast(find_hot_stations(bulletins).toDF("_hub"))
    flagged = bulletins.join(hot_stations, expr("station_id = _hub"), "left")
    winning_seqs = _get_winning_seqs(
        cut(flagged.filter("_hub IS NOT NULL")), STATION_KEYS, masks
    )
    probed, is_candidate = probe_bloom_filter(flagged, winning_seqs, "seq")
    candidates = probed.filter(isnull("_hub") | is_candidate).select(*bulletins.columns)
    return resolve_hour_overlaps(
        cut(candidates),
        STATION_KEYS,
        RANK_COLUMNS,
        masks=masks,
        colocate=colocate,
        hot_keys=False,
    )


def select_global_winners(bulletins: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the grid hours each bulletin wins across all stations, grouped by ``keys``.

    A first pass over the time columns finds the winners, so few other bulletins reach the sort.
    """
    if has_integer_seq(bulletins):
        winning_seqs = _get_winning_seqs(grid_pieces(bulletins), keys)
        bulletins, _ = split_by_bloom_filter(bulletins, winning_seqs, "seq")
    return resolve_hour_overlaps(grid_pieces(bulletins), keys, RANK_COLUMNS)


def _get_winning_seqs(
    segments: DataFrame, keys: Sequence[str], masks: Sequence[str] = ("hours",)
) -> DataFrame:
    """Return the ``seq`` of each segment that wins at least one hour.

    The row count per key is bounded by the date range, not by the number of bulletins.
    """
    latest_segments = get_latest_time_and_seq(
        segments, [*keys, "day", "phase", *masks], *RANK_COLUMNS
    )
    return resolve_hour_overlaps(
        latest_segments, keys, RANK_COLUMNS, masks=masks, hot_keys=False
    ).select("seq")


def select_grid_winners(bulletins: DataFrame, *, per_station: bool) -> DataFrame:
    """Return the grid hours each bulletin wins, either per station or across all stations."""
    if per_station:
        return select_station_winners(bulletins, grid_pieces)
    return select_global_winners(bulletins)


def get_current_forecast(bulletins: DataFrame, *, read_once: bool = False) -> DataFrame:
    """Return the clock hours each bulletin wins at its station, with parsed wind columns.

    This is the ``forecast`` input of the reports; cache or store it to reuse it across them. It
    has at most 24 rows per station and day, however often a station re-issues, so it is safe to
    partition by station, and per-station reports then need no further shuffle.

    ``read_once`` uses a single scan, to which later station filters can be pushed down. Each task
    then sorts its input, so it suits reports that do not select the long cloud strings.
    """
    if read_once:
        return with_wind(
            resolve_hour_overlaps(
                clock_pieces(bulletins),
                STATION_KEYS,
                RANK_COLUMNS,
                colocate=STATION_KEYS,
            )
        )
    return with_wind(
        select_station_winners(bulletins, clock_pieces, colocate=STATION_KEYS)
    )


def count_validity_segments(bulletins: DataFrame) -> DataFrame:
    """Return the grid-hour segments of each usable validity period, with its bulletin ``count``.

    Bulletins are grouped by their raw validity strings, so each distinct pair is parsed once.
    """
    validity_counts = bulletins.groupBy(
        "forecast_valid_from", "forecast_valid_to"
    ).count()
    return split_intervals_by_day(
        with_validity(validity_counts), "valid_from", "valid_to", keep=IS_USABLE
    )


def explode_dates(bulletins: DataFrame) -> DataFrame:
    """Return one raw row per usable bulletin and ``date`` on which it has grid hours."""
    segments = split_intervals_by_day(
        with_validity(bulletins), "valid_from", "valid_to", keep=IS_USABLE
    )
    return segments.select(
        *bulletins.drop("date").columns, utc.day_label("day").alias("date")
    )


def get_covered_dates(bulletins: DataFrame, *, per_station: bool) -> DataFrame:
    """Return each distinct ``date`` on which these bulletins win grid hours, as a string."""
    segments = count_validity_segments(
        drop_missing_stations(bulletins) if per_station else bulletins
    )
    return segments.select(utc.day_label("day").alias("date")).distinct()


def spine(bulletins: DataFrame) -> DataFrame:
    """Return one row per usable bulletin and grid hour, with the hour's label and month."""
    hours = explode_hours(grid_pieces(bulletins))
    return hours.select("seq", "hour_label", "station_id", "year_month")
