"""Hourly summary of wind and cloud from the latest bulletin issued for each hour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.functions import utc
from hourcast.operators.day_pieces import (
    split_intervals_by_day,
    explode_hours,
    explode_hours_sorted_by_date,
)
from hourcast.plans.bulletins import (
    IS_USABLE,
    RANK_COLUMNS,
    explode_cloud_layers,
    with_clouds,
    with_times,
    with_wind,
)
from hourcast.plans.hours import select_grid_winners, select_global_winners

# The four published measures, computed from each hour's single winning bulletin.
_MEASURE_SQL = {
    "average_wind_speed": "wind_speed",
    "most_common_wind_direction": "wind_direction",
    "maximum_cloud_coverage": "float(max_cover)",
    "average_cloud_base_height": "try_cast(base_sum DIV nullif(base_count, 0) AS INT)",
}
MEASURES = tuple(_MEASURE_SQL)

_WINNER_COLUMNS = (
    "seq",
    "station_id",
    "issue_time",
    "wind_direction",
    "wind_speed",
    "bulletin_type",
)


def with_measures(segments: DataFrame) -> DataFrame:
    """Add the published measures to each row. The mean cloud base is truncated to an integer."""
    measures = {name: expr(sql) for name, sql in _MEASURE_SQL.items()}
    return with_clouds(with_wind(segments)).withColumns(measures)


def summarise(bulletins: DataFrame, *, per_station: bool) -> DataFrame:
    """Return one row per covered grid hour, or per station and grid hour.

    Each row has ``hour_label``, ``year_month``, the measures and all columns of the winning
    bulletin, so callers can select the lineage they need. Nulls in the winning bulletin are never
    filled from a superseded one.
    """
    return explode_hours(
        with_measures(select_grid_winners(bulletins, per_station=per_station))
    )


def summarise_by_day(
    bulletins: DataFrame, *, per_station: bool, month: str | None = None
) -> DataFrame:
    """Return the :func:`summarise` rows with ``forecast_date``, ready for writing.

    The result is filtered to ``month`` if given. Winners are shuffled and sorted as day segments,
    before being exploded into hours.
    """
    winners = partition_winners_by_day(bulletins, per_station=per_station)
    if month:
        winners = winners.filter(utc.month_of_day("day") == month)
    return explode_hours_sorted_by_date(winners)


def partition_winners_by_day(bulletins: DataFrame, *, per_station: bool) -> DataFrame:
    """Return the winning segments with their measures, partitioned to write few files per day.

    Each partition holds whole days, or an even split of a large day.
    """
    winners = select_grid_winners(bulletins, per_station=per_station)
    return with_measures(winners.hint("rebalance", "day") if per_station else winners)


def summarise_by_group(bulletins: DataFrame, group_column: str) -> DataFrame:
    """Summarise across all stations, selecting winners separately per ``group_column`` value."""
    return explode_hours(
        with_measures(select_global_winners(bulletins, [group_column]))
    )


def get_winners_with_candidate_counts(bulletins: DataFrame) -> DataFrame:
    """Return each grid hour's winner across all stations and its number of ``candidates``."""
    struct_fields_sql = ", ".join(
        [
            *RANK_COLUMNS,
            *(column for column in _WINNER_COLUMNS if column not in RANK_COLUMNS),
        ]
    )
    per_validity = (
        with_times(bulletins)
        .groupBy("valid_from", "valid_to")
        .agg(
            expr(f"max(struct({struct_fields_sql})) AS winner"),
            expr("count(*) AS candidates"),
        )
    )
    per_hour = (
        explode_hours(
            split_intervals_by_day(
                per_validity, "valid_from", "valid_to", keep=IS_USABLE
            )
        )
        .groupBy("hour_label")
        .agg(expr("max(winner) AS winner"), expr("sum(candidates) AS candidates"))
    )
    winners = with_wind(per_hour.select("hour_label", "winner.*", "candidates"))
    return winners.select("hour_label", *_WINNER_COLUMNS, "candidates")


def winner_layers(bulletins: DataFrame) -> DataFrame:
    """Return one row per cloud layer of each grid hour's global winner; layer 0 if it has none."""
    winners = with_wind(select_grid_winners(bulletins, per_station=False))
    return explode_hours(explode_cloud_layers(winners, keep_empty=True)).select(
        "hour_label",
        "layer_no",
        "year_month",
        *_WINNER_COLUMNS,
        "cover",
        "base_height",
        "cloud_type",
    )


def build_daily_documents(station_hours: DataFrame) -> DataFrame:
    """Nest a station summary into one row per station and UTC date, with a sorted ``hours`` array.

    The array size is bounded: 24 entries for clock-aligned hours, 86,400 in the worst case.
    """
    hour_struct_sql = """struct(
        hour_label,
        average_wind_speed AS wind_speed,
        most_common_wind_direction AS wind_direction,
        maximum_cloud_coverage AS max_cover,
        average_cloud_base_height AS avg_base_height)"""
    return (
        station_hours.groupBy("station_id", "day")
        .agg(expr(f"sort_array(collect_list({hour_struct_sql})) AS hours"))
        .selectExpr(
            "station_id",
            "date_from_unix_date(day) AS forecast_date",
            "size(hours) AS hour_count",
            "hours",
        )
    )
