"""Compare bulletins that cover the same station hour: revisions, ties and retention."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    unix_micros,
)

from hourcast.functions import utc
from hourcast.operators.day_pieces import explode_hours, explode_bits, hour_mask_from
from hourcast.operators.latest import resolve_hour_overlaps
from hourcast.operators.reuse import evaluate_once, filter_once
from hourcast.plans.bulletins import (
    HOURS_COVERED,
    IS_TEMPORARY,
    RANK_COLUMNS,
    with_clouds,
    with_validity,
    with_wind,
)
from hourcast.plans.hours import (
    STATION_KEYS,
    STATION_DAY_KEYS,
    clock_pieces,
    get_current_forecast,
    grid_pieces,
    select_grid_winners,
    find_hot_stations,
    select_station_winners,
    drop_missing_stations,
)
from hourcast.plans.summary import MEASURES, with_measures

_HOUR_MICROS = 3_600_000_000

# To limit skew, issues from hot stations are bucketed into periods that are sorted separately.
_PERIOD_SECONDS = 120

_ISSUE_BUCKET_KEYS = (*STATION_DAY_KEYS, "period")
_COVERING_SEGMENTS_SQL = "filter(pieces, piece -> getbit(piece.hours, hour_of_day) = 1)"


def forecast_as_of_lead(bulletins: DataFrame, lead_hours: int = 6) -> DataFrame:
    """Return each station's clock-hour forecast from bulletins received ``lead_hours`` or more ahead.

    ``revised`` is true if a different bulletin wins the hour without that cutoff. Both winners are
    resolved in a single pass.
    """
    arrival_hour_sql = f"(arrival + pmod(-arrival, {_HOUR_MICROS})) DIV {_HOUR_MICROS}"
    with_arrival = bulletins.withColumn(
        "arrival", unix_micros(utc.ntz_to_utc_timestamp("received_at"))
    )
    masks = {
        "in_hindsight": col("hours"),
        "hours": hour_mask_from(f"{arrival_hour_sql} + {lead_hours}"),
    }
    winners = select_station_winners(
        with_arrival, lambda df: clock_pieces(df).withColumns(masks), masks=tuple(masks)
    )
    return explode_hours(
        with_clouds(with_wind(winners.filter("hours != 0")))
    ).selectExpr(
        "station_id",
        "hour_label",
        "seq",
        "wind_direction",
        "wind_speed",
        "ceiling_ft",
        "getbit(in_hindsight, hour_of_day) = 0 AS revised",
    )


def revision_history(bulletins: DataFrame) -> DataFrame:
    """Return one row per station, clock hour and issue, with its superseded time and speed change."""
    hot_versions, regular_versions = (
        _build_hourly_versions(segments, "seq", "wind_direction")
        for segments in _get_issue_segments(bulletins)
    )
    return hot_versions.unionByName(regular_versions).select(
        "station_id",
        "hour_label",
        "version_no",
        "seq",
        "issue_time",
        "superseded_at",
        "wind_speed",
        "wind_direction",
        "speed_change",
    )


def stability(bulletins: DataFrame) -> DataFrame:
    """Measure wind speed stability across successive issues, per station and month.

    Hours with three or more speeds get a flip-flop index (Griffiths et al., 2019): the sum of
    absolute revisions minus the range of the speeds, in knots, divided by ``issues - 2``.
    Monotonic revisions score 0; all other hours count towards ``reversed_hours``.
    """
    hot_trajectories, regular_trajectories = map(
        _compute_speed_trajectories, _get_issue_segments(bulletins)
    )
    return (
        regular_trajectories.drop("period", "first_speed", "last_speed")
        .unionByName(_merge_speed_trajectories(hot_trajectories))
        .filter("issues >= 3")
        .withColumn("detour", expr("(travel - highest + lowest) / 10"))
        .groupBy("station_id", utc.month_of_day("day").alias("year_month"))
        .agg(
            expr("count(*) AS hour_count"),
            expr("count_if(detour > 0) AS reversed_hours"),
            expr("avg(issues) AS mean_issues"),
            expr("avg(detour / (issues - 2)) AS flip_flop_index"),
        )
    )


def _compute_speed_trajectories(issues: DataFrame) -> DataFrame:
    """Summarise the sequence of speeds for each issue bucket and hour, in tenths of a knot."""
    issues_with_speed = filter_once(issues, expr("wind_speed IS NOT NULL"))
    buckets = _collect_issue_buckets(
        issues_with_speed.selectExpr("*", "int(wind_speed * 10) AS tenths"), "tenths"
    )
    hours = explode_bits(buckets, "hours", "hour_of_day")
    abs_deltas_sql = "transform(speeds, (speed, place) -> abs(speed - speeds[greatest(place - 1, 0)]))"
    return evaluate_once(
        hours, "speeds", expr(f"{_COVERING_SEGMENTS_SQL}.tenths")
    ).selectExpr(
        *_ISSUE_BUCKET_KEYS,
        "hour_of_day",
        "size(speeds) AS issues",
        f"aggregate({abs_deltas_sql}, 0L, (travel, step) -> travel + step) AS travel",
        "array_min(speeds) AS lowest",
        "array_max(speeds) AS highest",
        "speeds[0] AS first_speed",
        "element_at(speeds, -1) AS last_speed",
    )


def _merge_speed_trajectories(trajectories: DataFrame) -> DataFrame:
    """Merge the per-period speed trajectories of hot stations into one row per station hour."""
    window_sql = (
        f"PARTITION BY {', '.join(STATION_DAY_KEYS)}, hour_of_day ORDER BY period"
    )
    return (
        trajectories.withColumn(
            "step", expr(f"abs(first_speed - lag(last_speed) OVER ({window_sql}))")
        )
        .groupBy(*STATION_DAY_KEYS, "hour_of_day")
        .agg(
            expr("sum(issues) AS issues"),
            expr("sum(travel + coalesce(step, 0)) AS travel"),
            expr("min(lowest) AS lowest"),
            expr("max(highest) AS highest"),
        )
    )


def _get_issue_segments(bulletins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return clock-hour segments deduplicated per issue, as (hot stations, other stations).

    Within an issue, the bulletin latest in the input wins each hour, so resends add nothing and an
    hour has at most one bulletin per second of issue time. Only hot stations have a ``period``,
    which therefore holds at most 120 issues, and only their resends are dropped before the shuffle.
    Each issue bucket is colocated in a single partition.
    """
    hot_stations = broadcast(find_hot_stations(bulletins))
    hot_segments, regular_segments = (
        clock_pieces(
            bulletins.join(hot_stations, "station_id", join_type), need_issue_time=True
        )
        for join_type in ("left_semi", "left_anti")
    )
    bucketed = hot_segments.selectExpr(
        "*", f"unix_seconds(issue_time) DIV {_PERIOD_SECONDS} AS period"
    )
    issue_keys = (*STATION_KEYS, "issue_time")
    hot_deduped = resolve_hour_overlaps(
        bucketed, (*issue_keys, "period"), ("seq",), colocate=_ISSUE_BUCKET_KEYS
    )
    regular_deduped = resolve_hour_overlaps(
        regular_segments,
        issue_keys,
        ("seq",),
        colocate=STATION_DAY_KEYS,
        hot_keys=False,
    )
    return with_wind(hot_deduped), with_wind(regular_deduped).selectExpr(
        "*", "bigint(NULL) AS period"
    )


def _collect_issue_buckets(issues: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect each bucket's segments and ``extra_columns`` into ``pieces``, sorted by issue time."""
    segment = struct("issue_time", "hours", *extra_columns)
    return issues.groupBy(*_ISSUE_BUCKET_KEYS, "phase").agg(
        expr("bit_or(hours) AS hours"),
        sort_array(collect_list(segment)).alias("pieces"),
    )


def _build_hourly_versions(issues: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a row per issue and hour, with ``version_no``, ``superseded_at`` and ``speed_change``.

    Segments are sorted before they are exploded, so hourly rows are never sorted or buffered. Each
    row keeps its issue time, wind speed and ``extra_columns``.
    """
    buckets = _collect_issue_buckets(issues, "wind_speed", *extra_columns)
    hours = explode_hours(
        buckets.join(
            _get_period_boundary_context(issues), list(_ISSUE_BUCKET_KEYS), "left"
        )
    ).withColumns(
        {
            "around": expr("around[hour_of_day]"),
            "covering": expr(_COVERING_SEGMENTS_SQL),
        }
    )
    previous_speed_sql = (
        "if(place = 0, around.last_speed, get(covering, place - 1).wind_speed)"
    )
    # The array is never empty. An inner explode would evaluate it a second time to check that.
    return hours.selectExpr(
        "*", "posexplode_outer(covering) AS (place, issue)"
    ).selectExpr(
        *STATION_DAY_KEYS,
        "hour",
        "hour_label",
        *(f"issue.{column}" for column in ("issue_time", "wind_speed", *extra_columns)),
        "place + 1 + coalesce(int(around.earlier), 0) AS version_no",
        "coalesce(get(covering, place + 1).issue_time, around.next_issue) AS superseded_at",
        f"issue.wind_speed - {previous_speed_sql} AS speed_change",
    )


def _get_period_boundary_context(issues: DataFrame) -> DataFrame:
    """Return the prior issue count, previous speed and next issue time per hot-station period and hour."""
    window_sql = (
        f"PARTITION BY {', '.join(STATION_DAY_KEYS)}, hour_of_day ORDER BY period"
    )
    context_sql = f"""struct(
        sum(issues) OVER ({window_sql}) - issues AS earlier,
        lag(last_speed) OVER ({window_sql}) AS last_speed,
        lead(first_issue) OVER ({window_sql}) AS next_issue)"""
    return (
        explode_bits(issues.filter("period IS NOT NULL"), "hours", "hour_of_day")
        .groupBy(*_ISSUE_BUCKET_KEYS, "hour_of_day")
        .agg(
            expr("count(*) AS issues"),
            expr("min(issue_time) AS first_issue"),
            expr("max_by(wind_speed, issue_time) AS last_speed"),
        )
        .withColumn("around", expr(context_sql))
        .groupBy(*_ISSUE_BUCKET_KEYS)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(hour_of_day, around))) AS around"
            )
        )
    )


def prevailing_and_worst_case(bulletins: DataFrame) -> DataFrame:
    """Return each station hour's prevailing forecast and worst case, including its issue's TEMPO groups."""
    issue_keys = [*STATION_DAY_KEYS, "issue_time"]
    prevailing = with_clouds(
        get_current_forecast(bulletins.filter(f"NOT {IS_TEMPORARY}"))
    )
    # Pre-aggregate by issue and interval to cap the join fan-out at a day's 300 possible intervals.
    temporary = (
        clock_pieces(
            with_clouds(with_wind(bulletins.filter(IS_TEMPORARY))), need_issue_time=True
        )
        .groupBy(*issue_keys, "hours")
        .agg(
            expr("count(*) AS tempo_count"),
            expr("max(wind_speed) AS tempo_speed"),
            expr("min(ceiling_ft) AS tempo_ceiling"),
        )
        .withColumnsRenamed(
            {column: f"tempo_{column}" for column in (*issue_keys, "hours")}
        )
    )
    same_issue_sql = " AND ".join(
        f"{column} <=> tempo_{column}" for column in issue_keys
    )
    join_condition = expr(f"{same_issue_sql} AND hours & tempo_hours != 0")
    hour_filter_sql = "FILTER (WHERE getbit(tempo_hours, hour_of_day) = 1)"
    return (
        explode_hours(prevailing.join(temporary, join_condition, "left"))
        .groupBy(*issue_keys, "hour_label", "seq", "wind_speed", "ceiling_ft")
        .agg(
            expr(f"coalesce(sum(tempo_count) {hour_filter_sql}, 0) AS tempo_count"),
            expr(
                f"greatest(wind_speed, max(tempo_speed) {hour_filter_sql}) AS worst_wind_speed"
            ),
            expr(
                f"least(ceiling_ft, min(tempo_ceiling) {hour_filter_sql}) AS worst_ceiling_ft"
            ),
        )
        .drop("day", "issue_time")
    )


def find_conflicting_ties(bulletins: DataFrame) -> DataFrame:
    """Find station grid hours where a bulletin has the winner's issue time but different measures.

    Bulletins with the same issue, hours and measures are deduplicated first. Each is then compared
    only with the winners of its own hours, never with other losing bulletins.
    """
    issue_keys = [*STATION_DAY_KEYS, "phase", "issue_time"]
    measures_sql = f"struct({', '.join(MEASURES)})"
    deduped = (
        grid_pieces(with_measures(drop_missing_stations(bulletins)))
        .groupBy(*issue_keys, "hours", *MEASURES)
        .agg(expr("max(seq) AS seq"), expr("count(*) AS copies"))
    )
    winners = resolve_hour_overlaps(deduped, STATION_KEYS, RANK_COLUMNS).selectExpr(
        *(
            f"{column} AS winner_{column}"
            for column in (*issue_keys, "hours", "seq", "copies")
        ),
        f"{measures_sql} AS winner_outcome",
    )
    # Null-safe predicates add no inferred filters, so both sides reuse the shuffle of ``deduped``.
    same_issue_sql = " AND ".join(
        f"{column} <=> winner_{column}" for column in issue_keys
    )
    overlaps_winner_sql = (
        "coalesce(hours & winner_hours != 0 AND seq != winner_seq, false)"
    )
    is_tied = expr(f"{same_issue_sql} AND {overlaps_winner_sql}")
    tied_pairs = deduped.join(winners.hint("merge"), is_tied).withColumns(
        {
            "hours": expr("hours & winner_hours"),
            "differs": expr(f"{measures_sql} != winner_outcome"),
        }
    )
    hour_keys = ("station_id", "hour_label")
    winner_columns = ("winner_seq", "winner_copies")
    return (
        explode_hours(tied_pairs)
        .groupBy(*hour_keys, *winner_columns, "differs", *MEASURES)
        .agg(expr("sum(copies) AS losers"), expr("max(seq) AS seq"))
        .groupBy(*hour_keys, *winner_columns)
        .agg(
            expr("sum(losers) + winner_copies AS tied_count"),
            expr("count_if(differs) + 1 AS outcome_count"),
            expr("max(seq) FILTER (WHERE differs) AS rival_seq"),
        )
        .filter("outcome_count > 1")
        .select(*hour_keys, "tied_count", "outcome_count", "winner_seq", "rival_seq")
    )


def count_hours_won(bulletins: DataFrame) -> DataFrame:
    """Count the station grid hours won by each bulletin ``seq``, omitting those that win none."""
    winners = select_grid_winners(bulletins, per_station=True)
    return winners.groupBy("seq").agg(expr("sum(bit_count(hours)) AS hours_won"))


def with_retention_action(bulletins: DataFrame, hours_won: DataFrame) -> DataFrame:
    """Add ``hours_covered``, ``hours_won`` and ``action`` (keep if any hour is won, else archive).

    The ``hours_won`` argument is the output of :func:`count_hours_won`.
    """
    return with_validity(bulletins.join(hours_won, "seq", "left")).selectExpr(
        *bulletins.columns,
        f"{HOURS_COVERED} AS hours_covered",
        "coalesce(hours_won, 0) AS hours_won",
        "if(hours_won > 0, 'keep', 'archive') AS action",
    )
