"""As-of join: find the version in effect at a query time without a range join.

Versions and queries are merged into one timeline per key and hour, where a single ordered pass
resolves every query. Both are deduplicated before the shuffle, so a task's share of a hot key is
bounded by the number of time slots rather than by the key's row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.functions import utc
from hourcast.operators.day_pieces import explode_bits, hour_mask_sql
from hourcast.operators.latest import get_latest_per_key


def as_of_join(
    queries: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    order_by: Sequence[str],
    leads: Sequence[int] = (0,),
) -> DataFrame:
    """Return the version in effect for each key, distinct ``ts_col`` in ``queries`` and lead time.

    ``versions`` are day pieces with a bitmask of clock hours, and the first ``order_by`` column is
    their issue time. The version in effect is the highest-ranked one that covers the query's hour
    and was issued at least ``lead_hours`` before the query time. If there is none, the version
    columns are null. Timestamps are whole seconds.
    """
    day_keys = [*keys, "day"]
    events = _build_version_events(versions, order_by[0], leads).unionByName(
        _build_query_events(queries, keys, ts_col), allowMissingColumns=True
    )
    deduplicated = get_latest_per_key(
        events, [*day_keys, "hours", "_slot", ts_col], order_by
    )
    timeline = _explode_to_query_hours(
        deduplicated.repartition(*day_keys), day_keys, ts_col, leads
    )

    # A query sorts at its cutoff (query time minus lead), after versions issued in that second.
    sort_key = f"coalesce(unix_seconds({ts_col}) - lead_hours * 3600L, unix_seconds({order_by[0]}))"
    window = f"""
        PARTITION BY {", ".join(day_keys)}, hour_of_day
        ORDER BY {sort_key}, {ts_col} NULLS FIRST, {", ".join(order_by)}
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"""
    fields = ", ".join(
        column for column in versions.columns if column not in (*day_keys, "hours")
    )
    latest_version = (
        f"last(if({ts_col} IS NULL, struct({fields}), NULL), true) OVER ({window})"
    )
    return (
        timeline.selectExpr(*keys, ts_col, "lead_hours", f"{latest_version} AS _answer")
        .filter(f"{ts_col} IS NOT NULL")
        .select(*keys, ts_col, "lead_hours", "_answer.*")
    )


def _explode_to_query_hours(
    events: DataFrame, day_keys: Sequence[str], ts_col: str, leads: Sequence[int]
) -> DataFrame:
    """Explode versions to one row per queried hour, and queries to one row per lead time."""
    query_mask = f"bit_or(if({ts_col} IS NULL, 0, hours)) OVER (PARTITION BY {', '.join(day_keys)})"
    masked = events.withColumn("hours", expr(f"hours & {query_mask}"))
    lead_expr = f"explode_outer(if({ts_col} IS NULL, NULL, array({', '.join(map(str, leads))})))"
    return explode_bits(masked, "hours", "hour_of_day").withColumn(
        "lead_hours", expr(lead_expr)
    )


def _build_query_events(
    queries: DataFrame, keys: Sequence[str], ts_col: str
) -> DataFrame:
    """Convert each query to a day piece whose bitmask covers only the query's hour."""
    hour_mask = hour_mask_sql(f"floor(unix_seconds({ts_col}) / 3600)")
    queries_with_day = queries.select(*keys, ts_col, utc.epoch_day(ts_col).alias("day"))
    return queries_with_day.selectExpr("*", f"{hour_mask} AS hours")


def _build_version_events(
    versions: DataFrame, issue_col: str, leads: Sequence[int]
) -> DataFrame:
    """Split each version's hours by ``_slot``, an issue-time bucket where only the latest matters.

    Second precision is needed only for hours exactly one lead time after the issue hour. For all
    other hours, versions issued in the same hour either all meet the cutoff or all miss it.
    """
    issue_second = f"unix_seconds({issue_col})"
    issue_hour = f"floor({issue_second} / 3600)"
    boundary_mask = " | ".join(
        hour_mask_sql(f"{issue_hour} + {lead}") for lead in leads
    )
    slots = f"""array(
        struct(hours & ({boundary_mask}) AS hours, {issue_second} AS _slot),
        struct(hours & ~({boundary_mask}) AS hours, {issue_hour} * 3600 AS _slot))"""
    return versions.selectExpr("* EXCEPT (hours)", f"inline({slots})").filter(
        "hours != 0"
    )
