"""Deduplicate to the latest version per key or per covered hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, lowest: bool = False
) -> DataFrame:
    """Return each key's first row by ``order_by``: descending unless ``lowest``, with nulls last.

    Spark plans this as a window group limit on both sides of the shuffle, so each input partition
    emits at most one row per key, regardless of skew.
    """
    row_number_sql = f"row_number() OVER ({_rank_window_sql(keys, order_by, lowest)})"
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def get_latest_time_and_seq(
    df: DataFrame, keys: Sequence[str], time_col: str, seq_col: str
) -> DataFrame:
    """Return each key's latest ``time_col`` and the highest integer ``seq_col`` at that time.

    Timestamps must be whole seconds. The values match the row that :func:`get_latest_per_key`
    selects. Packing them into one decimal allows a hash aggregate, so a task holds one entry per
    key instead of sorting all its rows.
    """
    seconds_sql = (
        f"CAST(coalesce(unix_seconds({time_col}), {-(10**13)}) AS DECIMAL(14, 0))"
    )
    sort_key = expr(f"{seconds_sql} * {10**20} + coalesce({seq_col}, {-(10**19)})")
    grouped = df.withColumn("_rank", sort_key).groupBy(*keys)
    return grouped.agg(
        F.max(time_col).alias(time_col), max_by(seq_col, "_rank").alias(seq_col)
    )


def resolve_hour_overlaps(
    pieces: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    masks: Sequence[str] = ("hours",),
    colocate: Sequence[str] = (),
    lowest: bool = False,
    hot_keys: bool = True,
) -> DataFrame:
    """Clear the hours of each day piece that a higher-ranked piece with the same key covers.

    Pieces with no remaining hours are dropped. Pieces with identical masks are deduplicated first,
    since only the top-ranked one can keep any hours. A day has 300 distinct intervals, so this
    bounds the window size regardless of the number of versions. ``hot_keys=False`` skips the
    deduplication, saving a shuffle and a sort of each input partition.

    Each column in ``masks`` is resolved independently. ``colocate`` lists the columns (any of the
    keys, or ``day``) to partition the result by, so downstream steps on them need no further
    shuffle. With ``lowest``, the lowest ``order_by`` values take precedence.
    """
    window_keys = [*keys, "day", "phase"]
    candidates = pieces
    if hot_keys:
        candidates = get_latest_per_key(
            pieces, [*window_keys, *masks], order_by, lowest=lowest
        )
    if colocate:
        candidates = candidates.repartition(*colocate)
    window_sql = _rank_window_sql(window_keys, order_by, lowest)
    preceding_sql = f"{window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    resolved_masks = {
        mask: expr(f"{mask} & ~coalesce(bit_or({mask}) OVER ({preceding_sql}), 0)")
        for mask in masks
    }
    return candidates.withColumns(resolved_masks).filter(
        " OR ".join(f"{mask} != 0" for mask in masks)
    )


def _rank_window_sql(keys: Sequence[str], order_by: Sequence[str], lowest: bool) -> str:
    order_sql = ", ".join(
        f"{column} {'ASC' if lowest else 'DESC'} NULLS LAST" for column in order_by
    )
    return f"PARTITION BY {', '.join(keys)} ORDER BY {order_sql}"
