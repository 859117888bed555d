"""Merge overlapping or nearby intervals into runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *aggregates: Column,
    reach: str = "1",
) -> DataFrame:
    """Return one row per key and run, with its ``start_col``, ``end_col`` and ``aggregates``.

    An interval extends the current run if it starts at most ``reach`` (a SQL literal) after the
    maximum end of the preceding intervals. All intervals for a key are processed in one task, so
    pre-aggregate them to a few per time slot.
    """
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY {start_col}, {end_col}"
    max_end_sql = f"max({end_col}) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr("*", f"{start_col} > {max_end_sql} + {reach} AS _opens")
        .selectExpr("*", f"count_if(_opens) OVER ({window_sql}) AS _run")
        .groupBy(*keys, "_run")
        .agg(
            expr(f"min({start_col}) AS {start_col}"),
            expr(f"max({end_col}) AS {end_col}"),
            *aggregates,
        )
        .drop("_run")
    )
