"""Exact modes, quantiles and medians computed from value counts.

A histogram has one weighted row per group and value. It is built with a regular aggregation, so
skewed groups are partially aggregated before the shuffle and no task buffers a group's raw values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_LOWER_MEDIAN_RANK = "(total_weight + 1) DIV 2"
_UPPER_MEDIAN_RANK = "total_weight DIV 2 + 1"


def weighted_mode(value_col: str, weight_col: str) -> Column:
    """Return the non-null mode of a histogram of 32-bit integers; ties go to the smallest value.

    The weight and value are packed into one decimal. A struct would give the same ordering, but
    would force a sort aggregate instead of a hash aggregate.
    """
    sort_key = f"{weight_col} * {1 << 32}BD - {value_col}"
    return expr(f"max_by({value_col}, {sort_key})")


def with_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``weight_so_far`` (running total by ascending value) and ``total_weight`` per key."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING"
    return histogram.selectExpr(
        "*",
        f"sum({weight_col}) OVER ({window_prefix} AND CURRENT ROW) AS weight_so_far",
        f"sum({weight_col}) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS total_weight",
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a cumulative histogram to the smallest value whose CDF reaches ``probability``."""
    return expr(_value_at_rank_sql(value_col, f"total_weight * {probability}"))


def median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to the mean of its lower and upper medians."""
    lower = _value_at_rank_sql(value_col, _LOWER_MEDIAN_RANK)
    upper = _value_at_rank_sql(value_col, _UPPER_MEDIAN_RANK)
    return expr(f"(double({lower}) + {upper}) / 2")


def median_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Compute the exact ``median`` per key of an integer column that may have high cardinality.

    Bucket counts locate the median first, so only the one or two buckets that contain it are
    sorted by value. Rows with a null key or value are excluded.
    """
    bucket_keys = [*keys, "_bucket"]
    histogram = (
        df.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in (*keys, value_col))
        )
        .groupBy(*keys, value_col)
        .agg(expr("count(*) AS _rows"))
        .selectExpr("*", f"coalesce({value_col} DIV {bucket_width}, 0) AS _bucket")
    )
    bucket_counts = histogram.groupBy(*bucket_keys).agg(expr("sum(_rows) AS _rows"))
    median_buckets = (
        with_cumulative_weights(bucket_counts, keys, "_bucket", "_rows")
        .filter(
            f"weight_so_far >= {_LOWER_MEDIAN_RANK} AND weight_so_far - _rows < {_UPPER_MEDIAN_RANK}"
        )
        .selectExpr(*bucket_keys, "total_weight", "weight_so_far - _rows AS _before")
    )
    running_count_sql = (
        f"sum(_rows) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY {value_col})"
    )
    return (
        histogram.join(median_buckets, bucket_keys)
        .selectExpr("*", f"_before + {running_count_sql} AS weight_so_far")
        .groupBy(*keys)
        .agg(median(value_col).alias("median"))
    )


def _value_at_rank_sql(value_col: str, rank: str) -> str:
    return f"min({value_col}) FILTER (WHERE weight_so_far >= {rank})"
