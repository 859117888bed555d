"""Partial aggregates of wind and cloud that can be merged at a coarser grain.

Reports aggregate by group and wind direction, then merge by group. The first stage produces the
histogram from which the second picks the most common direction, without a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Metric name -> (partial aggregate over forecast rows, function that merges partial results).
# Speeds are summed as integer tenths of a knot, which is exact and faster than decimals.
_AGGREGATE_SPECS = {
    "row_count": ("count(*)", "sum"),
    "speed_sum": ("sum(bigint(rint(double(wind_speed) * 10)))", "sum"),
    "speed_count": ("count(wind_speed)", "sum"),
    "max_wind_speed": ("max(wind_speed)", "max"),
    "max_cover": ("max(max_cover)", "max"),
    "min_ceiling_ft": ("min(ceiling_ft)", "min"),
    "base_sum": ("sum(base_sum)", "sum"),
    "base_count": ("sum(base_count)", "sum"),
}


def build_partial_aggregates(metrics: Sequence[str]) -> list[Column]:
    """Build aggregates that compute ``metrics`` from rows with parsed wind and cloud columns."""
    return [expr(f"{_AGGREGATE_SPECS[name][0]} AS {name}") for name in metrics]


def build_merge_aggregates(metrics: Sequence[str]) -> list[Column]:
    """Build aggregates that merge the partial ``metrics`` of finer-grained groups."""
    return [expr(f"{_AGGREGATE_SPECS[name][1]}({name}) AS {name}") for name in metrics]
