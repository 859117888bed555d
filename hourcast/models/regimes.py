"""Cluster stations by forecast wind direction and speed."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hourcast.functions import wind
from hourcast.operators.reuse import checkpointed, filter_once

# Compass quadrants, clockwise from the one centred on north.
_SHARE_COLUMNS = ("north_share", "east_share", "south_share", "west_share")

# Scale mean speed so that 20 knots has the same weight as a quadrant share of 1.
_FEATURE_VECTOR_SQL = f"array({', '.join(_SHARE_COLUMNS)}, mean_speed / 20)"

_MIN_TASKS = 4
_STATIONS_PER_TASK = 100_000
_SEEDS = range(20)


def wind_profiles(forecast: DataFrame) -> DataFrame:
    """Compute each station's share of hours per compass quadrant and its ``mean_speed``."""
    hours = "sum(bit_count(hours))"
    quadrant = "(wind_direction + 45) % 360 DIV 90"
    shares = [
        expr(
            f"coalesce({hours} FILTER (WHERE {quadrant} = {index}), 0) / {hours} AS {column}"
        )
        for index, column in enumerate(_SHARE_COLUMNS)
    ]
    return (
        filter_once(forecast, wind.is_valid_wind("wind_direction", "wind_speed"))
        .withColumn("tenths", wind.speed_to_tenths("wind_speed"))
        .groupBy("station_id")
        .agg(
            *shares,
            wind.mean_speed("sum(tenths * bit_count(hours))", hours).alias(
                "mean_speed"
            ),
        )
    )


def with_regime(profiles: DataFrame, regime_count: int = 4) -> DataFrame:
    """Add ``regime``, the cluster assigned by running k-means to convergence.

    Random initialization depends on partitioning, so rows are partitioned and sorted by station
    alone to make the result deterministic. A run with an empty cluster is retried with a new seed.
    """
    profiles = checkpointed(profiles)
    station_count, distinct_count = profiles.selectExpr(
        "count(*)", f"count(DISTINCT {_FEATURE_VECTOR_SQL})"
    ).first()
    if distinct_count <= 1:
        return profiles.withColumn("regime", lit(0))
    partition_count = max(_MIN_TASKS, math.ceil(station_count / _STATIONS_PER_TASK))
    points = (
        profiles.repartition(partition_count, "station_id")
        .sortWithinPartitions("station_id")
        .withColumn("features", array_to_vector(expr(_FEATURE_VECTOR_SQL)))
    )
    k = min(regime_count, distinct_count)
    for seed in _SEEDS:
        model = KMeans(
            k=k, seed=seed, initSteps=3, maxIter=1000, tol=1e-9, predictionCol="regime"
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(points).drop("features")
    raise RuntimeError(f"No start led to {k} regimes that all hold a station.")
