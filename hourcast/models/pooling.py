"""Partial pooling: shrink per-station means toward the all-station mean when data is sparse.

Examples fall into a fixed number of classes. Each station's mean within a class is smoothed toward
the class mean with a pseudo-count, and each class mean is likewise smoothed toward the global mean.
Training is one aggregation and the model is a table, so neither is limited by the number of
stations.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit

# Pseudo-counts for smoothing a class toward the global mean, and a station toward its class mean.
CLASS_PRIOR_WEIGHT = 2
STATION_PRIOR_WEIGHT = 40

_KEYS = ("station_id", "class_no")


def fit_means(
    examples: DataFrame, class_count: int, statistics: Mapping[str, str]
) -> DataFrame:
    """Fit the pooled mean of each SQL expression in ``statistics``, per station and ``class_no``.

    Every class also gets a fallback row with a null station, for stations not seen in that class.
    The means are null if there are no examples.
    """
    exprs = {name: F.expr(f"double({sql})") for name, sql in statistics.items()}
    global_means = examples.agg(
        *(avg(expr).alias(name) for name, expr in exprs.items())
    ).first()
    per_station = examples.groupBy(*_KEYS).agg(
        F.expr("count(*) AS examples"),
        *(F.sum(expr).alias(f"{name}_sum") for name, expr in exprs.items()),
    )
    sum_columns = ["examples", *(f"{name}_sum" for name in statistics)]
    classes = examples.sparkSession.range(class_count, numPartitions=1)
    # Exactly one row per class, so it is safe to broadcast.
    per_class = (
        per_station.unionByName(
            classes.selectExpr("int(id) AS class_no"), allowMissingColumns=True
        )
        .groupBy("class_no")
        .agg(
            *(
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in sum_columns
            )
        )
        .withColumns(
            {name: lit(global_means[name]).cast("double") for name in statistics}
        )
        .selectExpr(
            "class_no",
            *(_smoothed_mean_sql(name, CLASS_PRIOR_WEIGHT) for name in statistics),
        )
    )
    return (
        per_station.join(broadcast(per_class), "class_no", "left")
        .selectExpr(
            *_KEYS,
            *(_smoothed_mean_sql(name, STATION_PRIOR_WEIGHT) for name in statistics),
        )
        .unionByName(per_class, allowMissingColumns=True)
    )


def with_means(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's means for each row's station and class, falling back to the class means.

    The per-station table grows with the data, so Spark is left to choose the join strategy by size
    and to split skewed partitions for hot stations.
    """
    names = [column for column in model.columns if column not in _KEYS]
    per_class = model.filter("station_id IS NULL").selectExpr(
        "class_no", *(f"{name} AS class_{name}" for name in names)
    )
    return (
        df.join(model.filter("station_id IS NOT NULL"), list(_KEYS), "left")
        .join(broadcast(per_class), "class_no", "left")
        .selectExpr(
            *df.columns,
            *(f"coalesce({name}, class_{name}) AS {name}" for name in names),
        )
    )


def _smoothed_mean_sql(name: str, prior_weight: int) -> str:
    """Build SQL for a group's mean, smoothed toward the prior mean in column ``name``."""
    return f"({name}_sum + {prior_weight} * {name}) / (examples + {prior_weight}) AS {name}"
