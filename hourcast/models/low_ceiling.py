"""Model the probability of an observed low ceiling, given the forecast in effect.

``pairs`` is the output of :func:`hourcast.plans.verification.build_ceiling_pairs`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hourcast.functions.clouds import LOW_CEILING_FT
from hourcast.models import pooling
from hourcast.plans.bulletins import IS_TEMPORARY

# Forecast ceiling band boundaries in feet, spaced most closely around the low-ceiling threshold.
_BAND_BOUNDARIES_FT = (500, 750, LOW_CEILING_FT, 1500, 3000)
_NO_CEILING_BAND = len(_BAND_BOUNDARIES_FT) + 1


def train(pairs: DataFrame) -> DataFrame:
    """Fit the pooled low-ceiling rate per station, forecast band and bulletin type."""
    class_count = 2 * (_NO_CEILING_BAND + 1)
    return pooling.fit_means(
        _with_class_no(pairs), class_count, {"low_share": "observed_low"}
    )


def predict(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``probability``, defaulting to 0.5 if the model had no training data."""
    return pooling.with_means(_with_class_no(pairs), model).selectExpr(
        *pairs.columns, "coalesce(low_share, 0.5D) AS probability"
    )


def with_baseline(pairs: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``baseline``: the low-ceiling rate in ``training`` for the same ``forecast_low``."""
    base_rates = training.groupBy("forecast_low").agg(
        expr("avg(int(observed_low)) AS baseline")
    )
    return pairs.join(broadcast(base_rates), "forecast_low", "left").fillna(
        {"baseline": 0.5}
    )


def _with_class_no(pairs: DataFrame) -> DataFrame:
    band_index = " + ".join(
        f"int(forecast_ceiling_ft >= {boundary})" for boundary in _BAND_BOUNDARIES_FT
    )
    band = f"coalesce({band_index}, {_NO_CEILING_BAND})"
    return pairs.selectExpr("*", f"2 * {band} + int({IS_TEMPORARY}) AS class_no")
