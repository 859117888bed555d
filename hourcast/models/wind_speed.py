"""Regress observed wind speed on forecast wind speed.

``pairs`` is the output of :func:`hourcast.plans.verification.build_wind_pairs`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.models import pooling
from hourcast.plans.bulletins import IS_TEMPORARY

# Sufficient statistics for a least-squares fit.
_MOMENTS = {
    "mean_forecast": "forecast_speed",
    "mean_observed": "observed_speed",
    "mean_square": "forecast_speed * forecast_speed",
    "mean_product": "forecast_speed * observed_speed",
}


def fit_station_regressions(pairs: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Fit an unpooled least-squares regression per station and compute the raw forecast RMSE.

    The coefficients are null with fewer than ``min_pairs`` pairs, or if all forecasts are equal.
    """
    can_fit = f"count(*) >= {min_pairs} AND min(forecast_speed) < max(forecast_speed)"
    speed_columns = "observed_speed, forecast_speed"
    return pairs.groupBy("station_id").agg(
        expr("count(*) AS pair_count"),
        expr(f"if({can_fit}, regr_slope({speed_columns}), NULL) AS slope"),
        expr(f"if({can_fit}, regr_intercept({speed_columns}), NULL) AS intercept"),
        expr("sqrt(avg(pow(speed_error, 2))) AS raw_rmse"),
    )


def train(pairs: DataFrame) -> DataFrame:
    """Fit partially pooled regressions per station, for prevailing and for temporary bulletins.

    Temporary groups are fitted separately because they forecast transient worst-case conditions.
    """
    return pooling.fit_means(_with_class_no(pairs), 2, _MOMENTS)


def predict(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``corrected_speed``, defaulting to the forecast if the model had no training data."""
    variance = "(mean_square - mean_forecast * mean_forecast)"
    slope = f"if({variance} > 1e-9, (mean_product - mean_forecast * mean_observed) / {variance}, 1)"
    fitted = f"greatest(mean_observed + {slope} * (forecast_speed - mean_forecast), 0)"
    return pooling.with_means(_with_class_no(pairs), model).selectExpr(
        *pairs.columns,
        f"if(mean_observed IS NULL, forecast_speed, {fitted}) AS corrected_speed",
    )


def _with_class_no(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("*", f"int({IS_TEMPORARY}) AS class_no")
