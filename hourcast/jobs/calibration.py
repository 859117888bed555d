"""Train and save a model on reports before a cutoff, then score the rest with the saved model."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourcast.functions import utc
from hourcast.models import low_ceiling, wind_speed
from hourcast.operators.reuse import cached
from hourcast.plans import verification
from hourcast.sources.inputs import scan_bulletins, scan_observations
from hourcast.storage.releases import get_current_release_path, get_next_release_path
from hourcast.storage.tables import Table

log = logging.getLogger(__name__)

_REPORT_COLUMNS = ("obs_id", "station_id", "observed_time", "bulletin_type")


class CalibrationResult(NamedTuple):
    """The scored reports and their error metrics with and without the model."""

    scored: Table
    errors: dict[str, float | None]


def load_model(spark: SparkSession, model_folder: str) -> DataFrame:
    """Load the latest model from ``model_folder`` for use with its module's ``predict``."""
    return spark.read.parquet(get_current_release_path(spark, model_folder))


def calibrate_wind_speed(
    spark: SparkSession,
    observations: str,
    bulletins: str,
    cut: str,
    model_folder: str,
    table: str,
) -> CalibrationResult:
    """Train on reports before the UTC timestamp ``cut`` and correct later wind speed forecasts."""
    pairs = verification.build_wind_pairs(*_scan_inputs(spark, observations, bulletins))
    with cached(
        pairs.select(*_REPORT_COLUMNS, "forecast_speed", "observed_speed")
    ) as pairs:
        train_df, test_df = _train_test_split(pairs, cut)
        model = _save_model(wind_speed.train(train_df), model_folder)
        scored = Table.save(wind_speed.predict(test_df, model), table)
    return _evaluate(
        scored,
        rmse_before="sqrt(avg(pow(forecast_speed - observed_speed, 2)))",
        rmse_after="sqrt(avg(pow(corrected_speed - observed_speed, 2)))",
    )


def calibrate_low_ceiling(
    spark: SparkSession,
    observations: str,
    bulletins: str,
    cut: str,
    model_folder: str,
    table: str,
) -> CalibrationResult:
    """Train on reports before the UTC timestamp ``cut`` and predict later low-ceiling probability."""
    pairs = verification.build_ceiling_pairs(
        *_scan_inputs(spark, observations, bulletins)
    )
    ceiling_columns = ("forecast_ceiling_ft", "forecast_low", "observed_low")
    with cached(pairs.select(*_REPORT_COLUMNS, *ceiling_columns)) as pairs:
        train_df, test_df = _train_test_split(pairs, cut)
        model = _save_model(low_ceiling.train(train_df), model_folder)
        predictions = low_ceiling.predict(test_df, model)
        scored = Table.save(low_ceiling.with_baseline(predictions, train_df), table)
    return _evaluate(
        scored,
        brier_baseline="avg(pow(baseline - int(observed_low), 2))",
        brier_model="avg(pow(probability - int(observed_low), 2))",
    )


def _scan_inputs(
    spark: SparkSession, observations: str, bulletins: str
) -> tuple[DataFrame, DataFrame]:
    return scan_observations(spark, observations), scan_bulletins(spark, bulletins)


def _train_test_split(pairs: DataFrame, cut: str) -> tuple[DataFrame, DataFrame]:
    is_train = col("observed_time") < utc.timestamp_literal(cut)
    return pairs.filter(is_train), pairs.filter(~is_train)


def _save_model(model: DataFrame, model_folder: str) -> DataFrame:
    model.write.parquet(get_next_release_path(model.sparkSession, model_folder))
    return load_model(model.sparkSession, model_folder)


def _evaluate(scored: Table, **metrics: str) -> CalibrationResult:
    metric_exprs = (f"{expression} AS {name}" for name, expression in metrics.items())
    errors = scored.read().selectExpr(*metric_exprs).first().asDict()
    log.info("Errors on the reports in %s: %s", scored.name, errors)
    return CalibrationResult(scored, errors)
