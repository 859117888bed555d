"""Queries for forecast verification, calibration and modelling."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourcast.jobs import calibration
from hourcast.models import plausibility, regimes, wind_speed
from hourcast.plans import observed, verification
from hourcast.plans.hours import get_current_forecast
from hourcast.sources.inputs import (
    get_table_path,
    read_bulletins,
    read_observations,
    read_stations,
)
from hourcast.storage.workspace import Workspace

# Models are trained on observations before this UTC time and evaluated on the rest.
TRAINING_CUTOFF = "2024-11-10 00:00:00"


def observed_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four observed measures per station and hour, after applying corrections."""
    return observed.hourly_summary(read_observations(spark, data_dir))


def forecast_observation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the forecast in effect at the time."""
    return verification.build_forecast_pairs(
        *_read_observations_and_bulletins(spark, data_dir)
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's wind error at lead times of at least 0, 6, 12 and 24 hours."""
    pairs = verification.build_wind_pairs(
        *_read_observations_and_bulletins(spark, data_dir), leads=(0, 6, 12, 24)
    )
    return verification.error_by_lead(pairs)


def low_ceiling_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-ceiling forecast skill per region and month."""
    pairs = verification.build_ceiling_pairs(
        *_read_observations_and_bulletins(spark, data_dir)
    )
    return verification.ceiling_skill(pairs, read_stations(spark, data_dir))


def wind_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of observed on forecast wind speed for each station."""
    return wind_speed.fit_station_regressions(
        verification.build_wind_pairs(
            *_read_observations_and_bulletins(spark, data_dir)
        )
    )


def wind_speed_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct holdout forecast speeds with a model trained on data before the cutoff."""
    return _calibrate_and_score(
        spark, data_dir, calibration.calibrate_wind_speed
    ).select(
        "obs_id", "station_id", "forecast_speed", "observed_speed", "corrected_speed"
    )


def low_ceiling_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout low-ceiling probabilities with a model trained on data before the cutoff."""
    return _calibrate_and_score(
        spark, data_dir, calibration.calibrate_low_ceiling
    ).select("obs_id", "station_id", "forecast_low", "observed_low", "probability")


def station_wind_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into four wind regimes."""
    forecast = get_current_forecast(read_bulletins(spark, data_dir))
    return regimes.with_regime(regimes.wind_profiles(forecast))


def implausible_bulletin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank well-formed bulletins by implausibility to surface likely data entry errors."""
    bulletins = read_bulletins(spark, data_dir)
    return plausibility.rank_by_implausibility(
        bulletins, read_stations(spark, data_dir)
    )


def _read_observations_and_bulletins(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_observations(spark, data_dir), read_bulletins(spark, data_dir)


def _calibrate_and_score(
    spark: SparkSession,
    data_dir: str,
    calibrate: Callable[..., calibration.CalibrationResult],
) -> DataFrame:
    workspace = Workspace(spark)
    result = calibrate(
        spark,
        get_table_path(data_dir, "observations"),
        get_table_path(data_dir, "bulletins"),
        cut=TRAINING_CUTOFF,
        model_folder=workspace.path("model"),
        table=workspace.table("scored"),
    )
    return result.scored.read()
