"""Tests for the models, using synthetic weather data with known ground truth."""

from datetime import timedelta
from random import Random

import pyarrow as pa
import pytest

from hourcast.jobs import calibration
from hourcast.models import plausibility, regimes, wind_speed
from hourcast.sources.inputs import scan_bulletins, scan_stations
from tests.made_up import (
    make_bulletin,
    moment,
    make_observation,
    format_raw_time,
    make_cloud_coverage,
)
from tests.outcomes import has_cached_data, listed

TRAINING_CUTOFF = "2024-10-21 00:00:00"
HOURS_BEFORE_CUTOFF = 480


def format_hour_offset(hour_offset):
    return f"{moment('10-01') + timedelta(hours=hour_offset):%m-%d %H:%M}"


@pytest.fixture
def calibrate(spark, stored, tmp_path, table):
    """Run a calibration job on (station, hour offset, raw forecast, raw observation) tuples."""

    def run(job, pairs):
        bulletins, observations = [], []
        for row_id, (station, hour_offset, forecast, observed) in enumerate(pairs):
            time = format_hour_offset(hour_offset)
            bulletins.append(
                make_bulletin(row_id, time, time, station_id=station, **forecast)
            )
            observations.append(
                make_observation(row_id, time, station_id=station, **observed)
            )
        sources = stored(observations, "observations"), stored(bulletins)
        return job(spark, *sources, TRAINING_CUTOFF, str(tmp_path / "model"), table)

    return run


def make_wind_pair(station, hour_offset, forecast, observed):
    return (
        station,
        hour_offset,
        {"wind_speed": f"{forecast:.1f}"},
        {"wind_speed": f"{observed:.1f}"},
    )


def make_ceiling_pair(station, hour_offset, forecast, observed):
    return (
        station,
        hour_offset,
        *(
            {"cloud_coverage": make_cloud_coverage((90, base))}
            for base in (forecast, observed)
        ),
    )


def test_wind_model_learns_station_bias_without_data_leakage(
    spark, calibrate, tmp_path
):
    def generate_pairs(holdout_offset):
        rng = Random(5)
        for station, factor in {"RIDGE": 1.5, "VALLEY": 0.5}.items():
            for hour in range(600):
                forecast = rng.uniform(5, 30)
                offset = holdout_offset if hour >= HOURS_BEFORE_CUTOFF else 0
                yield make_wind_pair(
                    station, hour, forecast, forecast * factor + offset
                )
        yield make_wind_pair("UNSEEN", 599, 20, 20)

    result = calibrate(
        calibration.calibrate_wind_speed, generate_pairs(holdout_offset=0)
    )
    assert result.errors["rmse_after"] < 1 < 8 < result.errors["rmse_before"]
    predictions = dict(listed(result.scored, "obs_id", "corrected_speed"))
    assert predictions[max(predictions)] == pytest.approx(20, abs=1)

    model = calibration.load_model(spark, str(tmp_path / "model"))
    rescored_df = wind_speed.predict(
        result.scored.read().drop("corrected_speed"), model
    )
    assert dict(listed(rescored_df, "obs_id", "corrected_speed")) == predictions

    scored_with_offset = calibrate(
        calibration.calibrate_wind_speed, generate_pairs(holdout_offset=25)
    ).scored
    assert dict(
        listed(scored_with_offset, "obs_id", "corrected_speed")
    ) == pytest.approx(predictions)
    assert not has_cached_data(spark)


def test_ceiling_model_learns_false_alarm_rate_per_station(calibrate):
    pairs = [
        make_ceiling_pair(station, hour, 400, observed)
        for station, observed in {"FOGGY": 300, "CLEAR": 3000}.items()
        for hour in range(500)
    ]
    result = calibrate(calibration.calibrate_low_ceiling, pairs)
    probabilities = dict(listed(result.scored, "station_id", "probability"))
    assert probabilities["CLEAR"] < 0.1 < 0.9 < probabilities["FOGGY"]
    assert result.errors["brier_model"] < 0.01
    assert result.errors["brier_baseline"] == pytest.approx(0.25)


@pytest.mark.parametrize(
    ("job", "pair", "column", "expected"),
    [
        (
            calibration.calibrate_wind_speed,
            make_wind_pair("A", 500, 12.5, 3),
            "corrected_speed",
            12.5,
        ),
        (
            calibration.calibrate_low_ceiling,
            make_ceiling_pair("A", 500, 1, 1),
            "probability",
            0.5,
        ),
    ],
)
def test_model_falls_back_to_baseline_without_training_data(
    calibrate, job, pair, column, expected
):
    assert listed(calibrate(job, [pair]).scored, column) == [expected]


def test_data_entry_errors_rank_above_storm_confirmed_by_neighbours(spark, stored):
    rng = Random(2)
    station_ids = ["A", "B", "C", "D"]
    storm_period = 50
    bulletins = {}
    for station in station_ids:
        for period in range(100):
            time = format_hour_offset(6 * period)
            bulletins[station, period] = make_bulletin(
                len(bulletins),
                time,
                time,
                issued=time,
                station_id=station,
                wind_speed="80" if period == storm_period else str(rng.randint(5, 11)),
                cloud_coverage=make_cloud_coverage((80, rng.randint(2000, 4000))),
            )
    errors = {
        "unusual_wind_speed": {"wind_speed": "80"},
        "unusual_cloud_base": {"cloud_coverage": make_cloud_coverage((80, 30000))},
        "impossible_value": {"wind_direction": "2700"},
        "issued_after_arrival": {"issue_time": format_raw_time("10-02 18:00")},
        "unusual_validity": {"forecast_valid_to": format_raw_time("10-12 00:00")},
    }
    for period, overrides in enumerate(errors.values()):
        bulletins["A", period] |= overrides
    stations = [
        {"station_id": station_id, "latitude": 50.0, "longitude": 8.0}
        for station_id in station_ids
    ]

    ranked_df = plausibility.rank_by_implausibility(
        scan_bulletins(spark, stored(bulletins.values())),
        scan_stations(spark, stored(stations, "stations")),
    )
    assert listed(ranked_df.filter("score > 3"), "seq", "reason") == list(
        enumerate(errors)
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_regimes_recover_station_clusters_regardless_of_partitioning(spark, kinds):
    quadrant_columns = ("north_share", "east_share", "south_share", "west_share")
    rows = [
        {"station_id": f"{cluster}-{index}", "mean_speed": 10.0}
        | {
            column: float(column == quadrant_columns[cluster])
            for column in quadrant_columns
        }
        for cluster in range(kinds)
        for index in range(1 + 30 * cluster)
    ]
    profiles_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    assignments = listed(regimes.with_regime(profiles_df), "station_id", "regime")
    cluster_regime_pairs = {(station[0], regime) for station, regime in assignments}
    assert sorted(regime for _, regime in cluster_regime_pairs) == list(range(kinds))
    assert (
        listed(regimes.with_regime(profiles_df.repartition(3)), "station_id", "regime")
        == assignments
    )
