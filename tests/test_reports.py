"""Test the reports on examples small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from hourcast.plans import consensus, observed, series, stations, versions
from hourcast.plans.hours import get_current_forecast
from hourcast.sources.inputs import scan_bulletins, scan_observations, scan_stations
from tests.made_up import (
    make_bulletin,
    format_hour_label,
    moment,
    make_observation,
    make_cloud_coverage,
)
from tests.outcomes import listed

NOON = "10-01 12:00"


@pytest.fixture
def bulletins(spark, stored):
    return lambda *rows: scan_bulletins(spark, stored(rows))


@pytest.fixture
def forecast(bulletins):
    return lambda *rows: get_current_forecast(bulletins(*rows))


def test_hourly_metrics_weight_wind_per_bulletin_and_cloud_per_layer(bulletins):
    metrics_df = consensus.hourly_metrics(
        bulletins(
            make_bulletin(
                1,
                NOON,
                NOON,
                wind_speed="4.1",
                wind_direction="090",
                cloud_coverage=make_cloud_coverage(),
            ),
            make_bulletin(2, NOON, NOON, wind_speed=None, wind_direction=None),
            make_bulletin(
                3,
                NOON,
                NOON,
                wind_speed="10",
                cloud_coverage=make_cloud_coverage(*[(20, 1000)] * 3),
            ),
        )
    )
    assert listed(metrics_df, *metrics_df.columns) == [
        (format_hour_label(NOON), 3, Decimal("7.1"), 90, 75, 1250.0)
    ]


def test_local_day_has_25_hours_when_dst_ends(spark, stored, forecast):
    stations_path = stored(
        [{"station_id": "AAAA", "time_zone": "Europe/Berlin"}], "stations"
    )
    forecast_df = forecast(make_bulletin(1, "10-26 21:00", "10-27 23:00"))
    daily_df = stations.local_days(forecast_df, scan_stations(spark, stations_path))
    assert listed(daily_df, "local_date", "hour_count") == [
        (date(2024, 10, 26), 1),
        (date(2024, 10, 27), 25),
        (date(2024, 10, 28), 1),
    ]


def test_forward_fill_stops_at_max_stale_hours(forecast):
    forecast_df = forecast(
        make_bulletin(1, "10-01 06:00", "10-01 06:00"), make_bulletin(2, NOON, NOON)
    )
    filled_df = series.fill_gaps(forecast_df, max_stale_hours=2)
    assert listed(filled_df, "hour_label", "seq", "hours_stale") == [
        (format_hour_label("10-01 06:00"), 1, 0),
        (format_hour_label("10-01 07:00"), 1, 1),
        (format_hour_label("10-01 08:00"), 1, 2),
        (format_hour_label(NOON), 2, 0),
    ]


def test_outlook_uses_time_range_window_and_reports_earliest_peak(forecast):
    speeds = {
        "09-30 23:00": "2",
        "10-01 00:00": "8",
        "10-01 01:00": "8",
        "10-01 03:00": "20",
    }
    rows = [
        make_bulletin(seq, time, time, wind_speed=speeds[time])
        for seq, time in enumerate(speeds)
    ]
    outlook_df = series.outlook(forecast(*rows), reach_hours=3)
    assert listed(
        outlook_df, "hour_label", "hour_count", "mean_wind_speed", "peak_hour"
    ) == [
        (format_hour_label("09-30 23:00"), 3, 6.0, format_hour_label("10-01 00:00")),
        (format_hour_label("10-01 00:00"), 2, 8.0, format_hour_label("10-01 00:00")),
        (format_hour_label("10-01 01:00"), 2, 14.0, format_hour_label("10-01 03:00")),
        (format_hour_label("10-01 03:00"), 1, 20.0, format_hour_label("10-01 03:00")),
    ]


def test_as_of_forecast_excludes_bulletins_received_after_cutoff(bulletins):
    early = make_bulletin(1, NOON, "10-01 13:00", received_at=moment("10-01 10:00"))
    late = early | {"seq": 2, "received_at": moment("10-01 10:00:00.000001")}
    as_of_df = versions.forecast_as_of_lead(bulletins(early, late), lead_hours=2)
    actual = listed(as_of_df, "hour_label", "seq", "revised")
    assert actual == [
        (format_hour_label(NOON), 1, True),
        (format_hour_label("10-01 13:00"), 2, False),
    ]


def test_only_trend_reversals_count_as_flip_flops(bulletins):
    speeds_by_station = {
        "STEADY": ["5", "10", "20", "30"],
        "FICKLE": ["10", "20", None, "10", "20"],
    }
    revisions = [
        (station, speed)
        for station, speeds in speeds_by_station.items()
        for speed in speeds
    ]
    rows = [
        make_bulletin(
            seq, NOON, NOON, f"10-01 0{seq}:00", station_id=station, wind_speed=speed
        )
        for seq, (station, speed) in enumerate(revisions)
    ]
    stability_df = versions.stability(bulletins(*rows))
    actual = listed(
        stability_df, "station_id", "reversed_hours", "mean_issues", "flip_flop_index"
    )
    assert actual == [("FICKLE", 1, 4.0, 10.0), ("STEADY", 0, 4.0, 0.0)]


def test_convective_spell_spans_midnight_and_bulletin_change(forecast):
    forecast_df = forecast(
        make_bulletin(
            1,
            "09-30 22:00",
            "10-01 04:00",
            cloud_coverage=make_cloud_coverage((30, 900), cloud_type="TCU"),
        ),
        make_bulletin(
            2,
            "10-01 01:00",
            "10-01 02:00",
            cloud_coverage=make_cloud_coverage((30, 700), cloud_type="CB"),
        ),
        make_bulletin(
            3,
            "10-01 03:00",
            "10-01 03:00",
            cloud_coverage=make_cloud_coverage((90, 100)),
        ),
    )
    columns = ("first_hour", "hour_count", "cumulonimbus_hours", "min_base_height")
    actual = listed(series.convective_spells(forecast_df), *columns)
    assert actual == [
        (format_hour_label("09-30 22:00"), 5, 2, 700),
        (format_hour_label("10-01 04:00"), 1, 0, 900),
    ]


def test_hourly_summary_applies_corrections_and_deduplicates_observations(
    spark, stored
):
    original = make_observation(2, "10-01 12:20", wind_speed="90")
    correction = original | {
        "obs_id": 1,
        "wind_speed": "9",
        "received_at": moment("10-01 13:00"),
    }
    rows = [
        original,
        correction,
        *[make_observation(3, "10-01 12:50", wind_speed="2")] * 2,
    ]
    summary_df = observed.hourly_summary(
        scan_observations(spark, stored(rows, "observations"))
    )
    actual = listed(summary_df, "hour_label", "report_count", "avg_wind_speed")
    assert actual == [(format_hour_label(NOON), 2, Decimal("5.5"))]
