"""Input schemas. Timestamps without a time zone are in UTC."""

# Maps the column names of a bulletin's eight text fields to their keys in the JSON feed.
FEED_KEYS = {
    "station_id": "stationId",
    "issue_time": "issueTime",
    "forecast_valid_from": "forecastValidFrom",
    "forecast_valid_to": "forecastValidTo",
    "wind_direction": "windDirection",
    "wind_speed": "windSpeed",
    "cloud_coverage": "cloudCoverage",
    "bulletin_type": "type",
}
BULLETIN_TEXT_COLUMNS = tuple(FEED_KEYS)

BULLETINS_SCHEMA = ", ".join(
    [
        "seq BIGINT",
        *(f"{column} STRING" for column in BULLETIN_TEXT_COLUMNS),
        "received_at TIMESTAMP_NTZ",
    ]
)

FEED_LINES_SCHEMA = (
    "line_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, raw_line STRING"
)

OBSERVATIONS_SCHEMA = """
    obs_id BIGINT, station_id STRING, observed_time STRING, wind_direction STRING,
    wind_speed STRING, cloud_coverage STRING, received_at TIMESTAMP_NTZ"""

STATIONS_SCHEMA = """
    station_id STRING, station_name STRING, region_name STRING, latitude DOUBLE,
    longitude DOUBLE, elevation_ft INT, time_zone STRING"""

LEGACY_HOURS_SCHEMA = """
    run_id BIGINT, station_id STRING, hour_label STRING, average_wind_speed DECIMAL(3, 1),
    most_common_wind_direction INT, maximum_cloud_coverage FLOAT, average_cloud_base_height INT"""
