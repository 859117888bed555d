"""Builders for test input rows. All stations and weather data here are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hourcast.sources.schemas import BULLETIN_TEXT_COLUMNS, FEED_KEYS

_TIMESTAMP_TYPE = pa.timestamp("us")
_WEATHER_FIELDS = dict.fromkeys(
    ("wind_direction", "wind_speed", "cloud_coverage"), "string"
)

SCHEMAS = {
    "bulletins": {
        "seq": "int64",
        **dict.fromkeys(BULLETIN_TEXT_COLUMNS, "string"),
        "received_at": _TIMESTAMP_TYPE,
    },
    "feed_lines": {
        "line_id": "int64",
        "file_name": "string",
        "landed_at": _TIMESTAMP_TYPE,
        "raw_line": "string",
    },
    "observations": {
        "obs_id": "int64",
        "station_id": "string",
        "observed_time": "string",
        **_WEATHER_FIELDS,
        "received_at": _TIMESTAMP_TYPE,
    },
    "legacy_hours": {
        "run_id": "int64",
        "station_id": "string",
        "hour_label": "string",
        "average_wind_speed": pa.decimal128(3, 1),
        "most_common_wind_direction": "int32",
        "maximum_cloud_coverage": "float32",
        "average_cloud_base_height": "int32",
    },
    "stations": {
        "station_id": "string",
        "station_name": "string",
        "region_name": "string",
        "latitude": "float64",
        "longitude": "float64",
        "elevation_ft": "int32",
        "time_zone": "string",
    },
}


def moment(time: str) -> datetime:
    """Parse an ``MM-DD HH:MM`` string, such as ``10-01 05:30``, as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{time}")


def format_raw_time(time: str | None) -> str | None:
    """Format an ``MM-DD HH:MM`` string as the ISO 8601 UTC timestamp that stations send."""
    return time and f"{moment(time).isoformat()}Z"


def format_hour_label(time: str) -> str:
    """Format an ``MM-DD HH:MM`` string as an hour label."""
    return str(moment(time))


def make_cloud_coverage(*layers: tuple[int, int], cloud_type: str = "NC") -> str:
    """Build a cloud coverage JSON string from ``(cover, base height)`` pairs."""
    records = [
        {"cover": cover, "baseHeight": base, "type": cloud_type}
        for cover, base in layers
    ]
    return json.dumps(records, separators=(",", ":"))


def make_bulletin(
    seq: int, start: str, end: str, issued: str | None = "09-01 00:00", **overrides
) -> dict:
    """Build a valid bulletin row received at ``start``; ``overrides`` can replace any column."""
    return {
        "seq": seq,
        "station_id": "AAAA",
        "issue_time": format_raw_time(issued),
        "forecast_valid_from": format_raw_time(start),
        "forecast_valid_to": format_raw_time(end),
        "wind_direction": "270",
        "wind_speed": "5",
        "cloud_coverage": make_cloud_coverage((75, 2000)),
        "bulletin_type": "INITIAL",
        "received_at": moment(start),
    } | overrides


def make_observation(obs_id: int, time: str, **overrides) -> dict:
    """Build a valid weather observation row; ``overrides`` can replace any column."""
    return {
        "obs_id": obs_id,
        "station_id": "AAAA",
        "observed_time": format_raw_time(time),
        "wind_direction": "270",
        "wind_speed": "5",
        "cloud_coverage": make_cloud_coverage((75, 2000)),
        "received_at": moment(time),
    } | overrides


def to_feed_record(row: dict) -> dict:
    """Convert a bulletin row to a feed record by mapping column names to feed keys."""
    return {key: row[column] for column, key in FEED_KEYS.items()}


def make_feed_line(
    line_id: int, content: dict | str | None, file_name: str = "relay.jsonl"
) -> dict:
    """Build a ``feed_lines`` row containing a JSON-encoded bulletin or raw text."""
    return {
        "line_id": line_id,
        "file_name": file_name,
        "landed_at": moment("10-01 00:00"),
        "raw_line": (
            json.dumps(to_feed_record(content))
            if isinstance(content, dict)
            else content
        ),
    }


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Write rows of the named input table to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )
    return str(path)


def write_records(path: Path, *records: dict | str) -> str:
    """Write records to a JSON Lines file and return its path. Strings are written verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{r if isinstance(r, str) else json.dumps(r)}\n" for r in records)
    )
    return str(path)


def write_data_folder(data_dir: Path, files: int = 2, **tables: Sequence[dict]) -> str:
    """Write each input table as ``files`` Parquet files; omitted tables are written empty."""
    for table_name in SCHEMAS:
        for part in range(files):
            rows = tables.get(table_name, ())[part::files]
            write_rows(
                data_dir / f"{table_name}.parquet" / f"{part}.parquet", table_name, rows
            )
    return str(data_dir)
