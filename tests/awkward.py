"""Generate a small dataset with a high proportion of edge cases.

Using few stations and hours produces many ties and overlaps around month boundaries, DST
transitions, the Unix epoch and extreme years. All values, including corrupt ones, are synthetic.
"""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import product
from random import Random

from tests.made_up import (
    make_bulletin,
    to_feed_record,
    format_hour_label,
    moment,
    make_cloud_coverage,
)

# Station ID, region, latitude, longitude and time zone.
_REGISTERED_STATIONS = [
    ("HUB", "Coast", 49.2, -123.2, "America/Vancouver"),
    ("AAAA", "Coast", 50.0, -122.5, "Europe/Berlin"),
    ("aaaa", "coast", 51.9, -121.1, "Australia/Lord_Howe"),
    (" AAAA", "", 49.9, -123.9, "Asia/Kathmandu"),
    ("", None, -0.5, -0.5, "unknown"),
    ("ÅS", "Poles", 90.0, 180.0, "Mars/Olympus"),
    ("ÅS", "Poles", 90.0, -180.0, "EST"),
    ("Q'\"|\\", "Poles", None, 200.0, None),
    ("MUTE", "Inland", 10.0, 10.0, "europe/berlin"),
]
_STATION_IDS = (
    ["HUB"] * 4 + [row[0] for row in _REGISTERED_STATIONS[:-1]] + ["STRAY", None]
)

_BASE_TIMES = [
    *map(
        moment,
        [
            "09-30",
            "10-05",
            "10-24",
            "10-26",
            "10-31",
            "11-03",
            "11-04",
            "11-09",
            "11-10",
        ],
    ),
    *(
        datetime(1969, 12, 31),
        datetime(1582, 10, 4),
        datetime(1, 1, 3),
        datetime(9980, 12, 31),
    ),
]
_MINUTE_OFFSETS = [0] * 8 + [30, 20.5]
_VALIDITY_HOURS = [0, 1, 1, 2, 2, 3, 3, 5, 8, 12, 24, 30, 2.75] * 12 + [
    -1,
    -1,
    384,
    384.01,
    90000,
]

_INVALID_TIMESTAMPS = [
    None,
    "",
    "NIL",
    "2024-11-31T00:00:00Z",
    "2024-10-05T24:00:00Z",
    "2024-10-5 1:00:00",
]
_DIRECTIONS = [
    "0",
    "10",
    "15",
    "44",
    "45",
    "090",
    "90",
    "180",
    "345",
    "350",
    "360",
    " +270 ",
] * 2
_DIRECTIONS += [
    "999",
    "-10",
    "2147483647",
    "-2147483648",
    "2147483648",
    "VRB",
    "90.0",
    "",
    None,
]
_SPEEDS = [
    "0",
    "4.25",
    "4.35",
    "5",
    "9.95",
    "10",
    "15.5",
    "20",
    "30",
    "99.95",
    " 12 ",
] * 2
_SPEEDS += ["-1", "-99.9", "100", "12KT", "7,5", "NaN", "1e1", "", None]
_BULLETIN_TYPES = [
    "INITIAL",
    "FM",
    "BECMG",
    "TEMPO",
    "TEMPO",
    " tempo ",
    "PROB30",
    "PROB40",
    None,
]
_EDGE_CASE_CLOUDS = [
    None,
    "",
    "SKC",
    "null",
    "[1]",
    "[{}]",
    '[{"cover":90,"baseHeight":300',
    "[{'cover':90,'baseHeight':300}]",
    '{"cover":60,"baseHeight":999,"type":"CB"}',
    '[ {"type":null, "baseHeight":400, "cover":51, "top":[1]} ]',
    '[{"cover":20.5,"baseHeight":"800","type":7},{"cover":100,"baseHeight":-101}]',
    make_cloud_coverage((2**63 - 1, 2**63 - 1), (70, 2**63 - 1)),
    make_cloud_coverage(*[(cover, 10 * cover) for cover in range(400)]),
]
_FILE_NAMES = [
    "gw1.jsonl",
    "GW1.jsonl",
    "_hidden",
    ".",
    "a/b c=%20+.jsonl",
    "é" * 200,
    "",
]
_EDGE_CASE_LINES = [
    None,
    "",
    " \t",
    "{}",
    "[]",
    "7",
    '"text"',
    '{"stationId":"HUB"',
    '{"a":1} {"b":2}',
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all five input tables."""
    rng = Random(seed)
    bulletins = _generate_bulletins(rng, 900)
    columns = ("station_id", "region_name", "latitude", "longitude", "time_zone")
    return {
        "bulletins": bulletins,
        "observations": _generate_observations(rng, 900),
        "feed_lines": _generate_feed_lines(
            rng, bulletins[::12] + _generate_bulletins(rng, 200)
        ),
        "legacy_hours": _generate_legacy_hours(rng, 400),
        "stations": [
            dict(zip(columns, row, strict=True)) for row in _REGISTERED_STATIONS
        ],
    }


def _random_time(rng: Random) -> datetime:
    offset = timedelta(hours=rng.randrange(30), minutes=rng.choice(_MINUTE_OFFSETS))
    return rng.choice(_BASE_TIMES) + offset


def _format_time_randomly(rng: Random, time: datetime) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(_INVALID_TIMESTAMPS)
    zone = timezone(timedelta(minutes=rng.choice([-420, 330, 1080])))
    offset_iso = time.replace(tzinfo=timezone.utc).astimezone(zone).isoformat()
    utc_iso = f"{time.isoformat()}Z"
    return rng.choice(
        [utc_iso] * 4 + [offset_iso, str(time), f" {time.isoformat()}.750Z "]
    )


def _random_arrival_time(rng: Random, time: datetime) -> datetime:
    return time + timedelta(hours=rng.choice([0, 0.01, 0.5, 1, 1 + 1e-9, 30, 500, -3]))


def _random_weather(rng: Random) -> dict:
    layers = [
        (rng.choice([20, 50, 51, 100]), rng.choice([0, 499, 500, 999, 1000, 3000]))
        for _ in range(rng.randrange(4))
    ]
    valid_clouds = make_cloud_coverage(
        *layers, cloud_type=rng.choice(["NC", "NC", "CB", "TCU"])
    )
    return {
        "wind_direction": rng.choice(_DIRECTIONS),
        "wind_speed": rng.choice(_SPEEDS),
        "cloud_coverage": (
            valid_clouds if rng.random() < 0.8 else rng.choice(_EDGE_CASE_CLOUDS)
        ),
    }


def _generate_bulletins(rng: Random, count: int) -> list[dict]:
    rows = [make_bulletin(0, "08-15 00:00", "08-15 01:00")]
    while len(rows) < count:
        station = rng.choice(_STATION_IDS)
        issue_time = _random_time(rng)
        # Future local times depend on each engine's tzdata version; UTC doesn't.
        if issue_time.year > 2024:
            station = "STRAY"
        for _ in range(rng.randint(1, 4)):
            lead_time = timedelta(
                hours=rng.randrange(-2, 9), minutes=rng.choice(_MINUTE_OFFSETS)
            )
            start = issue_time.replace(minute=0, second=0) + lead_time
            end = start + timedelta(hours=rng.choice(_VALIDITY_HOURS))
            text_fields = _random_weather(rng) | {
                "station_id": station,
                "issue_time": _format_time_randomly(rng, issue_time),
                "forecast_valid_from": _format_time_randomly(rng, start),
                "forecast_valid_to": _format_time_randomly(rng, end),
                "bulletin_type": rng.choice(_BULLETIN_TYPES),
            }
            for _ in range(rng.choice([1] * 8 + [2, 3])):
                rows.append(
                    text_fields | {"received_at": _random_arrival_time(rng, issue_time)}
                )
    seq_numbers = rng.sample(range(-(2**61), 2**61), len(rows))
    return [row | {"seq": seq} for row, seq in zip(rows, seq_numbers, strict=True)]


def _generate_observations(rng: Random, count: int) -> list[dict]:
    rows = []
    for obs_id in range(count):
        time = _random_time(rng) + timedelta(seconds=rng.choice([0, 0, 0, 1, -1]))
        id_fields = {"obs_id": obs_id, "station_id": rng.choice(_STATION_IDS)}
        time_fields = {
            "observed_time": _format_time_randomly(rng, time),
            "received_at": _random_arrival_time(rng, time),
        }
        rows.append(id_fields | time_fields | _random_weather(rng))
    return rows + rows[::20]


def _generate_feed_lines(rng: Random, bulletins: list[dict]) -> list[dict]:
    overrides = [{}] * 6 + [
        {"windSpeed": 12.5, "windDirection": 90},
        {"cloudCoverage": [{"cover": 80, "baseHeight": 700, "type": "CB"}]},
        {"stationId": None, "stationID": "HUB"},
        {
            "remarks": 'line\nbreak, "quotes" and ü',
            "checked": True,
            "extra": {"a": [1]},
        },
    ]
    lines = _EDGE_CASE_LINES * 3 + [
        json.dumps(
            to_feed_record(row) | rng.choice(overrides),
            separators=rng.choice([(",", ":"), (", ", ": "), (" , ", " : ")]),
            ensure_ascii=rng.random() < 0.5,
        )
        for row in bulletins
    ]
    rng.shuffle(lines)
    rows = [
        {
            "line_id": line_id,
            "file_name": rng.choice(_FILE_NAMES),
            "landed_at": _random_time(rng),
            "raw_line": line,
        }
        for line_id, line in enumerate(lines)
    ]
    return [
        *rows,
        *rows[::10],
        rows[0] | {"line_id": -1, "file_name": "blank", "raw_line": None},
    ]


def _generate_legacy_hours(rng: Random, count: int) -> list[dict]:
    stations = [station for station in _STATION_IDS if station is not None]
    hours = [str(_random_time(rng)) for _ in range(40)] + [
        "",
        "n/a",
        "2024-10",
        "it's=%1",
    ]
    keys = rng.sample(
        list(product(range(3), sorted(set(stations)), sorted(set(hours)))), count
    )
    rows = [
        {
            "run_id": run_id,
            "station_id": station,
            "hour_label": hour,
            "average_wind_speed": rng.choice([None, Decimal("5.0"), Decimal("99.9")]),
            "most_common_wind_direction": rng.choice([None, 90, 270]),
            "maximum_cloud_coverage": rng.choice([None, 100.0]),
            "average_cloud_base_height": rng.choice([None, 1000, 2**31 - 1]),
        }
        for run_id, station, hour in keys
    ]
    row_matching_forecast = (
        9,
        "AAAA",
        format_hour_label("08-15 00:00"),
        Decimal("5.0"),
        270,
        75.0,
        2000,
    )
    return [*rows, *rows[::10], dict(zip(rows[0], row_matching_forecast, strict=True))]
