"""Compare the timestamp, wind and JSON parsers with Python references on edge cases and fuzzed input.

All inputs are synthetic, and most are deliberately malformed.
"""

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from random import Random

import numpy as np
import pytest

from hourcast.functions import clouds, parsing
from hourcast.plans import feed
from hourcast.sources.inputs import scan_feed_lines
from hourcast.sources.schemas import BULLETIN_TEXT_COLUMNS, FEED_KEYS
from tests.made_up import (
    make_bulletin,
    make_feed_line,
    to_feed_record,
    make_cloud_coverage,
)

TIMESTAMP_CASES = {
    "2024-10-01T05:30:00Z": "2024-10-01 05:30:00",
    "2024-11-03 01:30:07": "2024-11-03 01:30:07",
    "  2024-10-01T05:30:00.999Z ": "2024-10-01 05:30:00",
    "2024-10-01T05:30:00-07:00": "2024-10-01 12:30:00",
    "2024-10-01T05:30:00.5+18:00": "2024-09-30 11:30:00",
    "1969-12-31T23:59:59.9Z": "1969-12-31 23:59:59",
    "2024-02-29T00:00:00Z": "2024-02-29 00:00:00",
    "2023-02-29T00:00:00Z": None,
    "2024-10-01T24:00:00Z": None,
    "2024-10-01T05:30:60Z": None,
    "2024-10-01T05:30:00+18:01": None,
    "2024-10-01t05:30:00z": None,
    "2024-10-01T05:30:00Z\n": None,
    " 2024-1-01T05:30:00Z": None,
    "+2024-1-01T05:30:00Z": None,
    "12024-1-01T05:30:00Z": None,
    "2024-10-01": None,
    "٢٠٢٤-10-01T05:30:00Z": None,
}
WIND_DIRECTION_CASES = {
    "090": 90,
    " -10 ": -10,
    "+999": 999,
    "90.0": None,
    "VRB": None,
    "2147483648": None,
}
WIND_SPEED_CASES = {
    "4.25": "4.2",
    "4.35": "4.3",
    "0.75": "0.8",
    "99.95": "99.9",
    " -1 ": "-1",
    "-0.04": "0",
}
WIND_SPEED_CASES |= dict.fromkeys(
    ["99.96", "100", "9" * 50, "1e1", ".5", "5.", "NaN", "7,5", "12KT", "\t5"]
)

CLOUD_COVERAGE_SAMPLES = [
    make_cloud_coverage((20, 600), (75, 1200)),
    make_cloud_coverage(*[(50, 100)] * 400),
    "[]",
    f'[{{"cover":{"7" * 1200},"baseHeight":5,"type":1.{"5" * 1200}}},{{"cover":1}}]',
    '{"cover":1,"cover":2,"Cover":3,"type":{"a":[1.50,"|",null]}}',
    ' [ {"baseHeight":-0, "cover":1e2, "type":true} , {"type":"a\\"b","cover":"20"} ] ',
    '[{"cover":9223372036854775807,"baseHeight":9223372036854775808,"type":11.10}]',
    '[{"c\\u006fver":5,"baseHeight":20.0,"type":""}]',
    *(
        "[{}],[{}]",
        "[{}] x",
        "{},{}",
        "[{},]",
        "[{},null]",
        "[[{}]]",
        '{},"a":1',
        "{}}",
        "null",
    ),
    *(
        '[{"cover":NaN}]',
        '[{"cover":01}]',
        "[{'cover':1}]",
        "[{cover:1}]",
        '"[]"',
        "\ufeff[]",
    ),
]
JSON_LINE_SAMPLES = [
    json.dumps(
        to_feed_record(make_bulletin(1, "10-01 00:00", "10-01 05:00")),
        separators=(",", ":"),
    ),
    '{"stationId": "A", "stationID": "B", "stationId": "\\u00e9\\n\\\\", "error": "x"}',
    '{"windSpeed":11.10,"windDirection":-0,"type":null,"cloudCoverage":[ {"cover": 5} ],"a":false}',
    '{"type":1,"type":"|","st\\u0061tionId":"1|","":{}}',
    f'{{"type":"FM","windSpeed":{"7" * 1200},"remarks":{"7" * 1200}}}',
    json.dumps({"remarks": 'a\\"' * 20_000}),
    *(
        "{}",
        "",
        " \t\r\n",
        "\u00a0",
        "[{}]",
        "{}{}",
        '{"a":"b"} x',
        '{"a":"\t"}',
        '{"a":"\\x"}',
    ),
]


class RawJsonNumber(str):
    """A JSON number that preserves its source text."""


def fuzz_strings(texts, alphabet, count=4000):
    """Return None, the inputs, and variants with a few characters deleted, inserted or replaced."""
    rng, variants = Random(1), [None, *texts]
    short_texts = [text for text in texts if len(text) < 1000]
    for _ in range(count):
        text = rng.choice(short_texts)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            suffix = text[position + rng.randrange(2) :]
            text = text[:position] + rng.choice(["", *alphabet]) + suffix
        variants.append(text)
    return variants


def reference_parse_timestamp(text):
    pattern = r"(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    match = re.fullmatch(pattern, (text or "").strip(" "), re.ASCII)
    try:
        timestamp = datetime.fromisoformat(match[1] + (match[2] or "Z"))
    except (TypeError, ValueError):
        return None
    return timestamp if abs(timestamp.utcoffset()) <= timedelta(hours=18) else None


def reference_parse_direction(text):
    is_number = re.fullmatch(r" *[+-]?[0-9]+ *", text or "")
    return int(text) if is_number and -(2**31) <= int(text) < 2**31 else None


def reference_parse_speed(text):
    if (
        not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text or "")
        or abs(float(text)) > 100
    ):
        return None
    speed = Decimal(float(np.float32(text))).quantize(Decimal("0.1"), ROUND_HALF_EVEN)
    return speed if abs(speed) < 100 else None


def python_json(text):
    try:
        return json.loads(
            text or "",
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return None


def json_text(value):
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items())
            + "}"
        )
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value):
    return value if value is None or isinstance(value, str) else json_text(value)


def as_integer(value):
    is_integer = isinstance(value, RawJsonNumber) and value.lstrip("-").isdigit()
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def reference_parse_cloud_layers(text):
    value = python_json(text)
    layers = value if isinstance(value, list) else [value]
    if not all(isinstance(layer, dict) for layer in layers):
        return None
    return [
        {
            "cover": as_integer(layer.get("cover")),
            "base_height": as_integer(layer.get("baseHeight")),
            "cloud_type": as_text(layer.get("type")),
        }
        for layer in layers
    ]


@pytest.fixture
def as_lines(spark, stored):
    def make_lines_df(texts):
        rows = [make_feed_line(line_id, text) for line_id, text in enumerate(texts)]
        return scan_feed_lines(spark, stored(rows, "feed_lines"))

    return make_lines_df


@pytest.fixture
def read(as_lines):
    def apply_parser(parser, texts):
        arrow_table = (
            as_lines(texts)
            .select("raw_line", parser("raw_line").alias("value"))
            .toArrow()
        )
        return {row["raw_line"]: row["value"] for row in arrow_table.to_pylist()}

    return apply_parser


def test_parse_time_matches_reference(read):
    actual = read(
        parsing.parse_time, fuzz_strings(TIMESTAMP_CASES, "0123569-+:. TZN\t")
    )
    assert actual == {text: reference_parse_timestamp(text) for text in actual}
    for text, expected in TIMESTAMP_CASES.items():
        assert actual[text] == (
            expected and datetime.fromisoformat(expected).replace(tzinfo=UTC)
        ), text


def test_parse_direction_matches_reference(read):
    actual = read(
        parsing.parse_direction, fuzz_strings(WIND_DIRECTION_CASES, "079-+. \tL٣")
    )
    assert actual == {text: reference_parse_direction(text) for text in actual}
    assert {text: actual[text] for text in WIND_DIRECTION_CASES} == WIND_DIRECTION_CASES


def test_parse_speed_matches_reference(read):
    two_decimal_speeds = [f"{number / 100:.2f}" for number in range(10_001)]
    actual = read(
        parsing.parse_speed,
        fuzz_strings(WIND_SPEED_CASES, "0459-+. ef") + two_decimal_speeds,
    )
    assert actual == {text: reference_parse_speed(text) for text in actual}
    for text, expected in WIND_SPEED_CASES.items():
        assert actual[text] == (expected and Decimal(expected)), text


def test_parse_layers_matches_reference(read):
    actual = read(
        clouds.parse_layers, fuzz_strings(CLOUD_COVERAGE_SAMPLES, '[]{}",:\\|01-.e ')
    )
    assert actual == {text: reference_parse_cloud_layers(text) for text in actual}


def test_parse_lines_matches_reference(as_lines):
    parsed_df = feed.parse_lines(
        as_lines(fuzz_strings(JSON_LINE_SAMPLES, '[]{}",:\\|01-.u '))
    )
    for row in parsed_df.toArrow().to_pylist():
        line = row["raw_line"]
        record, status = python_json(line), "ok"
        if not isinstance(record, dict):
            record, status = {}, "corrupt" if (line or "").strip(" \t\r\n") else "blank"
        values = [as_text(record.get(key)) for key in FEED_KEYS.values()]
        assert [row[column] for column in ("status", *BULLETIN_TEXT_COLUMNS)] == [
            status,
            *values,
        ], line


def test_unknown_keys_allow_arbitrary_nesting_depth(as_lines, read):
    nested = f'{{"type":"CB","remarks":{"[" * 50_000}{"]" * 50_000}}}'
    assert feed.parse_lines(as_lines([nested])).first().bulletin_type == "CB"
    assert [
        layer["cloud_type"] for layer in read(clouds.parse_layers, [nested])[nested]
    ] == ["CB"]


def test_schema_drift_counts_json_types_per_key(as_lines):
    lines = fuzz_strings(JSON_LINE_SAMPLES, '[]{}",:\\|01-.u ')
    json_types = {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = Counter(
        (key, json_types.get(type(value), "null"))
        for record in map(python_json, lines)
        if isinstance(record, dict)
        for key, value in record.items()
    )
    drift_rows = feed.detect_schema_drift(as_lines(lines)).collect()
    assert {
        (row.key_name, row.value_kind): row.line_count for row in drift_rows
    } == expected
