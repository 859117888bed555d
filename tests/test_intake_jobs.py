"""Tests for the jobs that ingest feed lines and maintain the bulletin store."""

import gzip
import os
from datetime import datetime

import pytest

from hourcast.jobs import bulletin_store, feed_loading
from hourcast.plans.summary import summarise
from hourcast.sources.inputs import scan_bulletins, scan_feed_lines
from hourcast.storage.tables import Table
from tests.made_up import make_bulletin, make_feed_line, to_feed_record, write_records
from tests.outcomes import has_cached_data, listed, stopped_at_switch

MORNING_BULLETIN = make_bulletin(1, "10-01 06:00", "10-01 07:00")
EVENING_BULLETIN = make_bulletin(2, "10-01 18:00", "10-01 18:00", wind_speed=None)
REVERSED_INTERVAL_BULLETIN = make_bulletin(
    3, "10-02 00:00", "10-01 00:00", wind_direction="VRB"
)

# A synthetic feed line, deliberately truncated.
TRUNCATED_JSON = '{"stationId":"AA'


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_file_format_is_inferred_from_path(spark, stored, tmp_path, file_format):
    rows = [MORNING_BULLETIN | {"station_id": ""}, EVENING_BULLETIN]
    path = f"{tmp_path}/bulletins.{file_format}/"
    scan_bulletins(spark, stored(rows)).write.save(path, format=file_format)
    assert scan_bulletins(spark, path).toArrow().to_pylist() == rows


def test_validation_accepts_bulletins_with_non_fatal_errors(spark, stored, table):
    source = stored(
        [
            MORNING_BULLETIN | {"wind_direction": "VRB"},
            EVENING_BULLETIN,
            REVERSED_INTERVAL_BULLETIN,
        ]
    )
    result = bulletin_store.validate(spark, source, table)
    assert result.faults_per_reason == {"bad_direction": 2, "reversed_validity": 1}
    assert listed(result.accepted, "seq", "wind_direction") == [(1, None), (2, 270)]
    assert listed(result.quarantine, "wind_direction") == ["VRB"] * 3


def test_purge_keeps_current_bulletins_and_archives_the_rest_unchanged(
    spark, stored, table
):
    resend = MORNING_BULLETIN | {"seq": 4}
    source = stored(
        [MORNING_BULLETIN, EVENING_BULLETIN, REVERSED_INTERVAL_BULLETIN, resend]
    )
    result = bulletin_store.purge_superseded(spark, source, table)
    for output_table, expected_rows in (
        (result.current, [EVENING_BULLETIN, resend]),
        (result.archive, [MORNING_BULLETIN, REVERSED_INTERVAL_BULLETIN]),
    ):
        assert output_table.read().toArrow().sort_by("seq").to_pylist() == expected_rows
    assert scan_bulletins(spark, source).count() == 4

    summary_before, summary_after = (
        listed(
            summarise(scan_bulletins(spark, location), per_station=True),
            "hour_label",
            "seq",
        )
        for location in (source, f"table:{table}")
    )
    assert summary_after == summary_before


def test_line_ingestion_is_idempotent(spark, stored, table):
    lines = [
        make_feed_line(1, MORNING_BULLETIN),
        make_feed_line(2, MORNING_BULLETIN),
        make_feed_line(3, TRUNCATED_JSON),
    ]
    feed_loading.ingest_lines(spark, stored(lines * 2, "feed_lines"), table)
    source = stored([*lines, make_feed_line(4, EVENING_BULLETIN)], "feed_lines")
    result = feed_loading.ingest_lines(spark, source, table)
    assert listed(result.raw_bulletins, "line_id") == [1, 2, 4]
    assert listed(result.quarantine, "file_name", "raw_line") == [
        ("relay.jsonl", TRUNCATED_JSON)
    ]


def test_second_file_is_ingested_or_raises_on_line_id_conflict(spark, tmp_path, table):
    landing_dir, archive_dir, other_archive_dir = (
        str(tmp_path / name) for name in ("landed", "archive", "separate")
    )
    for name, row in (("first", MORNING_BULLETIN), ("second", EVENING_BULLETIN)):
        feed_file = write_records(
            tmp_path / "landed" / f"{name}.jsonl", to_feed_record(row)
        )
        feed_loading.archive_files(spark, landing_dir, archive_dir)
        feed_loading.ingest_lines(spark, archive_dir, table)
    ingested_df = scan_bulletins(spark, f"table:{table}")
    assert listed(ingested_df, "seq", "wind_speed") == [(1, "5"), (2, None)]

    feed_loading.archive_files(spark, feed_file, other_archive_dir)
    with pytest.raises(
        Exception, match="Line 1 of second.jsonl is known from first.jsonl"
    ):
        feed_loading.ingest_lines(spark, other_archive_dir, table)


def test_feed_summary_tracks_lineage_and_recovers_from_failure(spark, stored, table):
    payloads = [
        MORNING_BULLETIN,
        MORNING_BULLETIN,
        TRUNCATED_JSON,
        REVERSED_INTERVAL_BULLETIN,
        None,
        EVENING_BULLETIN | {"station_id": None},
    ]
    lines = [
        make_feed_line(line_id, payload, f"{line_id}.jsonl")
        for line_id, payload in enumerate(payloads)
    ]
    source = stored(lines, "feed_lines")
    with stopped_at_switch(spark, 2):
        feed_loading.publish_feed_summary(spark, source, table)
    assert not has_cached_data(spark)
    summary = feed_loading.publish_feed_summary(spark, source, table)
    assert listed(summary, "line_id", "file_name") == [(1, "1.jsonl")] * 2
    reasons = listed(spark.table(f"{table}_quarantine"), "line_id", "reason")
    assert reasons == [(2, "corrupt"), (3, "reversed_validity"), (5, "missing_station")]


@pytest.mark.parametrize("broadcast_limit", [3, 2])
def test_feed_merge_is_idempotent(spark, stored, table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(feed_loading, "MAX_BROADCAST_LINES", broadcast_limit)
    store = Table.save(
        scan_bulletins(
            spark, stored([MORNING_BULLETIN, MORNING_BULLETIN | {"seq": 40}])
        ),
        table,
    )
    lines = [
        make_feed_line(1, MORNING_BULLETIN),
        make_feed_line(2, EVENING_BULLETIN),
        make_feed_line(3, EVENING_BULLETIN),
    ]
    source = stored(lines, "feed_lines")
    for expected_actions in (["inserted", "known", "repeat"], ["known"] * 3):
        assert (
            listed(feed_loading.merge_into_store(spark, source, table), "action")
            == expected_actions
        )
        assert listed(store, "seq", "wind_speed") == [(1, "5"), (40, "5"), (41, None)]


def test_landed_files_get_sequential_line_ids_and_manifest_entries(
    spark, tmp_path, table
):
    landing_dir = tmp_path / "landed"
    (landing_dir / "day two").mkdir(parents=True)
    contents = {
        "z 1+1.jsonl": f'{{"stationId":"B"}}\r\n\n{TRUNCATED_JSON}'.encode(),
        "day two/a.jsonl.gz": gzip.compress(b"{}\n"),
    }
    for day, (name, content) in enumerate(contents.items(), start=1):
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (0, day * 86400))

    feed_loading.archive_files(
        spark, str(landing_dir), str(tmp_path / "lines"), first_line_id=10
    )
    lines_df = scan_feed_lines(spark, str(tmp_path / "lines"))
    assert listed(lines_df, *lines_df.columns) == [
        (10, "z 1+1.jsonl", datetime(1970, 1, 2), '{"stationId":"B"}'),
        (11, "z 1+1.jsonl", datetime(1970, 1, 2), ""),
        (12, "z 1+1.jsonl", datetime(1970, 1, 2), TRUNCATED_JSON),
        (13, "a.jsonl.gz", datetime(1970, 1, 3), "{}"),
    ]
    manifest = feed_loading.record_manifest(spark, str(landing_dir), table)
    actual = listed(manifest, "file_name", "ok_lines", "corrupt_lines", "station_count")
    assert actual == [("a.jsonl.gz", 1, 0, 0), ("z 1+1.jsonl", 1, 1, 1)]


def test_restore_preserves_record_boundaries_and_byte_order_mark(
    spark, stored, tmp_path, table
):
    lines = [
        make_feed_line(1, '{"a":\r\n1}', "broken"),
        make_feed_line(2, "\ufeff{}", "marked"),
    ]
    source = stored(lines, "feed_lines")
    output_dir = str(tmp_path / "restored")
    manifest = feed_loading.restore_files(spark, source, output_dir, table)
    actual = listed(manifest, "file_name", "ok_lines", "corrupt_lines")
    assert actual == [("broken", 1, 0), ("marked", 0, 1)]
