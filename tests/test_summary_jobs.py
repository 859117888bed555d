"""Tests for summary table job guarantees: naming, rerun behaviour and partition isolation."""

import json
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest

from hourcast import cli
from hourcast.jobs import (
    feed_hours,
    feed_loading,
    maintenance,
    publishing,
    serving,
    withdrawal,
)
from hourcast.jobs.summary_tables import HOUR_COLUMNS, SummaryTable
from hourcast.plans.summary import summarise
from hourcast.sources.inputs import bulletins_from_records
from hourcast.streaming.summary import update_hourly_summary
from tests.made_up import (
    make_bulletin,
    make_feed_line,
    to_feed_record,
    format_hour_label,
    moment,
    make_cloud_coverage,
    write_records,
)
from tests.outcomes import (
    files,
    has_cached_data,
    listed,
    corrupt_partitions,
    stopped_at_switch,
)

# One forecast with four groups, followed by its amendment.
# Fields: issue time, valid from, valid to, wind direction, wind speed, cloud layers, type.
WORKED_EXAMPLE = [
    (
        "03-30T20:40",
        "03-30T21",
        "03-31T09",
        300,
        4.1,
        [(20, 600), (75, 1200)],
        "INITIAL",
    ),
    ("03-30T20:40", "03-30T21", "03-31T05", 300, 4.1, [(45, 600), (90, 1800)], "TEMPO"),
    ("03-30T20:40", "03-31T09", "03-31T18", 290, 5.1, [(45, 450), (100, 900)], "FM"),
    ("03-30T20:40", "03-31T18", "04-01T00", 270, 5.1, [(20, 450), (85, 1500)], "FM"),
    (
        "03-30T23:40",
        "03-31T00",
        "03-31T09",
        270,
        4.1,
        [(20, 750), (90, 1600)],
        "INITIAL",
    ),
]

SEPTEMBER_BULLETIN = make_bulletin(1, "09-15 00:00", "09-15 00:00")
MONTH_END_BULLETIN = make_bulletin(
    2, "10-31 22:00", "11-01 00:00", issued="10-31 12:00"
)
REVERSED_INTERVAL_BULLETIN = make_bulletin(3, "10-02 00:00", "10-01 00:00")


def make_legacy_hourly_row(run_id, time, direction=90):
    return {
        "run_id": run_id,
        "station_id": "AAAA",
        "hour_label": format_hour_label(time),
        "most_common_wind_direction": direction,
    }


@pytest.fixture
def migrated(spark, stored, table):
    times = ["09-01 00:00", "10-01 00:00", "10-31 23:00", "11-01 00:00"]
    source = stored([make_legacy_hourly_row(1, time) for time in times], "legacy_hours")
    return maintenance.migrate_legacy_table(spark, source, table)


def make_example_records():
    return [
        {
            "stationId": "CYVR",
            "issueTime": f"2022-{issued}:00Z",
            "forecastValidFrom": f"2022-{start}:00:00Z",
            "forecastValidTo": f"2022-{end}:00:00Z",
            "windDirection": str(direction),
            "windSpeed": str(speed),
            "cloudCoverage": make_cloud_coverage(*layers),
            "type": bulletin_type,
        }
        for issued, start, end, direction, speed, layers, bulletin_type in WORKED_EXAMPLE
    ]


def assert_example_hours(summary):
    groups = [
        list(group)
        for _, group in groupby(listed(summary, *HOUR_COLUMNS), lambda row: row[1:])
    ]
    assert [(len(group), *group[0]) for group in groups] == [
        (3, "2022-03-30 21:00:00", Decimal("4.1"), 300, 90.0, 1200),
        (10, "2022-03-31 00:00:00", Decimal("4.1"), 270, 90.0, 1175),
        (8, "2022-03-31 10:00:00", Decimal("5.1"), 290, 100.0, 675),
        (7, "2022-03-31 18:00:00", Decimal("5.1"), 270, 85.0, 975),
    ]


def test_worked_example(spark):
    bulletins = bulletins_from_records(spark, make_example_records())
    assert_example_hours(summarise(bulletins, per_station=False))


@pytest.mark.parametrize("source", ["landed", "landed/example.jsonl"])
def test_jobs_accept_records_with_feed_field_names(spark, tmp_path, table, source):
    write_records(tmp_path / "landed" / "example.jsonl", *make_example_records())
    source = str(tmp_path / source)
    assert_example_hours(publishing.publish_hourly_summary(spark, source, table))
    assert_example_hours(
        publishing.publish_station_summary(spark, source, f"{table}_stations")
    )
    landing_dir = str(tmp_path / "landed")
    checkpoint_dir = str(tmp_path / "progress")
    assert_example_hours(
        update_hourly_summary(spark, landing_dir, f"{table}_stream", checkpoint_dir)
    )


def test_ties_break_by_file_name_and_line_and_quarantine_keeps_duplicates(
    spark, settings, tmp_path, table
):
    settings({"spark.sql.files.maxPartitionBytes": "5k"})
    tied_records = [
        to_feed_record(SEPTEMBER_BULLETIN | {"wind_direction": str(degrees)})
        for degrees in range(200)
    ]
    write_records(
        tmp_path / "b.jsonl",
        *tied_records[:100],
        "{",
        "{",
        "",
        to_feed_record(REVERSED_INTERVAL_BULLETIN),
    )
    write_records(tmp_path / "z" / "a.jsonl", *tied_records)
    summary = feed_hours.publish_file_summary(spark, str(tmp_path), table)
    assert listed(summary, "most_common_wind_direction") == [99]
    reasons = listed(spark.table(f"{table}_quarantine"), "file_name", "reason")
    assert reasons == [*[("b.jsonl", "corrupt")] * 2, ("b.jsonl", "reversed_validity")]


def test_job_fails_on_input_schema_mismatch(spark, stored, tmp_path, table):
    orders_path = write_records(tmp_path / "orders.jsonl", {"order": 1, "type": "book"})
    for source in (
        orders_path,
        stored([make_legacy_hourly_row(1, "10-01 00:00")], "legacy_hours"),
    ):
        with pytest.raises(Exception, match="a row without seq"):
            publishing.publish_hourly_summary(spark, source, table)


def test_passthrough_fields_evolve_schema_without_rewriting_files(spark, stored, table):
    gust_payload = json.dumps(to_feed_record(SEPTEMBER_BULLETIN) | {"windGust": 31.50})
    source = stored([make_feed_line(1, gust_payload)], "feed_lines")
    original_files = files(
        feed_hours.append_feed_summary(spark, source, table), "2024-09"
    )
    cli.main(["append-feed", source, table, "--carry", "windGust,visibility"], spark)
    actual = listed(spark.table(table), "run_no", "wind_gust", "visibility")
    assert actual == [(1, None, None), (2, "31.5", None)]
    assert set(original_files) < set(files(SummaryTable(spark, table), "2024-09"))
    with pytest.raises(ValueError, match="distinct new column"):
        feed_hours.append_feed_summary(spark, source, table, carry="runNo")


def test_hourly_job_appends_with_display_names_and_compacts(spark, stored):
    source = stored([MONTH_END_BULLETIN, REVERSED_INTERVAL_BULLETIN])
    table = "new_schema.hours"
    publishing.publish_hourly_summary(spark, source, table)
    summary = publishing.publish_hourly_summary(spark, source, table)
    assert spark.table(table).dtypes == [
        ("Hour", "string"),
        ("Average wind speed (knots)", "decimal(3,1)"),
        ("Most common wind direction (degree)", "int"),
        ("Maximum cloud coverage (%)", "float"),
        ("Average cloud base height (feet)", "int"),
        ("year_month", "string"),
    ]
    assert spark.catalog.getTable(table).tableType == "MANAGED"
    assert listed(summary, "year_month") == ["2024-10"] * 4 + ["2024-11"] * 2
    assert len(files(summary, "2024-10")) == 1
    quarantine_df = spark.table(f"{table}_quarantine")
    assert quarantine_df.first().asDict() == REVERSED_INTERVAL_BULLETIN | {
        "reason": "reversed_validity"
    }
    assert not has_cached_data(spark)
    with pytest.raises(ValueError, match="hours per station"):
        publishing.publish_station_summary(spark, source, table)


def test_station_job_overwrites_table_after_interrupted_run(spark, stored, table):
    publishing.publish_station_summary(
        spark, stored([SEPTEMBER_BULLETIN, MONTH_END_BULLETIN]), table
    )
    source = stored(
        [
            MONTH_END_BULLETIN | {"seq": 7},
            REVERSED_INTERVAL_BULLETIN,
            SEPTEMBER_BULLETIN | {"station_id": None},
        ]
    )
    with stopped_at_switch(spark, 2):
        publishing.publish_station_summary(spark, source, table)
    assert listed(publishing.publish_station_summary(spark, source, table), "seq") == [
        7,
        7,
        7,
    ]
    reasons = listed(spark.table(f"{table}_quarantine"), "reason")
    assert reasons == ["missing_station", "reversed_validity"]


def test_monthly_runs_do_not_modify_earlier_runs(spark, stored, table):
    original_files = files(
        publishing.append_monthly_runs(spark, stored([SEPTEMBER_BULLETIN]), table),
        "2024-09",
    )
    late_bulletin = SEPTEMBER_BULLETIN | {
        "seq": 5,
        "wind_direction": "10",
        "received_at": MONTH_END_BULLETIN["received_at"],
    }
    summary = publishing.append_monthly_runs(
        spark, stored([SEPTEMBER_BULLETIN, late_bulletin]), table
    )
    actual = listed(summary, "run_month", "most_common_wind_direction")
    assert actual == [("2024-09", 270), ("2024-10", 10)]
    assert files(summary, "2024-09") == original_files


@pytest.mark.parametrize("source_keeps_history", [True, False])
def test_mid_month_run_does_not_lose_data(spark, stored, table, source_keeps_history):
    history = [SEPTEMBER_BULLETIN, make_bulletin(4, "10-02 00:00", "10-02 01:00")]
    new_bulletins = [
        make_bulletin(
            5, "10-02 01:00", "10-02 02:00", received_at=moment("10-20 00:00")
        )
    ]
    original_files = files(
        publishing.append_monthly_runs(spark, stored(history), table), "2024-09"
    )
    source = stored(
        history * source_keeps_history
        + new_bulletins
        + [SEPTEMBER_BULLETIN | {"seq": 6}]
    )
    summary = publishing.append_monthly_runs(spark, source, table)
    assert [seq for _, seq in listed(summary, "hour_label", "seq")] == [1, 4, 5, 5]
    assert files(summary, "2024-09") == original_files
    assert listed(spark.table(f"{table}_late"), "run_month", "seq") == [("2024-09", 6)]


def test_load_does_not_read_or_write_other_date_partitions(spark, stored, table):
    daily_bulletins = [
        make_bulletin(day, f"10-0{day} 00:00", f"10-0{day} 00:00") for day in (1, 2, 3)
    ]
    summary = publishing.publish_station_summary(spark, stored(daily_bulletins), table)
    other_partitions = summary.folders(["2024-10-01", "2024-10-03"])
    corrupt_partitions(summary, *other_partitions)
    summary = maintenance.load_bulletins(
        spark, stored([daily_bulletins[1] | {"seq": 9}]), table, "one"
    )
    assert listed(summary.read(["2024-10-02"]), "seq") == [9]
    assert summary.folders(other_partitions) == other_partitions


def test_older_bulletin_does_not_overwrite_hours_loaded_from_feed(spark, stored, table):
    feed_loading.publish_feed_summary(
        spark, stored([make_feed_line(1, MONTH_END_BULLETIN)], "feed_lines"), table
    )
    older_source = stored(
        [make_bulletin(9, "10-31 22:00", "10-31 22:00", issued="10-31 01:00")]
    )
    assert listed(
        maintenance.load_bulletins(spark, older_source, table, "late"), "line_id"
    ) == [1, 1, 1]


def test_load_requires_flag_to_replace_unranked_hours(spark, stored, table):
    cli.main(
        [
            "append-stations",
            stored([SEPTEMBER_BULLETIN]),
            table,
            "--carry",
            "bulletin_type",
        ],
        spark,
    )
    updates_path = stored([SEPTEMBER_BULLETIN | {"bulletin_type": "FM"}])
    with pytest.raises(Exception, match="unknown issue time"):
        cli.main(["load", updates_path, table, "first"], spark)
    assert listed(spark.table(table), "bulletin_type") == ["INITIAL"]
    cli.main(["load", updates_path, table, "first", "--replace-unranked"], spark)
    assert listed(spark.table(table), "bulletin_type") == ["FM"]


def test_withdrawals_accumulate_and_persist_across_failure_and_reload(
    spark, stored, table
):
    newer_bulletins = [
        MONTH_END_BULLETIN | {"seq": 5},
        make_bulletin(6, "10-31 23:00", "11-01 01:00", "10-31 13:00"),
    ]
    source = stored([SEPTEMBER_BULLETIN, MONTH_END_BULLETIN, *newer_bulletins])
    september_files = files(
        publishing.publish_station_summary(spark, source, table), "2024-09"
    )
    withdrawal.withdraw_listed(spark, source, stored(newer_bulletins[:1]), table)
    with stopped_at_switch(spark, 2):
        withdrawal.withdraw_listed(spark, source, stored(newer_bulletins[1:]), table)
    summary = withdrawal.withdraw_listed(
        spark, source, stored(newer_bulletins[1:]), table
    )
    assert files(summary, "2024-09") == september_files
    maintenance.load_bulletins(spark, source, table, "again")
    report = listed(
        withdrawal.withdrawal_report(summary), "hour_label", "seq", "change"
    )
    assert [row[1:] for row in report] == [
        (1, "kept"),
        *[(2, "replaced")] * 3,
        (None, "deleted"),
    ]


def test_load_upserts_by_rank_and_is_idempotent_after_failure(spark, stored, table):
    summary = publishing.publish_station_summary(
        spark, stored([SEPTEMBER_BULLETIN, MONTH_END_BULLETIN]), table
    )
    september_files = files(summary, "2024-09")
    updates_path = stored(
        [
            make_bulletin(8, "10-31 21:00", "11-01 00:00", issued="10-31 06:00"),
            make_bulletin(
                9,
                "10-31 23:00",
                "11-01 00:00",
                issued="10-31 18:00",
                wind_direction="VRB",
            ),
        ]
    )
    with stopped_at_switch(spark, 2):
        maintenance.load_bulletins(spark, updates_path, table, "evening")
    for _ in range(2):
        summary = maintenance.load_bulletins(spark, updates_path, table, "evening")
        changes = maintenance.get_load_changes(summary, "evening")
        assert listed(
            changes, "hour_label", "seq", "most_common_wind_direction", "change"
        ) == [
            (format_hour_label("09-15 00:00"), 1, 270, "kept"),
            (format_hour_label("10-31 21:00"), 8, 270, "inserted"),
            (format_hour_label("10-31 22:00"), 2, 270, "kept"),
            (format_hour_label("10-31 23:00"), 9, None, "updated"),
            (format_hour_label("11-01 00:00"), 9, None, "updated"),
        ]
    assert files(summary, "2024-09") == september_files


def test_merge_into_migrated_table_recovers_from_failure(spark, stored, migrated):
    source = stored([MONTH_END_BULLETIN])
    september_files = files(migrated, "2024-09")
    with stopped_at_switch(spark, 2):
        maintenance.merge_recomputed(spark, source, migrated.name, "merge")
    summary = maintenance.merge_recomputed(spark, source, migrated.name, "merge")
    changes = listed(
        maintenance.get_load_changes(summary, "merge"), "hour_label", "change"
    )
    assert [change for _, change in changes] == [
        "kept",
        "kept",
        "inserted",
        "updated",
        "updated",
    ]
    assert files(summary, "2024-09") == september_files


def test_backfill_fully_overwrites_only_target_month(spark, stored, migrated):
    source = stored([MONTH_END_BULLETIN])
    november_files = files(migrated, "2024-11")
    maintenance.backfill_month(spark, source, migrated.name, "2024-09")
    summary = maintenance.backfill_month(spark, source, migrated.name, "2024-10")
    assert listed(summary, "hour_label", "seq") == [
        (format_hour_label("10-31 22:00"), 2),
        (format_hour_label("10-31 23:00"), 2),
        (format_hour_label("11-01 00:00"), None),
    ]
    assert files(summary, "2024-11") == november_files
    with pytest.raises(ValueError, match="not a month"):
        maintenance.backfill_month(spark, source, migrated.name, "2024-13")


def test_read_period_prunes_partitions_of_other_months(spark, migrated):
    corrupt_partitions(migrated, "2024-09", "2024-11")
    period_df = serving.read_period(
        spark,
        migrated.name,
        format_hour_label("10-01 00:00"),
        format_hour_label("11-01 00:00"),
    )
    actual = listed(period_df, "row_no", "hour_label")
    assert actual == [
        (1, format_hour_label("10-01 00:00")),
        (2, format_hour_label("10-31 23:00")),
    ]


def test_migration_is_idempotent(spark, stored, table):
    legacy_rows = [
        make_legacy_hourly_row(1, "10-01 00:00"),
        *[make_legacy_hourly_row(2, "10-01 00:00", direction=None)] * 2,
    ]
    source = stored(legacy_rows, "legacy_hours")
    for _ in range(2):
        maintenance.migrate_legacy_table(spark, source, table)
    columns = ("run_id", "most_common_wind_direction", "rows_dropped")
    assert listed(SummaryTable(spark, table), *columns) == [(2, None, 2)]


def test_export_overwrites_previous_export(spark, stored, tmp_path):
    export_dir = str(tmp_path / "export")
    serving.export_station_days(spark, stored([SEPTEMBER_BULLETIN]), export_dir)
    serving.export_station_days(
        spark, stored([MONTH_END_BULLETIN | {"station_id": "BBBB"}]), export_dir
    )
    serving.export_station_days(spark, stored([MONTH_END_BULLETIN]), export_dir)
    months = sorted(month.name for month in Path(export_dir).glob("[!_.]*"))
    assert months == ["year_month=2024-10", "year_month=2024-11"]
    assert listed(serving.read_station_days(spark, export_dir), "hour_count") == [1, 2]
    for recursive in (False, True):
        exported_df = spark.read.json(export_dir, recursiveFileLookup=recursive)
        assert listed(exported_df, "station_id", "hour_count") == [
            ("AAAA", 1),
            ("AAAA", 2),
        ]
