"""Tests for streaming jobs with late-arriving data and mid-batch failures."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from hourcast.storage.tables import Table
from hourcast.streaming import busts, feed, monitor, resends, runner, sessions, summary
from tests.made_up import (
    make_bulletin,
    make_feed_line,
    to_feed_record,
    format_hour_label,
    moment,
    make_observation,
    write_records,
    write_rows,
)
from tests.outcomes import (
    files,
    has_cached_data,
    listed,
    corrupt_partitions,
    stopped_after_append,
    stopped_at_switch,
)

SEPTEMBER_BULLETIN = make_bulletin(1, "09-15 00:00", "09-15 00:00")
MONTH_END_BULLETIN = make_bulletin(
    2, "10-31 23:00", "11-01 00:00", issued="10-31 12:00"
)
REVERSED_INTERVAL_BULLETIN = make_bulletin(3, "10-02 00:00", "10-01 00:00")


class LandingDirectory:
    """A landing directory for the files of one input table."""

    def __init__(self, parent: Path, kind: str):
        self.path = str(parent / kind)
        self._kind, self._numbers = kind, count()
        Path(self.path).mkdir()

    def deliver(self, *rows: dict) -> Path:
        """Add a file atomically so that readers never see a partial write."""
        staging_path = Path(write_rows(Path(self.path, "_arriving"), self._kind, rows))
        return staging_path.rename(
            staging_path.with_name(f"{next(self._numbers)}.parquet")
        )


@pytest.fixture
def inbox(tmp_path):
    return LandingDirectory(tmp_path, "bulletins")


@pytest.fixture
def job(spark, table, tmp_path):
    def bind_job(job_fn, *sources):
        return partial(job_fn, spark, *sources, table, str(tmp_path / "progress"))

    return bind_job


def test_station_summary_resumes_and_ranks_late_bulletins(spark, job, inbox, table):
    run_job = job(summary.update_station_summary, inbox.path)
    processed_file = inbox.deliver(SEPTEMBER_BULLETIN, MONTH_END_BULLETIN)
    september_files = files(run_job(), "2024-09")
    # Corrupt the processed file so that any attempt to reread it fails.
    processed_file.write_bytes(b"not Parquet")

    inbox.deliver(
        make_bulletin(9, "10-31 22:00", "11-01 01:00", issued="10-01 00:00"),
        REVERSED_INTERVAL_BULLETIN,
    )
    with stopped_at_switch(spark, 2):
        run_job()
    summary_table = run_job()
    assert [seq for _, seq in listed(summary_table, "hour_label", "seq")] == [
        1,
        9,
        2,
        2,
        9,
    ]
    assert files(summary_table, "2024-09") == september_files
    assert listed(spark.table(f"{table}_quarantine"), "seq") == [3]

    october_files = files(summary_table, "2024-10")
    assert files(run_job(), "2024-10") == october_files


def test_far_future_forecast_does_not_finalize_earlier_hours(spark, job, inbox, table):
    run_job = job(summary.update_hourly_summary, inbox.path)
    inbox.deliver(
        SEPTEMBER_BULLETIN,
        MONTH_END_BULLETIN,
        REVERSED_INTERVAL_BULLETIN,
        REVERSED_INTERVAL_BULLETIN | {"seq": 4},
    )
    run_job()
    inbox.deliver(
        SEPTEMBER_BULLETIN | {"seq": 5, "station_id": "BBBB", "wind_direction": None}
    )
    assert listed(run_job(), "seq", "most_common_wind_direction") == [
        (2, 270),
        (2, 270),
        (5, None),
    ]
    assert listed(spark.table(f"{table}_quarantine"), "seq") == [3, 4]
    assert not has_cached_data(spark)


def test_each_feed_line_is_routed_exactly_once(spark, job, tmp_path):
    inbox = LandingDirectory(tmp_path, "feed_lines")
    run_job = job(feed.route_lines, inbox.path)
    initial_lines = [make_feed_line(1, SEPTEMBER_BULLETIN), make_feed_line(2, "{")]
    inbox.deliver(*initial_lines, *initial_lines)
    run_job()
    inbox.deliver(
        *initial_lines,
        make_feed_line(3, SEPTEMBER_BULLETIN),
        make_feed_line(4, REVERSED_INTERVAL_BULLETIN),
    )
    with stopped_after_append(1):
        run_job()
    routed = run_job()
    assert listed(routed.accepted, "line_id", "wind_direction") == [(1, 270), (3, 270)]
    reasons = listed(routed.quarantined, "line_id", "reason")
    assert reasons == [(2, "corrupt"), (4, "reversed_validity")]


def test_resends_are_deduplicated_across_restarts_using_rocksdb_state(
    spark, job, inbox, tmp_path
):
    run_job = job(resends.pass_first_copies, inbox.path)
    inbox.deliver(
        SEPTEMBER_BULLETIN | {"seq": 5},
        SEPTEMBER_BULLETIN | {"seq": 6, "wind_speed": None},
    )
    run_job()
    inbox.deliver(SEPTEMBER_BULLETIN, SEPTEMBER_BULLETIN | {"seq": 7, "wind_speed": ""})
    with stopped_after_append(1):
        run_job()
    assert listed(run_job(), "seq") == [5, 6, 7]
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_monitor_counts_replayed_batch_once(spark, job, inbox, stored):
    stations_path = stored([{"station_id": "AAAA", "region_name": "Coast"}], "stations")
    run_job = job(monitor.update_issue_counts, inbox.path, stations_path)
    on_time_bulletin = make_bulletin(
        1, "11-01 01:00", "11-01 02:00", issued="11-01 00:00"
    )
    inbox.deliver(on_time_bulletin)
    run_job()
    inbox.deliver(on_time_bulletin | {"seq": 2, "received_at": moment("12-01 00:00")})
    with stopped_at_switch(spark, 2):
        run_job()
    assert listed(
        run_job(), "region_name", "period_start", "bulletin_count", "late_count"
    ) == [
        ("Coast", format_hour_label("10-31 21:00"), 2, 1),
        ("Coast", format_hour_label("11-01 00:00"), 2, 1),
    ]


def test_sessions_persist_across_restarts_and_merge_on_late_data(
    spark, job, inbox, table
):
    def deliver_bulletins(*received_times):
        inbox.deliver(
            *(
                SEPTEMBER_BULLETIN | {"received_at": moment(time)}
                for time in received_times
            )
        )

    run_job = job(sessions.track_sessions, inbox.path)
    deliver_bulletins("10-01 00:00")
    run_job()
    deliver_bulletins("10-02 06:00", "10-03 12:00:01")
    for switch_number in (1, 3):
        with stopped_at_switch(spark, switch_number):
            run_job()
    assert listed(run_job(), "last_received", "bulletin_count") == [
        (moment("10-02 06:00"), 2),
        (moment("10-03 12:00:01"), 1),
    ]
    deliver_bulletins("10-03 00:00")
    assert listed(run_job(), "first_received", "bulletin_count") == [
        (moment("10-01 00:00"), 4)
    ]
    assert listed(spark.table(table), "bulletin_count") == [4]


def test_batch_does_not_read_other_date_partitions(spark, inbox, table, tmp_path):
    feed_inbox = LandingDirectory(tmp_path, "feed_lines")
    observation_inbox = LandingDirectory(tmp_path, "observations")
    jobs = {
        "sessions": partial(sessions.track_sessions, spark, inbox.path),
        "lines": partial(feed.route_lines, spark, feed_inbox.path),
        "alerts": partial(
            busts.update_alerts, spark, inbox.path, observation_inbox.path
        ),
    }
    for record_id, day in enumerate(["10-01", "10-05"]):
        high_wind_bulletin = make_bulletin(
            record_id, f"{day} 00:00", f"{day} 05:00", wind_speed="40"
        )
        inbox.deliver(high_wind_bulletin)
        feed_inbox.deliver(
            make_feed_line(record_id, high_wind_bulletin)
            | {"landed_at": high_wind_bulletin["received_at"]}
        )
        observation_inbox.deliver(make_observation(record_id, f"{day} 01:00"))
        for name, run_job in jobs.items():
            run_job(f"{table}_{name}", str(tmp_path / f"{name}-progress"))
        for name in (*jobs, "alerts_history"):
            corrupt_partitions(Table(spark, f"{table}_{name}"), f"2024-{day}")


def test_batch_log_compacts_completed_batches(spark, table, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_GROUP", 3)
    log = runner.BatchLog(spark, table, "id BIGINT")
    for batch_id in range(8):
        log.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert listed(log.read(), "id") == list(range(8))
    assert [len(files(log.table, group)) for group in log.table.partitions()] == [
        1,
        1,
        2,
    ]


def test_landing_files_rank_by_name_regardless_of_arrival_order(
    spark, job, table, tmp_path
):
    def write_landing_file(file_name, *directions):
        records = (
            to_feed_record(MONTH_END_BULLETIN | {"wind_direction": degrees})
            for degrees in directions
        )
        write_records(tmp_path / "landed" / file_name, *records, "{")

    run_job = job(summary.update_from_files, str(tmp_path / "landed"))
    write_landing_file("b.jsonl", 10, 20)
    assert listed(run_job(), "most_common_wind_direction") == [20, 20]
    write_landing_file("a.jsonl", 30, 40, 50)
    with stopped_at_switch(spark, 2):
        run_job()
    assert listed(run_job(), "most_common_wind_direction") == [20, 20]
    write_landing_file("c.jsonl", 60)
    assert listed(run_job(), "most_common_wind_direction") == [60, 60]
    assert listed(spark.table(f"{table}_quarantine"), "file_name") == [
        f"{n}.jsonl" for n in "abc"
    ]


def test_late_bulletins_create_update_and_retract_alerts(spark, job, inbox, tmp_path):
    observation_inbox = LandingDirectory(tmp_path, "observations")
    run_job = job(busts.update_alerts, inbox.path, observation_inbox.path)
    times = ["10-01 10:20", "10-01 11:20", "10-02 10:20"]
    calm_observations = [
        make_observation(obs_id, time, wind_speed="0")
        for obs_id, time in enumerate(times)
    ]
    observation_inbox.deliver(*calm_observations)
    assert run_job().isEmpty()

    inbox.deliver(make_bulletin(1, "10-01 00:00", "10-03 00:00", wind_speed="10"))
    assert listed(run_job(), "obs_id", "seq") == [(0, 1), (1, 1), (2, 1)]

    observation_inbox.deliver(calm_observations[1])
    inbox.deliver(
        make_bulletin(
            2, "10-01 10:00", "10-01 10:00", issued="10-01 10:20", wind_speed="9.9"
        ),
        make_bulletin(
            3, "10-01 10:00", "10-01 11:00", issued="10-01 10:21", wind_speed="30"
        ),
    )
    with stopped_at_switch(spark, 1):
        run_job()
    assert listed(run_job(), "obs_id", "seq", "speed_error") == [(1, 3, 30), (2, 1, 10)]


def test_landing_directory_supports_json_files(job, tmp_path):
    inbox = tmp_path / "inbox.json"
    inbox.mkdir()
    (inbox / "first.json").write_text(
        json.dumps(SEPTEMBER_BULLETIN, default=datetime.isoformat)
    )
    result = job(sessions.track_sessions, str(inbox))()
    assert listed(result, "station_id", "first_received") == [
        ("AAAA", moment("09-15 00:00"))
    ]


def test_new_checkpoint_cannot_overwrite_batches_from_another_checkpoint(
    spark, job, inbox, table
):
    inbox.deliver(SEPTEMBER_BULLETIN)
    job(sessions.track_sessions, inbox.path)()
    with pytest.raises(ValueError, match="another checkpoint"):
        sessions.track_sessions(
            spark, inbox.path, table, f"{inbox.path}-other-progress"
        )


def test_job_keeps_running_with_trigger_interval(spark, job, inbox):
    run_job = job(sessions.track_sessions, inbox.path)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_job, interval="100 milliseconds")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for row in (SEPTEMBER_BULLETIN, MONTH_END_BULLETIN):
                inbox.deliver(row)
                query.processAllAvailable()
        finally:
            query.stop()
        assert listed(future.result(), "bulletin_count") == [1, 1]
