"""Check jobs for redundant scans and shuffles. All input data is synthetic."""

from collections import Counter
from contextlib import contextmanager
from functools import partial
from unittest.mock import patch

import pytest

from hourcast.jobs import maintenance, publishing, withdrawal
from hourcast.storage.tables import Table
from hourcast.streaming import busts, summary
from tests.made_up import make_bulletin, format_hour_label, make_observation
from tests.outcomes import files, has_cached_data, listed, stopped_after_append
from tests.test_footprint import STATION_COUNT, generate_bulletins
from tests.test_streaming import LandingDirectory


@contextmanager
def counted(spark):
    """Count the rows ``read`` and ``shuffled`` by stages started in any thread during the block.

    The yielded counter is populated only after the block exits.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    for stage_id in filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )


def test_micro_batch_computes_station_hours_once(spark, table, tmp_path):
    landing_dir = LandingDirectory(tmp_path, "bulletins")
    landing_dir.deliver(*generate_bulletins(10 * STATION_COUNT, until="00:00"))
    with counted(spark) as row_counts:
        target = summary.update_station_summary(
            spark, landing_dir.path, table, str(tmp_path / "done")
        )
    assert 10 * STATION_COUNT <= row_counts["shuffled"] < 20 * STATION_COUNT
    assert listed(target, "seq") == list(range(9 * STATION_COUNT, 10 * STATION_COUNT))
    assert not has_cached_data(spark)


def test_station_stream_handles_nulls_duplicates_and_empty_files(
    spark, table, tmp_path
):
    landing_dir = LandingDirectory(tmp_path, "bulletins")
    run_job = partial(
        summary.update_station_summary,
        spark,
        landing_dir.path,
        table,
        str(tmp_path / "done"),
    )
    no_issue_time = make_bulletin(5, "10-01 00:00", "10-01 01:00", issued=None)
    landing_dir.deliver(
        no_issue_time, no_issue_time, no_issue_time | {"seq": 6, "station_id": None}
    )
    run_job()
    landing_dir.deliver()
    run_job()
    null_weather = make_bulletin(
        1, "10-01 01:00", "10-01 01:00", wind_speed=None, cloud_coverage=None
    )
    landing_dir.deliver(null_weather, null_weather, null_weather | {"station_id": ""})
    assert listed(
        run_job(), "station_id", "hour_label", "seq", "average_wind_speed"
    ) == [
        ("", format_hour_label("10-01 01:00"), 1, None),
        ("AAAA", format_hour_label("10-01 00:00"), 5, 5),
        ("AAAA", format_hour_label("10-01 01:00"), 1, None),
    ]


def test_load_populates_extra_target_columns(spark, stored, table):
    first, second = generate_bulletins(2, until="00:00")
    publishing.append_station_summary(
        spark, stored([first]), table, carry="bulletin_type"
    )
    amended_path = stored([row | {"bulletin_type": "AMD"} for row in (first, second)])
    target = maintenance.load_bulletins(
        spark, amended_path, table, "first", replace_unranked=True
    )
    assert listed(target, "change", "bulletin_type") == [
        ("inserted", "AMD"),
        ("updated", "AMD"),
    ]


def test_load_splits_large_daily_partition_across_tasks(spark, stored, table, settings):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    target = maintenance.load_bulletins(
        spark, stored(generate_bulletins(STATION_COUNT)), table, "first"
    )
    assert len(files(target, "2024-10-01")) > 1


@pytest.fixture
def alerting(spark, table, tmp_path):
    """Return the bulletin and observation landing directories and the alert job that reads them."""
    bulletin_dir = LandingDirectory(tmp_path, "bulletins")
    observation_dir = LandingDirectory(tmp_path, "observations")
    job_args = (bulletin_dir.path, observation_dir.path, table, str(tmp_path / "done"))
    return bulletin_dir, observation_dir, partial(busts.update_alerts, spark, *job_args)


def test_alerts_read_batch_and_history_once(spark, alerting):
    bulletin_dir, observation_dir, run_job = alerting
    gales = [
        make_observation(
            obs_id,
            "10-01 05:20",
            station_id=str(obs_id % STATION_COUNT),
            wind_speed="40",
        )
        for obs_id in range(2 * STATION_COUNT)
    ]
    bulletin_dir.deliver(*generate_bulletins(STATION_COUNT))
    observation_dir.deliver(*gales[:STATION_COUNT])
    run_job()
    observation_dir.deliver(*gales[STATION_COUNT:])
    with counted(spark) as row_counts:
        alerts = run_job()
    batch_count = STATION_COUNT
    history_count = 2 * STATION_COUNT
    prior_alert_count = STATION_COUNT
    assert row_counts["read"] == pytest.approx(
        batch_count + history_count + prior_alert_count, rel=0.1
    )
    assert listed(alerts, "obs_id") == list(range(2 * STATION_COUNT))
    assert not has_cached_data(spark)


def test_alerts_handle_nulls_duplicates_and_failures_around_history_write(
    spark, alerting
):
    bulletin_dir, observation_dir, run_job = alerting
    gale = make_observation(1, "10-01 05:20", wind_speed="40")
    columns = ("station_id", "observed_time", "wind_speed")
    rows_with_nulls = [
        gale | {"obs_id": obs_id, column: None}
        for obs_id, column in enumerate(columns, 2)
    ]
    calm = make_bulletin(1, "10-01 00:00", "10-01 23:00")
    observation_dir.deliver(gale, gale, *rows_with_nulls)
    bulletin_dir.deliver(calm, calm, calm | {"seq": 2, "issue_time": None})
    error = InterruptedError("stopped by the test")
    with patch.object(Table, "append", side_effect=error), pytest.raises(
        Exception, match=str(error)
    ):
        run_job()
    with stopped_after_append(1):
        run_job()
    assert not has_cached_data(spark)
    assert listed(run_job(), "obs_id", "seq", "speed_error") == [(1, 1, -35)]
    bulletin_dir.deliver()
    assert listed(run_job(), "obs_id", "seq", "speed_error") == [(1, 1, -35)]
    bulletin_dir.deliver(
        calm | {"seq": 3, "wind_speed": "60"}, calm | {"seq": 4, "station_id": None}
    )
    assert listed(run_job(), "obs_id", "seq", "speed_error") == [(1, 3, 20)]


def test_withdrawal_scans_bulletins_once_and_skips_scan_on_rerun(spark, stored, table):
    bulletins = [
        make_bulletin(seq, "10-01 00:00", "10-01 00:00") for seq in range(1000)
    ]
    source_path = stored(bulletins)
    withdrawals_path = stored(bulletins[-1:])
    publishing.publish_station_summary(spark, source_path, table)
    for expected_scans in (1, 0):
        with counted(spark) as row_counts:
            result = withdrawal.withdraw_listed(
                spark, source_path, withdrawals_path, table
            )
        assert row_counts["read"] // len(bulletins) == expected_scans
        assert listed(result, "seq") == [998]


def test_withdrawal_handles_nulls_duplicates_and_empty_list(spark, stored, table):
    no_issue_time = make_bulletin(
        1, "10-01 00:00", "10-01 00:00", issued=None, wind_speed=None
    )
    withdrawn = make_bulletin(2, "10-01 00:00", "10-01 01:00")
    no_station = withdrawn | {"seq": 3, "station_id": None}
    source_path = stored(
        [no_issue_time, no_issue_time, withdrawn, withdrawn, no_station]
    )
    publishing.publish_station_summary(spark, source_path, table)
    # After this append, the table has two rows per hour, one of them unranked.
    publishing.append_station_summary(spark, source_path, table)
    unchanged = withdrawal.withdraw_listed(spark, source_path, stored([]), table)
    assert listed(unchanged, "seq") == [None, None, 2, 2]
    result = withdrawal.withdraw_listed(
        spark, source_path, stored([withdrawn, withdrawn, no_station]), table
    )
    report = listed(
        withdrawal.withdrawal_report(result), "seq", "average_wind_speed", "change"
    )
    assert report == [(None, None, "deleted"), (1, None, "replaced")]
