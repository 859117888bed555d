"""Tests for per-task memory usage and shuffle volume. All input is synthetic."""

import gzip
import json
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from hourcast.jobs import feed_loading, maintenance, publishing, serving, withdrawal
from hourcast.queries import catalog, hourly
from hourcast.sources.inputs import read_bulletins, scan_bulletins
from hourcast.storage.tables import Table
from hourcast.streaming import busts, resends
from hourcast.streaming.replay import replay
from tests.made_up import make_bulletin, make_observation, write_data_folder, write_rows
from tests.outcomes import listed
from tests.test_scaling import iter_executed_plan_nodes

FILE_COUNT = 12
STATION_COUNT = 1000

SPLIT_QUERIES = [
    "wind_direction_mode",
    "fixed_lead_forecast",
    "summary_append_runs",
    "clock_hour_forecast",
    "station_hourly_summary",
    "summary_period_read",
    "hourly_summary",
    "stream_hourly_summary",
    "stream_issue_monitor",
    "stream_station_sessions",
    "hour_layers",
    "summary_month_backfill",
]


def generate_bulletins(count, station_count=STATION_COUNT, until="23:00"):
    """Generate bulletins for a single day, assigned to stations round-robin."""
    return [
        make_bulletin(
            seq, "10-01 00:00", f"10-01 {until}", f"09-30 {seq // station_count:02}:00"
        )
        | {"station_id": str(seq % station_count)}
        for seq in range(count)
    ]


def sum_plan_metric(df, metric_name):
    metrics = (node.metrics().get(metric_name) for node in iter_executed_plan_nodes(df))
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


@pytest.fixture
def memory_for_hours(spark, tmp_path):
    """Measure a query's extra peak memory, in bytes, when bulletins span 24 hours instead of one."""

    def measure(query, stations):
        one_hour_dir, full_day_dir = (
            write_data_folder(
                tmp_path / until[:2],
                bulletins=generate_bulletins(20_000, stations, until),
            )
            for until in ("00:00", "23:00")
        )
        return sum_plan_metric(
            query(spark, full_day_dir), "peakMemory"
        ) - sum_plan_metric(query(spark, one_hour_dir), "peakMemory")

    return measure


@pytest.mark.parametrize("name", SPLIT_QUERIES)
def test_large_bulletin_scan_is_split_across_tasks(spark, tmp_path, name):
    data_dir = write_data_folder(tmp_path, files=1)
    for row in generate_bulletins(FILE_COUNT):
        write_rows(
            tmp_path / "bulletins.parquet" / f"{row['seq']}.parquet", "bulletins", [row]
        )
    # Make each file count as 9 MB, and plan the whole scan as if there were a single core.
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "9m")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        catalog()[name](session, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= FILE_COUNT / 2


def test_scan_preserves_configured_max_partition_bytes(spark, stored):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    scan_bulletins(session, stored([]))
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_wind_direction_mode_memory_does_not_scale_with_hours(memory_for_hours):
    assert memory_for_hours(hourly.wind_direction_mode, stations=20_000) < 15e6


def test_resend_backlog_is_deduplicated_in_bounded_batches(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(resends, "BATCH_BYTES_PER_PARTITION", 1, raising=False)
    first, second = generate_bulletins(2)
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "progress"
    write_rows(input_dir / "0.parquet", "bulletins", [first])
    write_rows(input_dir / "1.parquet", "bulletins", [second, first | {"seq": 2}])
    deduplicated = resends.pass_first_copies(
        spark, str(input_dir), table, str(checkpoint_dir)
    )
    assert listed(deduplicated, "station_id") == ["0", "1"]
    assert (checkpoint_dir / "commits" / "1").exists()
    assert not list(checkpoint_dir.rglob("*.changelog"))


def test_revision_history_memory_does_not_scale_with_hours(memory_for_hours):
    assert memory_for_hours(hourly.forecast_revision_history, STATION_COUNT) < 15e6


@pytest.fixture
def moved(settings, monkeypatch):
    """Record the number of rows shuffled by each table rewrite, with auto-broadcast disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_row_counts = []
    original_replace = Table.replace_partitions

    def replace_spy(self, rows, including=()):
        shuffles = (
            node
            for node in iter_executed_plan_nodes(rows)
            if node.nodeName() == "Exchange"
        )
        # Exclude Bloom filter shuffles: they carry a bounded number of cells, not data rows.
        data_shuffles = (
            s for s in shuffles if "_groupingexpression" not in s.schema().fieldNames()
        )
        shuffled_row_counts.append(
            sum(
                s.metrics().apply("shuffleRecordsWritten").value()
                for s in data_shuffles
            )
        )
        original_replace(self, rows, including)

    monkeypatch.setattr(Table, "replace_partitions", replace_spy)
    return shuffled_row_counts


def test_withdrawal_shuffles_only_affected_hours(spark, stored, table, moved):
    one_hour_bulletins = [
        row | {"seq": -1 - row["seq"]} for row in generate_bulletins(1, until="00:00")
    ]
    source = stored(generate_bulletins(STATION_COUNT) + one_hour_bulletins)
    publishing.publish_station_summary(spark, source, table)
    summary = withdrawal.withdraw_listed(
        spark, source, stored(generate_bulletins(1)), table
    )
    report_df = withdrawal.withdrawal_report(summary)
    assert (
        moved[-1] < STATION_COUNT
        and sum_plan_metric(report_df, "shuffleRecordsWritten") < STATION_COUNT
    )
    change_counts = dict(report_df.groupBy("change").count().collect())
    assert change_counts == {
        "kept": 24 * (STATION_COUNT - 1),
        "replaced": 1,
        "deleted": 23,
    }


def test_store_is_prefiltered_when_batch_exceeds_broadcast_limit(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(feed_loading, "MAX_BROADCAST_LINES", 0)
    rows = generate_bulletins(STATION_COUNT)
    rows[0] |= {"station_id": None, "wind_speed": None}
    store_df, incoming_df = (
        scan_bulletins(spark, stored(batch)) for batch in (rows, rows[:3])
    )
    assert listed(
        feed_loading._prefilter_stored_lines(store_df, incoming_df), "seq"
    ) == [0, 1, 2]


def test_alerts_shuffle_only_forecasts_for_observed_days(spark, table, tmp_path, moved):
    observation = make_observation(1, "10-01 05:20", station_id="7", wind_speed="40")
    write_rows(
        tmp_path / "issued" / "0.parquet",
        "bulletins",
        generate_bulletins(STATION_COUNT),
    )
    write_rows(tmp_path / "measured" / "0.parquet", "observations", [observation])
    bulletins_dir, observations_dir, checkpoint_dir = (
        str(tmp_path / n) for n in ("issued", "measured", "progress")
    )
    alerts = busts.update_alerts(
        spark, bulletins_dir, observations_dir, table, checkpoint_dir
    )
    assert listed(alerts, "obs_id", "seq") == [(1, 7)]
    assert moved[-1] < STATION_COUNT / 10


def test_forecast_stability_memory_does_not_scale_with_hours(memory_for_hours):
    assert memory_for_hours(hourly.forecast_stability, STATION_COUNT) < 15e6


def test_replay_uses_concurrent_writers_to_avoid_sort(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def write_spy(self, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    history_df = read_bulletins(
        spark, write_data_folder(tmp_path, bulletins=generate_bulletins(3))
    )
    replay(
        {str(tmp_path / "inbox"): history_df}, "received_at", lambda: None, deliveries=3
    )
    assert min(writer_limits) > 3
    assert spark.conf.get(conf_key, None) is None


def test_merge_does_not_shuffle_hourly_rows_of_new_station_days(
    spark, stored, table, moved
):
    maintenance.merge_recomputed(
        spark, stored(generate_bulletins(1, until="00:00")), table, "first"
    )
    summary = maintenance.merge_recomputed(
        spark, stored(generate_bulletins(STATION_COUNT)), table, "second"
    )
    assert moved[-1] < 4 * STATION_COUNT
    change_counts = dict(
        maintenance.get_load_changes(summary, "second")
        .groupBy("change")
        .count()
        .collect()
    )
    assert change_counts == {"unchanged": 1, "inserted": 24 * STATION_COUNT - 1}


def test_export_is_compressed_by_default(spark, stored, tmp_path):
    source = stored(generate_bulletins(1))
    serving.export_station_days(spark, source, str(tmp_path / "packed"))
    (compressed_file,) = (tmp_path / "packed").glob("*/part-*.json.gz")
    serving.export_station_days(
        spark, source, str(tmp_path / "plain"), compression="none"
    )
    (uncompressed_file,) = (tmp_path / "plain").glob("*/part-*.json")
    assert (
        gzip.decompress(compressed_file.read_bytes()) == uncompressed_file.read_bytes()
    )
    assert json.loads(uncompressed_file.read_text())["hour_count"] == 24
