"""Test that station summary writes buffer day segments, not hourly rows. All input is synthetic."""

import uuid

import pytest

from hourcast.jobs import feed_loading, maintenance, publishing
from hourcast.operators import day_pieces
from hourcast.queries import tables
from hourcast.sources.inputs import get_table_path
from hourcast.storage.workspace import Workspace
from tests.made_up import make_feed_line, write_data_folder
from tests.test_footprint import generate_bulletins

STATION_COUNT = 5000


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """Return two data directories whose bulletins cover 1 hour and 24 hours of the same day."""

    def write_dataset(end_time):
        rows = generate_bulletins(STATION_COUNT, STATION_COUNT, end_time)
        lines = [make_feed_line(row["seq"], row) for row in rows]
        return write_data_folder(
            tmp_path_factory.mktemp("day"), bulletins=rows, feed_lines=lines
        )

    return write_dataset("00:00"), write_dataset("23:00")


def bind_job_to_new_table(job, *args, source="bulletins"):
    return lambda spark, data_dir: job(
        spark, get_table_path(data_dir, source), Workspace(spark).table("target"), *args
    )


def measure_largest_write(spark, job, data_dir):
    """Run a job and return the row count and peak execution memory (bytes) of its largest write."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job(spark, data_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = (
        stage_id
        for job_info in job_infos
        for stage_id in job_info.stageIds
        if tracker.getStageInfo(stage_id)
    )
    stages = map(status_store.lastStageAttempt, stage_ids)
    return max((stage.outputRecords(), stage.peakExecutionMemory()) for stage in stages)


@pytest.mark.parametrize(
    "job",
    [
        tables.summary_period_read,
        bind_job_to_new_table(publishing.append_station_summary),
        bind_job_to_new_table(feed_loading.publish_feed_summary, source="feed_lines"),
        bind_job_to_new_table(maintenance.backfill_month, "2024-10"),
        bind_job_to_new_table(maintenance.load_bulletins, "first"),
    ],
    ids=["period", "append", "feed", "backfill", "load"],
)
def test_write_peak_memory_does_not_scale_with_hours_per_day(spark, folders, job):
    (hour_row_count, hour_peak_bytes), (day_row_count, day_peak_bytes) = (
        measure_largest_write(spark, job, data_dir) for data_dir in folders
    )
    assert (hour_row_count, day_row_count) == (STATION_COUNT, 24 * STATION_COUNT)
    assert day_peak_bytes < 1.5 * hour_peak_bytes


def test_sorted_explode_returns_same_hours_in_date_order(spark):
    input_rows = [
        (20_028, 0, 2**24 - 1),
        (-1, 1830, 0b101),
        (20_027, 0, 2**23),
        (20_026, 0, 0),
    ]
    segments_df = spark.createDataFrame(
        input_rows, "day INT, phase INT, hours INT"
    ).coalesce(1)
    unsorted_df = day_pieces.explode_hours(segments_df)
    expected_df = unsorted_df.selectExpr(
        "*", "substr(hour_label, 1, 10) AS forecast_date"
    )
    actual = (
        day_pieces.explode_hours_sorted_by_date(segments_df)
        .select(*expected_df.columns)
        .collect()
    )
    assert sorted(actual) == sorted(expected_df.collect())
    expected_dates = ["1969-12-31"] * 2 + ["2024-10-31"] + ["2024-11-01"] * 24
    assert [row.forecast_date for row in actual] == expected_dates

    pre_epoch_segments_df = segments_df.filter("day < 0")
    post_epoch_hours_df = expected_df.filter("day > 0")
    combined_df = day_pieces.explode_hours_sorted_by_date(
        pre_epoch_segments_df, among=post_epoch_hours_df
    )
    assert sorted(combined_df.select(*expected_df.columns).collect()) == sorted(actual)
