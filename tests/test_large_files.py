"""Tests that tasks do not buffer unsplittable files in memory. All input is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, product
from threading import Event

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from hourcast.jobs import publishing
from hourcast.operators import latest
from hourcast.plans import hours
from hourcast.queries import catalog
from hourcast.sources.inputs import scan_bulletins
from hourcast.storage.tables import Table
from hourcast.streaming.replay import replay
from tests.made_up import write_data_folder
from tests.plain_sql import assert_same_rows, run_reference_sql
from tests.test_footprint import generate_bulletins
from tests.test_scaling import iter_executed_plan_nodes

# Sorting even a few rows allocates one 1 MB memory page.
SINGLE_PAGE_BYTES = 1.5e6


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write 24,000 bulletins for 1,000 stations and 24,000 legacy hours, one row group per table."""
    legacy_template = {"run_id": 1, "hour_label": "2024-09-01 00:00:00"}
    legacy_rows = [
        legacy_template | {"station_id": str(station_id)}
        for station_id in range(24_000)
    ]
    data_dir = tmp_path_factory.mktemp("large")
    return write_data_folder(
        data_dir,
        files=1,
        bulletins=generate_bulletins(24_000),
        legacy_hours=legacy_rows,
    )


def reads_files(step):
    children = map(step.children().apply, range(step.children().size()))
    return step.nodeName().startswith("Scan") or any(map(reads_files, children))


def get_peak_pre_shuffle_sort_bytes(df):
    """Return the highest peak memory, in bytes, of any sort before the first shuffle."""
    sorts = (
        node
        for node in iter_executed_plan_nodes(df)
        if node.nodeName() == "Sort" and reads_files(node)
    )
    return max(
        (sort.metrics().apply("peakMemory").value() for sort in sorts), default=0
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_stability",
        "forecast_revision_history",
        "fixed_lead_forecast",
        "clock_hour_forecast",
        "hour_layers",
    ],
)
def test_query_does_not_sort_input_before_shuffle(spark, large_dir, name):
    assert (
        get_peak_pre_shuffle_sort_bytes(catalog()[name](spark, large_dir))
        < SINGLE_PAGE_BYTES
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_stability",
        "fixed_lead_forecast",
        "clock_hour_forecast",
        "station_hourly_summary",
    ],
)
def test_results_do_not_depend_on_station_skew_threshold(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(hours, "HUB_BULLETINS", 200)
    assert_same_rows(
        catalog()[name](spark, sample_dir).toArrow(),
        run_reference_sql(name, sample_dir),
    )


def test_packed_sort_keys_preserve_order_at_boundary_values(spark):
    sort_keys = product(
        [None, -62_135_596_800, -1, 0, 253_402_300_799], [None, -(2**63), 0, 2**63 - 1]
    )
    rows = [
        (key, *sort_key)
        for key, pair in enumerate(combinations(sort_keys, 2))
        for sort_key in pair
    ]
    df = spark.createDataFrame(rows, "key INT, seconds BIGINT, seq BIGINT")
    timestamped_df = df.selectExpr("key", "timestamp_seconds(seconds) AS issued", "seq")
    latest_df = latest.get_latest_time_and_seq(timestamped_df, ["key"], "issued", "seq")
    assert (
        sorted(latest_df.selectExpr("key", "unix_seconds(issued)", "seq").collect())
        == rows[1::2]
    )


@pytest.mark.parametrize(
    ("name", "owner", "step"),
    [
        ("summary_append_runs", publishing, "checkpointed"),
        ("station_hourly_summary", Table, "replace_partitions"),
        ("summary_period_read", Table, "replace_partitions"),
        ("hourly_summary", publishing, "cached"),
        ("summary_month_backfill", Table, "replace_partitions"),
    ],
)
def test_job_does_not_sort_input_before_shuffle(
    spark, large_dir, monkeypatch, name, owner, step
):
    peak_sort_bytes = []
    original_step = getattr(owner, step)

    def step_spy(*args):
        peak_sort_bytes.extend(
            get_peak_pre_shuffle_sort_bytes(arg)
            for arg in args
            if isinstance(arg, DataFrame)
        )
        return original_step(*args)

    monkeypatch.setattr(owner, step, step_spy)
    assert_same_rows(
        catalog()[name](spark, large_dir).toArrow(), run_reference_sql(name, large_dir)
    )
    assert max(peak_sort_bytes) < SINGLE_PAGE_BYTES


def test_replay_keeps_writer_limit_until_concurrent_write_finishes(
    spark, stored, table, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []
    source = stored(generate_bulletins(3))
    replay_write_started = Event()
    table_write_started = Event()
    history_df = scan_bulletins(spark, source)

    def overlapping_write(self, path):
        if "waiting-" in path:
            replay_write_started.set()
            assert table_write_started.wait(60)
        else:
            writer_limits.append(spark.conf.get(conf_key))
            table_write_started.set()
            replay_future.result(60)
            writer_limits.append(spark.conf.get(conf_key))
        original_write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", overlapping_write)
    with ThreadPoolExecutor(1) as pool:
        replay_future = pool.submit(
            replay, {f"{source}-inbox": history_df}, "received_at", lambda: None
        )
        assert replay_write_started.wait(60)
        assert Table.save(history_df, table, "station_id").read().count() == 3
    assert writer_limits == ["8", "8"]
    assert spark.conf.get(conf_key, None) is None
