"""Check executed plans for properties that matter on a cluster: shuffle size, skew and pushdown."""

from collections.abc import Iterator
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from hourcast.models import plausibility
from hourcast.plans import feed, summary
from hourcast.plans.bulletins import deduplicate_by_validity
from hourcast.queries import hourly, intake, reports, scoring
from hourcast.sources.inputs import read_bulletins, read_feed_lines, read_stations
from tests.made_up import (
    make_bulletin,
    make_feed_line,
    moment,
    make_observation,
    write_data_folder,
)
from tests.plain_sql import assert_same_rows, run_reference_sql

HOT_KEY_ROW_COUNT = 20_000


def station_summary(spark, data_dir):
    return summary.summarise(read_bulletins(spark, data_dir), per_station=True)


def hourly_contenders(spark, data_dir):
    return deduplicate_by_validity(read_bulletins(spark, data_dir))


def feed_matches(spark, data_dir):
    lines_df = feed.parse_lines(read_feed_lines(spark, data_dir))
    return feed.match_with_store(lines_df, read_bulletins(spark, data_dir))


def iter_executed_plan_nodes(df: DataFrame) -> Iterator:
    """Execute a query and yield each node of its final physical plan."""
    df.toArrow()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a hot-key dataset: one station with many duplicates of its latest bulletin and one observation."""
    forecast = make_bulletin(
        0, "10-01 20:00", "10-02 06:00", received_at=moment("10-01 19:00")
    )
    issue_times = [
        str(moment("10-01 18:00") + timedelta(minutes=minute)) for minute in range(20)
    ]
    issue_times += issue_times[-1:] * HOT_KEY_ROW_COUNT
    bulletins = [
        forecast | {"seq": seq, "issue_time": issue_time}
        for seq, issue_time in enumerate(issue_times)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("hot"),
        files=4,
        bulletins=[*bulletins, bulletins[-1] | {"seq": -1, "wind_speed": "9"}],
        observations=[
            make_observation(obs_id, "10-01 22:20")
            for obs_id in range(HOT_KEY_ROW_COUNT)
        ],
        feed_lines=[
            make_feed_line(line_id, forecast) for line_id in range(HOT_KEY_ROW_COUNT)
        ],
        stations=[{"station_id": "AAAA"}],
    )


@pytest.mark.parametrize(
    "query",
    [
        station_summary,
        hourly_contenders,
        hourly.latest_bulletin_per_hour,
        hourly.all_bulletin_metrics,
        hourly.wind_direction_mode,
        hourly.approx_wind_quantiles,
        hourly.partition_key_profile,
        hourly.fixed_lead_forecast,
        hourly.forecast_revision_history,
        hourly.tie_decided_hours,
        intake.station_feed_quality,
        reports.rolling_outlook,
        scoring.observed_hourly_summary,
    ],
)
def test_hot_key_is_reduced_before_shuffle(spark, hot_dir, query):
    shuffle_record_counts = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in iter_executed_plan_nodes(query(spark, hot_dir))
        if node.nodeName() == "Exchange"
    ]
    assert 0 < max(shuffle_record_counts) < HOT_KEY_ROW_COUNT / 100


@pytest.fixture(scope="module")
def hub_dir(tmp_path_factory):
    """Write a skewed dataset: one station revises the same day's forecast every second, another rarely."""
    start_time = moment("09-30 12:00")
    bulletins = [
        make_bulletin(
            seq, f"10-01 0{seq % 3}:00", "10-01 02:00" if seq % 500 else "10-01 05:00"
        )
        | {
            "issue_time": str(start_time + timedelta(seconds=seq)),
            "wind_speed": str(seq * 7 % 110),
        }
        for seq in range(HOT_KEY_ROW_COUNT)
    ]
    low_volume_rows = [
        row | {"seq": -1 - row["seq"], "station_id": "BBBB"} for row in bulletins[::300]
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("hub"), files=4, bulletins=bulletins + low_volume_rows
    )


@pytest.mark.parametrize(
    "query",
    [
        hourly.forecast_revision_history,
        hourly.forecast_stability,
        hourly.fixed_lead_forecast,
        hourly.latest_bulletin_per_hour,
        intake.station_feed_quality,
        reports.clock_hour_forecast,
    ],
)
def test_no_shuffle_partition_exceeds_ten_percent_of_hot_key_revisions(
    spark, settings, hub_dir, query
):
    settings({"spark.sql.shuffle.partitions": "200"})
    result_df = query(spark, hub_dir)
    for node in iter_executed_plan_nodes(result_df):
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            partition_bytes = list(node.mapStats().get().bytesByPartitionId())
            record_count = (
                node.shuffle().metrics().apply("shuffleRecordsWritten").value()
            )
            assert (
                record_count * max(partition_bytes)
                <= sum(partition_bytes) * HOT_KEY_ROW_COUNT / 10
            )
    assert_same_rows(result_df.toArrow(), run_reference_sql(query.__name__, hub_dir))


@pytest.fixture
def splits_a_join(spark, settings):
    """Return a predicate for whether AQE splits a skewed join, with thresholds lowered for test data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    return lambda df: any(
        "skew=true" in node.nodeName() for node in iter_executed_plan_nodes(df)
    )


@pytest.mark.parametrize("query", [scoring.forecast_observation_pairs, feed_matches])
def test_skew_join_is_split_when_all_hot_key_rows_are_needed(
    spark, splits_a_join, hot_dir, query
):
    assert splits_a_join(query(spark, hot_dir))


def test_skew_join_is_split_when_many_distinct_bulletins_tie(
    spark, splits_a_join, tmp_path
):
    validity = ("10-01 20:00", "10-01 21:00")
    tied_bulletins = [
        make_bulletin(seq, *validity, wind_direction=str(seq))
        for seq in range(HOT_KEY_ROW_COUNT)
    ]
    ties_df = hourly.tie_decided_hours(
        spark, write_data_folder(tmp_path, bulletins=tied_bulletins)
    )
    assert splits_a_join(ties_df)
    assert [row.outcome_count for row in ties_df.collect()] == [HOT_KEY_ROW_COUNT] * 2


def test_skew_join_is_split_when_all_stations_share_a_grid_cell(
    spark, splits_a_join, tmp_path
):
    validity = ("10-01 20:00", "10-01 21:00")
    bulletins = [
        make_bulletin(seq, *validity, station_id=str(seq))
        for seq in range(HOT_KEY_ROW_COUNT)
    ]
    stations = [
        {"station_id": str(seq), "latitude": 1, "longitude": 1}
        for seq in range(HOT_KEY_ROW_COUNT)
    ]
    data_dir = write_data_folder(tmp_path, bulletins=bulletins, stations=stations)
    readings_df = plausibility.extract_readings(read_bulletins(spark, data_dir))
    assert splits_a_join(
        plausibility.compute_context_stats(readings_df, read_stations(spark, data_dir))
    )


def test_forecast_avoids_python_udfs_prunes_columns_and_pushes_down_filters(
    spark, hot_dir
):
    nodes = list(
        iter_executed_plan_nodes(
            reports.wind_rose(spark, hot_dir).where("station_id = 'AAAA'")
        )
    )
    node_names = [node.nodeName() for node in nodes]
    assert node_names.count("Exchange") == 2
    assert not any("Python" in name or "Pandas" in name for name in node_names)
    (scan_metadata,) = (
        node.metadata() for node in nodes if node.nodeName().startswith("Scan")
    )
    assert "cloud_coverage" not in scan_metadata.apply("ReadSchema")
    assert "EqualTo(station_id,AAAA)" in scan_metadata.apply("PushedFilters")
