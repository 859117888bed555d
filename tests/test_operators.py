"""Test the generic operators against brute-force results on random rows with many collisions."""

import statistics
from collections import Counter
from datetime import UTC, datetime, timedelta
from random import Random
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, spark_partition_id

from hourcast.operators import histograms
from hourcast.operators.as_of import as_of_join
from hourcast.operators.components import label_components
from hourcast.operators.day_pieces import (
    split_intervals_by_day,
    explode_hours,
    explode_hour_ranges,
)
from hourcast.operators.latest import resolve_hour_overlaps
from hourcast.operators.lookup import lookup
from hourcast.operators.numbering import with_row_number
from hourcast.operators.reuse import cached, checkpointed
from hourcast.operators.runs import merge_intervals
from hourcast.operators.upsert import upsert
from hourcast.session import get_checkpoint_dir
from hourcast.storage.folders import Folder

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)


@pytest.fixture
def frame(spark):
    def create_df(rows, columns):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records))

    return create_df


@pytest.fixture
def random():
    return Random(3)


def collect_row_counts(df, *columns):
    return Counter(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def random_time_near_epoch(rng, max_hours=30):
    seconds = rng.choice([0, 0, 1, 1800, 3599])
    return EPOCH + timedelta(hours=rng.randint(-max_hours, max_hours), seconds=seconds)


def truncate_to_hour(time):
    return time.replace(minute=0, second=0)


def make_hour_labels(start, end):
    offsets = range((end - start) // HOUR + 1)
    return [f"{start + offset * HOUR:%Y-%m-%d %H:%M:%S}" for offset in offsets]


@pytest.mark.parametrize("on_clock", [False, True])
def test_intervals_split_by_day_explode_to_covered_hours(frame, random, on_clock):
    rows = [
        (row_id, random_time_near_epoch(random), random_time_near_epoch(random))
        for row_id in range(400)
    ]
    intervals_df = frame([*rows, (-1, None, EPOCH), (-2, EPOCH, None)], "id start end")
    result_df = explode_hours(
        split_intervals_by_day(intervals_df, "start", "end", on_clock=on_clock)
    )
    assert collect_row_counts(result_df, "id", "hour_label", "year_month") == Counter(
        (row_id, hour, hour[:7])
        for row_id, start, end in rows
        if start <= end
        for hour in make_hour_labels(
            truncate_to_hour(start) if on_clock else start, end
        )
    )


def test_hour_bitmask_explodes_to_contiguous_ranges(frame):
    masks = [(1, 0), (1, 0b1), (2, 0b1101110), (-1, 2**24 - 1), (0, 2**23)]
    day_segments_df = frame(masks, "day hours").selectExpr("int(day)", "int(hours)")
    actual = collect_row_counts(
        explode_hour_ranges(day_segments_df), "first_hour", "last_hour"
    )
    assert actual == Counter([(24, 24), (49, 51), (53, 54), (-24, -1), (23, 23)])


def test_overlapping_hours_resolve_to_highest_ranked_interval(frame, random):
    rows = []
    for seq in range(500):
        start = random_time_near_epoch(random)
        end = start + random.choice([0, 1, 2, 5, 30]) * HOUR
        rows.append(
            (random.choice("aab"), random.choice([None, -1, 0, 1]), seq, start, end)
        )
    seq_by_key_hour = {}
    for key, _, seq, start, end in sorted(
        rows, key=lambda row: -2 if row[1] is None else row[1]
    ):
        seq_by_key_hour |= {(key, hour): seq for hour in make_hour_labels(start, end)}

    day_segments_df = split_intervals_by_day(
        frame(rows, "key rank seq start end"), "start", "end"
    )
    result_df = explode_hours(
        resolve_hour_overlaps(day_segments_df, ["key"], ["rank", "seq"])
    )
    expected = Counter((*key_hour, seq) for key_hour, seq in seq_by_key_hour.items())
    assert collect_row_counts(result_df, "key", "hour_label", "seq") == expected


def test_as_of_join_selects_latest_version_for_each_lead_time(frame, random):
    lead_hours, versions = (0, 1, 24), []
    for seq in range(600):
        issued = random_time_near_epoch(random)
        start = issued + random.choice([-2, 0, 0, 1, 3, 23]) * HOUR
        end = start + random.randrange(4) * HOUR
        versions.append((random.choice("aaab"), issued, seq, start, end))
    events = [
        (random.choice("abc"), random_time_near_epoch(random, 40)) for _ in range(600)
    ]
    expected = Counter()
    for key, time in set(events):
        for lead in lead_hours:
            candidates = [
                (issued, seq)
                for version_key, issued, seq, start, end in versions
                if version_key == key
                and truncate_to_hour(start) <= truncate_to_hour(time) <= end
                and issued <= time - lead * HOUR
            ]
            expected[key, time, lead, max(candidates)[1] if candidates else None] += 1

    intervals_df = frame(versions, "key issued seq start end")
    day_segments_df = split_intervals_by_day(
        intervals_df, "start", "end", on_clock=True
    )
    result_df = as_of_join(
        frame(events, "key time"),
        day_segments_df,
        ["key"],
        "time",
        ["issued", "seq"],
        lead_hours,
    )
    assert collect_row_counts(result_df, "key", "time", "lead_hours", "seq") == expected


def test_row_numbering_spreads_skewed_leading_sort_key_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr("id", "if(id < 100, 1, NULL) AS leading")
    numbered_df = with_row_number(df, ["leading", "id"], "number")
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert [row.number for row in rows] == list(range(1, 3001))
    assert [row.id for row in rows] == [*range(100, 3000), *range(100)]
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_connected_components_merge_across_blocks_and_levels(frame, random):
    chain = [(node, node + 3) for node in range(1000, 1300, 3)]
    edges = chain + [
        (node, node + random.randint(1, 5)) for node in random.sample(range(600), 450)
    ]
    components = {node: {node} for node in range(1400)}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)

    nodes_df = frame([(node,) for node in components], "node")
    result_df = label_components(
        nodes_df, frame(edges, "source target"), block_width=16, widening=10
    )
    assert collect_row_counts(result_df, "node", "component") == Counter(
        (node, min(members)) for node, members in components.items()
    )


def test_median_is_exact_across_buckets(frame, random):
    values = {
        size: [random.randint(-50, 50) for _ in range(size)]
        for size in (1, 2, 3, 10, 501)
    }
    rows = [(key, value) for key, group in values.items() for value in [*group, None]]
    result_df = histograms.median_per_key(
        frame(rows, "key value"), ["key"], "value", bucket_width=7
    )
    assert dict(result_df.collect()) == {
        key: statistics.median(group) for key, group in values.items()
    }


def test_weighted_mode_ignores_nulls_and_breaks_ties_by_smallest_value(frame):
    rows = [
        *[("tie", 20, 2), ("tie", 10, 2), ("tie", None, 9)],
        *[("far", 2**31 - 1, 2**40 + 1), ("far", -(2**31), 2**40)],
        ("none", None, 1),
    ]
    histogram_df = frame(rows, "key value weight")
    result_df = histogram_df.groupBy("key").agg(
        histograms.weighted_mode("value", "weight")
    )
    assert dict(result_df.collect()) == {"tie": 10, "far": 2**31 - 1, "none": None}


def test_merge_intervals_uses_running_max_end(frame):
    rows = [
        ("a", 0, 10),
        ("a", 2, 3),
        ("a", 2, 3),
        ("a", 11, 11),
        ("a", 13, 14),
        ("b", 12, 12),
    ]
    merged_df = merge_intervals(
        frame(rows, "key start end"), ["key"], "start", "end", count("*")
    )
    assert collect_row_counts(merged_df, "*") == Counter(
        [("a", 0, 11, 4), ("a", 13, 14, 1), ("b", 12, 12, 1)]
    )


def test_upsert_never_partially_updates_rows(frame):
    existing_df = frame(
        [(key, 5, "note", "old") for key in "abc"], "key value note change"
    )
    incoming_df = frame([("b", 4), ("c", 6), ("d", None)], "key value")
    merged_df = upsert(
        existing_df, incoming_df, ["key"], "if(new.value > old.value, 'raised', NULL)"
    )
    assert sorted(collect_row_counts(merged_df, "*").elements()) == [
        ("a", 5, "note", "old"),
        ("b", 5, "note", "old"),
        ("c", 6, None, "raised"),
        ("d", None, None, "inserted"),
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_broadcasts_only_within_limit(frame, capsys, limit, join):
    rows = list(enumerate(["hot"] * 200 + ["cold", "unknown", None]))
    names = {"hot": "H", "cold": "C"}
    dimension_df = frame(names.items(), "key name")
    result_df = lookup(
        frame(rows, "id key"), dimension_df, ["key"], "id", broadcast_limit=limit
    )
    result_df.explain()
    assert join in capsys.readouterr().out
    assert collect_row_counts(result_df, "id", "name") == Counter(
        (row_id, names.get(key)) for row_id, key in rows
    )


def test_cached_unpersists_after_failure(spark):
    df = spark.range(10)
    with pytest.raises(RuntimeError), cached(df):
        assert df.storageLevel.useMemory
        raise RuntimeError
    assert not df.storageLevel.useMemory


def test_checkpoints_are_written_to_shared_directory(spark):
    df = checkpointed(spark.range(10))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert urlparse(get_checkpoint_dir(spark)).path in checkpoint_dir
    assert Folder(spark, checkpoint_dir).names("rdd-")
    assert df.count() == 10
