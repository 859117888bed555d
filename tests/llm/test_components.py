"""Tests for connected components and the shared join helpers."""

import random

import pytest
from pyspark.sql.functions import col, collect_list, spark_partition_id

from hourcast.llm import components, frames
from hourcast.llm.components import connected_components
from tests.llm.corpus import find_connected_components, make_df, random_text
from tests.outcomes import listed


def test_components_match_bfs_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, leaf) for leaf in range(1001, 3000)]
    edges += [
        (rng.randrange(5000, 5400), rng.randrange(5400, 5800)) for _ in range(400)
    ]
    ignored_edges = [(9000, 9000), (None, 9001), (None, None)]
    labels = connected_components(
        make_df(spark, edges * 2 + ignored_edges, "a long, b long")
    )
    groups = labels.groupBy("component").agg(collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in groups} == find_connected_components(edges)
    assert all(
        component_id in nodes and len(nodes) == len(set(nodes))
        for component_id, nodes in groups
    )


def test_empty_graph_has_no_components(spark):
    labels = connected_components(make_df(spark, [], "a string, b string"))
    assert (labels.columns, labels.count()) == (["node", "component"], 0)


def test_high_degree_node_does_not_skew_joins(spark, settings, monkeypatch):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({"spark.sql.shuffle.partitions": "24"})
    num_leaves, max_partition_sizes = 30_000, []

    def spy_join_salted(*args):
        joined_df = frames.join_salted(*args)
        max_partition_sizes.append(
            max(listed(joined_df.groupBy(spark_partition_id()).count(), "count"))
        )
        return joined_df

    monkeypatch.setattr(components, "join_salted", spy_join_salted)
    labels = connected_components(
        spark.range(num_leaves).selectExpr("-1L AS a", "id AS b")
    )
    assert listed(labels.groupBy("component").count(), "count") == [num_leaves + 1]
    assert max(max_partition_sizes) < num_leaves / 10


def test_extract_spans_matches_slicing_across_block_boundaries(spark):
    text = ("😀\n" + random_text(1, 2000))[: 4 * 2048]
    offsets = [0, 1, 2047, 2048, 2049, 5000, len(text)]
    spans = [
        {"start": start, "end": end}
        for start in offsets
        for end in offsets
        if start <= end
    ]
    rows = [(text, spans), ("", spans[:1]), (text, [])]
    input_df = make_df(
        spark, rows, "text string, spans array<struct<start: long, end: long>>"
    )
    result_df = input_df.withColumn(
        "cut", frames.extract_spans(col("text"), col("spans"))
    )
    for row in result_df.collect():
        assert row.cut == [row.text[start:end] for start, end in row.spans]


def test_skew_join_keeps_hot_key_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(3000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").count().filter("key != 1")
    joined_df = frames.skew_join(skewed_df, counts_df, "key", "count", "left")
    actual = listed(
        joined_df.withColumn("task", spark_partition_id()), "key", "count", "task"
    )
    assert [row[:2] for row in actual] == listed(
        skewed_df.join(counts_df, "key", "left"), "key", "count"
    )
    assert len({partition_id for key, _, partition_id in actual if key == -1}) == 10


@pytest.mark.parametrize("cells", [1, 1000])
def test_prefiltered_joins_are_exact_when_filter_is_saturated(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(frames, "_FILTER_CELLS", cells)
    df = spark.range(2000)
    even_ids_df = spark.range(0, 4000, 2)
    assert listed(frames.prefiltered_semi_join(df, even_ids_df, "id"), "id") == list(
        range(0, 2000, 2)
    )
    assert listed(frames.prefiltered_anti_join(df, even_ids_df, "id"), "id") == list(
        range(1, 2000, 2)
    )
