"""Test that shards are balanced and that slot map changes move little data."""

import random
import zlib
from collections import Counter
from pathlib import Path

import pytest

from hourcast.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows
from tests.outcomes import listed


def assert_contiguous_positions(shard_positions):
    counts = Counter(shard for shard, _ in shard_positions)
    assert shard_positions == [
        (shard, pos) for shard in sorted(counts) for pos in range(counts[shard])
    ]


def compute_shard_loads(shard_ids, sizes):
    totals = Counter()
    for shard, size in zip(shard_ids, sizes, strict=True):
        totals[shard] += size
    return [totals[shard] for shard in sorted(totals)]


def test_sample_is_balanced_across_all_shards(spark, sample_dir):
    sharded_df = queries.slot_shards(spark, sample_dir)
    encoded = [
        (doc_id, text.encode()) for doc_id, text in sorted(read_sample_rows(sample_dir))
    ]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert listed(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert_contiguous_positions(listed(sharded_df, "shard", "slot"))
    shard_loads = compute_shard_loads(
        *zip(*listed(sharded_df, "shard", "size"), strict=True)
    )
    assert len(shard_loads) == 24
    assert max(shard_loads) < 1.01 * min(shard_loads)


@pytest.mark.parametrize("shards", [23, 24, 25])
def test_resharding_data_movement_is_near_minimal(shards):
    sizes = [
        int(random.Random(slot).lognormvariate(8, 1))
        for slot in range(sharding.DEFAULT_NUM_SLOTS)
    ]
    before = sharding.rebalance_slots([-1] * len(sizes), sizes, 24)
    after = sharding.rebalance_slots(before, sizes, shards)
    moved_bytes = sum(
        size for size, a, b in zip(sizes, before, after, strict=True) if a != b
    )
    assert moved_bytes <= 1.2 * abs(shards - 24) * sum(sizes) / 24
    assert set(after) == set(range(shards))
    assert max(compute_shard_loads(after, sizes)) < 1.011 * min(
        compute_shard_loads(after, sizes)
    )


def test_slot_map_retains_history_and_skips_incomplete_versions(spark, tmp_path):
    map_dir = str(tmp_path / "map")
    docs_df = make_documents_df(spark, [(doc_id, "x" * 50) for doc_id in range(2000)])
    first_map = sharding.update_slot_map(docs_df, map_dir, 4, slots=256)
    assert sharding.update_slot_map(docs_df, map_dir, 4) == first_map
    Path(map_dir, "version-00000002").mkdir()
    skewed_df = docs_df.union(make_documents_df(spark, [(-1, "x" * 20_000)]))
    second_map = sharding.update_slot_map(skewed_df, map_dir, 4)
    assert sharding.list_versions(spark, map_dir) == [1, 3]
    assert [
        sharding.load_slot_map(spark, map_dir, version) for version in (1, None)
    ] == [first_map, second_map]
    assert (
        0
        < sum(a != b for a, b in zip(first_map.owners, second_map.owners, strict=True))
        < 50
    )
    with pytest.raises(ValueError, match="from 1 to 256"):
        sharding.update_slot_map(docs_df, map_dir, 257)


def test_edge_case_oversized_and_duplicate_rows_are_each_written_once(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (99, "x" * 1_000_000),
    ] * 2
    docs_df = make_documents_df(spark, rows)
    slot_map = sharding.update_slot_map(docs_df, str(tmp_path / "map"), 3)
    sharding.write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert listed(output_df, "doc_id", "text") == listed(docs_df, "doc_id", "text")
    assert_contiguous_positions(listed(output_df, "shard", "position"))
