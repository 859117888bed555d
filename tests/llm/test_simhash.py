"""Test SimHash fingerprints and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hourcast.llm import queries, simhash
from hourcast.llm.bit_slices import find_close_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    find_connected_components,
    make_df,
    random_text,
    read_sample_rows,
    split_words,
)
from tests.outcomes import listed


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def expected_groups(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = {
        doc_id: min(group)
        for group in find_connected_components(edges)
        for doc_id in group
    }
    return sorted(
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _ in rows
    )


def generate_similar_fingerprints(seed, count, num_variable_bits):
    """Return distinct variants of a base fingerprint, flipping up to 7 bits from a fixed subset."""
    rng = random.Random(seed)
    base = rng.getrandbits(64)
    bit_positions = rng.sample(range(64), num_variable_bits)
    masks = (
        sum(1 << b for b in rng.sample(bit_positions, rng.randint(0, 7)))
        for _ in range(count)
    )
    return sorted({base ^ mask for mask in masks})


def test_sample_matches_brute_force(spark, sample_dir):
    groups_df = queries.simhash_groups(spark, sample_dir)
    actual = listed(groups_df, "doc_id", "fingerprint", "component_id")
    expected = expected_groups(read_sample_rows(sample_dir))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]
    assert any(doc_id != group for doc_id, _, group in actual)


def test_edge_cases_and_duplicate_rows_match_brute_force(spark):
    long_text = random_text(1, 70_000)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text + " more",
                "a b c d",
                "A  B\nC D",
                "a b",
            ],
            -3,
        )
    )
    groups_df = simhash.near_duplicate_groups(
        make_documents_df(spark, rows + rows[-2:])
    )
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in listed(groups_df, *groups_df.columns)
    ]
    assert actual == expected_groups(rows + rows[-2:])


def test_keeps_one_row_per_group_and_prefers_non_null_id(spark):
    rows = [
        (None, random_text(1)),
        (5, random_text(1)),
        (5, random_text(1)),
        (7, random_text(1)),
        (None, random_text(2)),
    ]
    assert listed(
        simhash.drop_near_duplicates(make_documents_df(spark, rows)), "doc_id"
    ) == [None, 5]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 63])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = (
        generate_similar_fingerprints(radius, 230, 14)
        + generate_similar_fingerprints(radius, 20, 14)
        + [0, 2**64 - 1]
    )
    boundaries = np.array([1, 64, 65, 130, len(fingerprints)])
    bucket_ends = boundaries[
        np.searchsorted(boundaries, np.arange(len(fingerprints)), side="right")
    ]
    actual = sorted(
        zip(
            *find_close_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius),
            strict=True,
        )
    )
    pairs = combinations(range(len(fingerprints)), 2)
    close_pairs = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert actual == [(i, j) for i, j in close_pairs if j < bucket_ends[i]]


@pytest.mark.parametrize("bucket_size", [40, 10_000])
def test_splitting_oversized_buckets_preserves_connected_components(spark, bucket_size):
    fingerprints = (
        np.array(
            generate_similar_fingerprints(1, 700, 26)
            + generate_similar_fingerprints(2, 200, 64),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    edges = simhash.find_spanning_edges(fingerprints_df, 3, bucket_size).collect()
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    assert find_connected_components(edges) == find_connected_components(close_pairs)
