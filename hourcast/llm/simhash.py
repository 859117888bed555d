"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated first. By the pigeonhole principle, two fingerprints within distance
``r`` agree on at least one of any ``r + 1`` disjoint bands of bits, so they share an LSH bucket.
Oversized buckets are split recursively in the same way, without losing any pair. Each bucket is
compared using bit slicing and emits a spanning forest instead of all its matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType
from xxhash import xxh64_intdigest

from hourcast.llm.batches import map_batches, lengths_to_offsets, split_batches
from hourcast.llm.bit_slices import find_close_pairs
from hourcast.llm.components import connected_components
from hourcast.llm.frames import (
    skew_join,
    keyed_rows,
    keyed_texts,
    split_by_keys,
    materialize,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 2048

_SEED = 42
_TEXT_BYTES_PER_BATCH = 1 << 20
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc`` key and 64-bit SimHash ``fingerprint`` for every row.

    A bit is set if it is set in the XXH64 of more than half the shingles, after ASCII lowercasing.
    A text shorter than a shingle counts as one shingle; a text without words has fingerprint zero.
    """
    texts = keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    schema = StructType([texts.schema["doc"]]).add("fingerprint", LongType())
    return map_batches(
        texts, partial(_fingerprint_texts, shingle_words=shingle_words), schema
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    its ids are null. Texts without words are grouped like any exact duplicates. ``bucket_size``
    limits the work per bucket and doesn't affect the result.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, bucket_size)
    return grouped.select(
        "doc.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, whose ``doc_id`` is the component id, with all its columns.

    Shuffling of text is mostly limited to documents that have a row to drop.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, BUCKET_SIZE)
    is_representative = bool_or(col("doc") == col("leader")).alias("leads")
    doc_counts = grouped.groupBy("doc").agg(
        is_representative, count("*").alias("n_rows")
    )
    duplicate_keys = materialize(doc_counts.filter("n_rows > 1 OR NOT leads"))
    candidates, unaffected = split_by_keys(keyed_rows(docs), duplicate_keys, "doc")
    dedup_window = Window.partitionBy("doc").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduped = candidates.withColumn("copy", row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    representatives = deduped.drop("copy").join(
        duplicate_keys.filter("NOT leads"), "doc", "left_anti"
    )
    return unaffected.unionByName(representatives).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < 64 or bucket_size < 1:
        raise ValueError(
            "The distance must be 0 to 63 bits, and the bucket size positive."
        )
    bucketed = _assign_lsh_buckets(fingerprints, max_distance, bucket_size)
    partitioned = bucketed.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return map_batches(
        partitioned, partial(_link_buckets, radius=max_distance), "a long, b long"
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    min_doc = F.min(struct(isnull("doc.doc_id").alias("nameless"), "doc")).alias(
        "first"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_doc, count("*").alias("copies"))
    )
    labels = connected_components(
        find_spanning_edges(distinct, max_distance, bucket_size)
    )
    labeled = materialize(
        distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    component_min_doc = F.min("first").alias("head")
    size = count("*").alias("size")
    components = materialize(labeled.groupBy("component").agg(component_min_doc, size))
    representatives = skew_join(labeled, components, "component", "size").select(
        "fingerprint", "head"
    )
    groups = distinct.join(representatives, "fingerprint", "left").select(
        "fingerprint", "copies", coalesce("head", "first")["doc"].alias("leader")
    )
    return skew_join(fingerprints, materialize(groups), "fingerprint", "copies")


def _assign_lsh_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign each fingerprint to several buckets so every pair within ``radius`` shares one."""
    (masks,) = (
        fingerprints.sparkSession.range(-1, 0)
        .select(_band_masks(col("id"), radius))
        .first()
    )
    root_bucket_cols = lit(0).alias("bucket"), lit(masks).cast("array<long>").alias(
        "bands"
    )
    bucketed = _split_buckets(fingerprints.select("fingerprint", *root_bucket_cols))
    finalized = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        stats = bucketed.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        should_split = (col("size") > bucket_size) & (bit_count("varying") > radius)
        bands = _band_masks(col("varying"), radius).alias("bands")
        oversized = materialize(
            stats.filter(should_split).select("bucket", "size", bands)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, bucketed)
        with_bands = materialize(
            skew_join(bucketed, oversized, "bucket", "size", "left")
        )
        finalized.append(
            with_bands.filter(isnull("bands")).select("fingerprint", "bucket")
        )
        bucketed = _split_buckets(with_bands)


def _band_masks(bits: Column, radius: int) -> Column:
    """Distribute the set bits round-robin across ``radius + 1`` band masks."""
    single_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % (radius + 1) == band)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(radius + 1)))


def _split_buckets(bucketed: DataFrame) -> DataFrame:
    exploded = bucketed.select("fingerprint", "bucket", explode("bands").alias("band"))
    bucket = xxhash64("bucket", "band", col("fingerprint").bitwiseAND(col("band")))
    return exploded.select("fingerprint", bucket.alias("bucket"))


def _fingerprint_texts(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        hashes = [
            _shingle_hashes(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        fingerprints = _majority_bits(
            np.concatenate(hashes), lengths_to_offsets(list(map(len, hashes)))
        )
        yield pa.record_batch({"doc": batch["doc"], "fingerprint": fingerprints})


def _shingle_hashes(text: bytes, size: int) -> np.ndarray:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(size, len(words)))), strict=False
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    # Count eight bit positions at a time in one-byte counters. Chunks hold at most 255 hashes so
    # that the counters can't overflow.
    chunk_starts = np.union1d(
        offsets[offsets < len(hashes)], np.arange(0, len(hashes), 255)
    )
    counts = np.zeros((len(chunk_starts) + 1, 64), np.int64)
    for shift in range(8):
        sums = np.add.reduceat(hashes >> shift & _LOWEST_BIT_OF_EACH_BYTE, chunk_starts)
        counts[1:, shift::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    votes = np.diff(
        counts.cumsum(axis=0)[np.searchsorted(chunk_starts, offsets)], axis=0
    )
    majority = np.packbits(
        2 * votes > np.diff(offsets)[:, None], axis=1, bitorder="little"
    )
    return majority.view("<i8").ravel()


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        # Buffer the last bucket, since it may continue in the next batch.
        split_index = np.searchsorted(buckets, buckets[-1])
        yield _build_spanning_forest(
            buckets[:split_index], fingerprints[:split_index], radius
        )
        buckets = buckets[split_index:]
        fingerprints = fingerprints[split_index:]
    yield _build_spanning_forest(buckets, fingerprints, radius)


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to the first one in its connected component within the bucket."""
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    left, right = find_close_pairs(fingerprints.view(np.uint64), bucket_ends, radius)
    root = np.arange(len(fingerprints))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    has_parent = root != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[root[has_parent]], "b": fingerprints[has_parent]}
    )
