"""Detect documents that contain exact or edited copies of a benchmark's test items.

1. Count the items' words across the corpus and select each item's rarest n-grams as *seeds*.
   Rarity is estimated from word frequencies rather than the n-gram's own frequency, so an item that
   has leaked into a million pages keeps its seeds.
2. Extract the passages around candidate seeds. The remaining document text is never shuffled.
3. Join passages to items on the seeds and align each candidate pair word by word.

Word comparison ignores case and punctuation. The benchmark can be any size: it is broadcast only
if its measured size is small.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    log,
    percent_rank,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hourcast.llm.alignment import MATCH, align
from hourcast.llm.batches import WorkerCache, to_list_array, map_batches, split_batches
from hourcast.llm.frames import (
    prefiltered_anti_join,
    keyed_rows,
    keyed_texts,
    materialize,
    text_or_empty,
)
from hourcast.llm.word_hashes import BloomFilter, WordHasher
from hourcast.operators.lookup import lookup

_TEXT_BYTES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for selecting seeds and accepting matches.

    Seeds are n-grams of ``seed_words`` words. An item's seeds are the rarer half of its n-grams,
    plus any whose probability of occurring at a given corpus position is below ``max_seed_chance``.
    An alignment is accepted if it reaches ``min_similarity`` of the item's maximum score, or
    ``min_score``, which defaults to the score of 13 exactly matching words.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-9
    min_similarity: float = 0.5
    min_score: int = 13 * MATCH


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per passage and matching item of ``benchmark`` (``item_id``, ``text``).

    The columns are the key ``doc``, ``item_id``, the alignment's ``score`` and ``similarity``, and
    the match's ``start`` and ``end`` in code points. Items with the same words are deduplicated to
    the smallest id. Items and texts that are null or shorter than a seed never match.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    hasher = WorkerCache(spark, WordHasher)
    items = materialize(_deduplicate_items(benchmark, hasher, config.seed_words))
    seeds = materialize(_select_rare_seeds(texts, items, hasher, config))

    extract = partial(
        _extract_candidate_passages,
        hasher=hasher,
        seeds=WorkerCache.of(spark, BloomFilter.of(seeds, "seed")),
        seed_words=config.seed_words,
        reach=_max_alignment_span(items.agg(F.max(size("words"))).first()[0] or 0),
    )
    fields = StructType.fromDDL(
        "offset long, passage string, seed array<long>, at array<long>"
    )
    passages = materialize(
        map_batches(texts, extract, StructType([texts.schema["doc"], *fields]))
    )

    hits = passages.select("doc", "offset", inline(arrays_zip("seed", "at")))
    pairs = (
        lookup(hits, seeds, ["seed"], spread_by="doc")
        .filter(isnotnull("item"))
        .groupBy("doc", "offset", "item")
        .agg(F.min("at").alias("first_hit"), F.max("at").alias("last_hit"))
        .join(passages.drop("seed", "at"), ["doc", "offset"])
    )
    pairs = lookup(
        pairs, items.select("item", "item_id", "text"), ["item"], spread_by="doc"
    )
    fields = StructType.fromDDL("score long, similarity double, start long, end long")
    schema = StructType([pairs.schema["doc"], pairs.schema["item_id"], *fields])
    aligned = map_batches(pairs, partial(_align_pairs, hasher=hasher), schema)
    is_similar = col("similarity") >= config.min_similarity
    return aligned.filter(is_similar | (col("score") >= config.min_score)).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the matching ``item_ids``.

    ``item_id``, ``score``, ``similarity``, ``start`` and ``end`` describe the most similar match
    and are null if there is none. Ties are broken by highest score, then earliest position.
    Duplicate rows get the same result.
    """
    match_cols = "start", "item_id", "end", "score", "similarity"
    sort_key = struct(-col("similarity"), -col("score"), *match_cols)
    matches = find_benchmark_matches(docs, benchmark, config).groupBy("doc")
    item_ids = sort_array(collect_set("item_id"))
    matches = matches.agg(F.min(sort_key).alias("best"), item_ids.alias("ids"))
    return (
        keyed_texts(docs)
        .join(materialize(matches), "doc", "left")
        .select(
            "doc.doc_id",
            isnotnull("best").alias("contaminated"),
            coalesce("ids", array()).alias("item_ids"),
            *(
                f"best.{name}"
                for name in ("item_id", "score", "similarity", "start", "end")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that match no benchmark item, preserving all columns."""
    contaminated = materialize(
        find_benchmark_matches(docs, benchmark, config).select("doc")
    )
    return prefiltered_anti_join(keyed_rows(docs), contaminated, "doc").select("row.*")


def _max_alignment_span(num_words: int) -> int:
    """Return the most words an alignment can span before gap penalties cancel its whole score."""
    return (MATCH + 1) * num_words


def _deduplicate_items(
    benchmark: DataFrame, hasher: WorkerCache, seed_words: int
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            words = hasher.get().split(batch["text"].to_pylist())
            batch = batch.append_column(
                "words", to_list_array(words.hashes, words.offsets)
            )
            yield batch.append_column(
                "grams", to_list_array(words.grams(seed_words), words.offsets)
            )

    texts = benchmark.select("item_id", text_or_empty().alias("text"))
    hash_fields = StructType.fromDDL("words array<long>, grams array<long>")
    schema = StructType([*texts.schema, *hash_fields])
    items = map_batches(texts, tokenize, schema).filter(size("words") >= seed_words)
    agg_exprs = (any_value(name).alias(name) for name in ("text", "words", "grams"))
    by_words = items.groupBy(xxhash64("words").alias("item"))
    return by_words.agg(F.min("item_id").alias("item_id"), *agg_exprs)


def _select_rare_seeds(
    texts: DataFrame, items: DataFrame, hasher: WorkerCache, config: MatchConfig
) -> DataFrame:
    """Return one row per ``item`` and rare n-gram, with the n-gram's hash as ``seed``."""
    words = items.select(
        "item", posexplode(arrays_zip("words", "grams")).alias("at", "here")
    )
    words = words.selectExpr("item", "at", "here.words AS word", "here.grams AS seed")
    vocabulary = WorkerCache.of(texts.sparkSession, BloomFilter.of(words, "word"))
    count_words = partial(_count_words, hasher=hasher, vocabulary=vocabulary)
    counts = map_batches(texts.select("text"), count_words, "word long, count long")
    counts = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    total = counts.agg(F.sum("count")).first()[0] or 0

    log_freq = log((coalesce("count", lit(0)) + 1) / (total + 1))
    window = (
        Window.partitionBy("item").orderBy("at").rowsBetween(0, config.seed_words - 1)
    )
    ngrams = (
        words.join(counts, "word", "left")
        .withColumns(
            {"log": F.sum(log_freq).over(window), "n": count("*").over(window)}
        )
        .filter(col("n") == config.seed_words)
        .groupBy("item", "seed")
        .agg(F.min("log").alias("log_chance"))
    )
    # N-grams shared by many items, such as instruction boilerplate, don't identify any one item.
    item_counts = ngrams.groupBy("seed").agg(count("*").alias("items"))
    rank = percent_rank().over(
        Window.partitionBy("item").orderBy("items", "log_chance")
    )
    is_unlikely = col("log_chance") + log("items") <= math.log(config.max_seed_chance)
    flagged = ngrams.join(item_counts, "seed").withColumn(
        "rare", (rank <= 0.5) | is_unlikely
    )
    return flagged.filter("rare").select("seed", "item")


def _count_words(
    batches: Iterator[pa.RecordBatch], hasher: WorkerCache, vocabulary: WorkerCache
) -> Iterator[pa.RecordBatch]:
    """Count vocabulary words, grouping all out-of-vocabulary words under hash 0."""
    for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        hashes = hasher.get().split(batch["text"].to_pylist()).hashes
        words, counts = np.unique(
            hashes[vocabulary.get().positions(hashes)], return_counts=True
        )
        oov_count = len(hashes) - counts.sum()
        yield pa.record_batch(
            {"word": np.append(words, 0), "count": np.append(counts, oov_count)}
        )


def _extract_candidate_passages(
    batches: Iterator[pa.RecordBatch],
    hasher: WorkerCache,
    seeds: WorkerCache,
    seed_words: int,
    reach: int,
) -> Iterator[pa.RecordBatch]:
    """Extract text within ``reach`` words of candidate seeds, with the seeds and their offsets."""
    for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        texts = batch["text"].to_pylist()
        words = hasher.get().split(texts)
        ngrams = words.grams(seed_words)
        hits = seeds.get().positions(ngrams)
        row_idx = np.searchsorted(words.offsets, hits, side="right") - 1
        within_text = hits + seed_words <= words.offsets[row_idx + 1]
        hits = hits[within_text]
        row_idx = row_idx[within_text]
        if not len(hits):
            continue
        low = np.maximum(hits - reach, words.offsets[row_idx])
        high = np.minimum(hits + reach, words.offsets[row_idx + 1])
        bounds = np.concatenate(
            [[0], np.flatnonzero(low[1:] >= high[:-1]) + 1, [len(hits)]]
        )
        row_idx = row_idx[bounds[:-1]]
        low = low[bounds[:-1]]
        high = high[bounds[1:] - 1]
        spans = zip(row_idx, words.starts[low], words.ends[high - 1], strict=True)
        columns = {
            "doc": batch["doc"].take(row_idx),
            "offset": words.starts[low],
            "passage": [texts[i][start:end] for i, start, end in spans],
            "seed": to_list_array(ngrams[hits], bounds),
            "at": to_list_array(hits - np.repeat(low, np.diff(bounds)), bounds),
        }
        yield pa.record_batch(columns)


def _align_pairs(
    batches: Iterator[pa.RecordBatch], hasher: WorkerCache
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "passage", _TEXT_BYTES_PER_BATCH):
        items = hasher.get().split(batch["text"].to_pylist())
        passages = hasher.get().split(batch["passage"].to_pylist())
        results = []
        hit_ranges = batch.select(["offset", "first_hit", "last_hit"])
        for i, pair in enumerate(hit_ranges.to_pylist()):
            item = items.hashes[items.of(i)]
            span = passages.of(i)
            low = span.start + max(
                pair["first_hit"] - _max_alignment_span(len(item)), 0
            )
            high = min(
                span.start + pair["last_hit"] + _max_alignment_span(len(item)),
                span.stop,
            )
            alignment = align(item, passages.hashes[low:high])
            result = {
                "score": alignment.score,
                "similarity": alignment.score / (MATCH * len(item)),
                "start": pair["offset"] + passages.starts[low + alignment.start],
                "end": pair["offset"] + passages.ends[low + alignment.end - 1],
            }
            results.append(result)
        scored = pa.RecordBatch.from_pylist(results)
        yield scored.add_column(0, "item_id", batch["item_id"]).add_column(
            0, "doc", batch["doc"]
        )
