"""DataFrame transformations and column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hourcast.operators.bloom import split_by_bloom_filter
from hourcast.operators.reuse import evaluate_once
from hourcast.session import defaulting
from hourcast.storage.folders import Folder
from hourcast.storage.workspace import Workspace

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_HOT_KEYS = 10_000
_MIN_HOT_KEY_ROWS = 100
_FILTER_CELLS = 1 << 20
_EXCERPT_BLOCK_CHARS = 2048


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def index_array(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, which is empty if ``count`` is zero or less."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per element."""
    return transform(array(value), func)[0]


def chunk_text(text: Column, chunk_size: int) -> Column:
    """Split ``text`` into chunks of ``chunk_size`` code points; the last may be shorter."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{chunk_size}}}"), 0)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract each span's substring of ``text``, from ``start`` up to ``end`` in code points.

    ``substring`` scans from the start of a string, so each span reads only the blocks it overlaps.
    """

    def extract(blocks: Column, span: Column) -> Column:
        first, last = (
            (span[field] / _EXCERPT_BLOCK_CHARS).cast("int")
            for field in ("start", "end")
        )
        segment = array_join(
            transform(sequence(first, last), lambda i: get(blocks, i)), ""
        )
        offset = span["start"] % _EXCERPT_BLOCK_CHARS
        return substring(segment, offset + 1, span["end"] - span["start"])

    blocks = chunk_text(text, _EXCERPT_BLOCK_CHARS)
    return bind_once(
        blocks, lambda arr: transform(spans, lambda span: extract(arr, span))
    )


def document_key(docs: DataFrame) -> Column:
    """Build a key from ``doc_id`` and the text hash. It is never null; only duplicates share it."""
    # Match the materialized type exactly, so joins on the key need no cast and preserve their
    # partitioning.
    key_type = (
        StructType()
        .add("doc_id", docs.schema["doc_id"].dataType)
        .add("text_hash", "long")
    )
    return struct(docs["doc_id"], xxhash64(docs["text"])).cast(key_type)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each document's key as ``doc``, along with its ``text``."""
    keyed = docs.select(document_key(docs).alias("doc"), text_or_empty().alias("text"))
    # Generated code would otherwise rehash the whole text for every row exploded from it.
    return evaluate_once(keyed, "doc", col("doc"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's key as ``doc``, nesting its columns in ``row`` to avoid collisions."""
    return docs.select(document_key(docs).alias("doc"), struct("*").alias("row"))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to the shared workspace, free the shuffle files and read it back.

    Unlike a checkpoint, this gives compression, column pruning and accurate size statistics.
    """
    return _materialize_at(rows, Workspace(rows.sparkSession).path("rows"))


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files written for ``rows`` on context exit."""
    path = Workspace(rows.sparkSession).path("rows")
    try:
        yield _materialize_at(rows, path)
    finally:
        folder = Folder(rows.sparkSession, path)
        folder.remove_files(folder.names("part-"))


def find_hot_keys(groups: DataFrame, count: str) -> DataFrame:
    """Return the groups with at least 0.01% of the total ``count``, so at most 10,000 groups."""
    return broadcast(groups.filter(col(count) >= _hot_key_threshold(groups, count)))


def compute_salt_counts(groups: DataFrame, key: str, count: str) -> DataFrame:
    """Return each ``hot_key`` and the number of ``salts`` that splits it into normal groups."""
    salts = (col(count) / _hot_key_threshold(groups, count)).cast("int").alias("salts")
    return groups.select(col(key).alias("hot_key"), salts).filter("salts > 1")


def join_salted(
    rows: DataFrame, groups: DataFrame, key: str, hot: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups`` (one row per key), salting hot keys to spread them across tasks.

    ``hot`` comes from :func:`compute_salt_counts`. Its salt counts sum to at most 10,000, which
    bounds both its broadcast size and the replication of ``groups``. Unlike :func:`skew_join`, this
    scans ``rows`` once, so it can be chained. Salts hash the whole row, so rows should be distinct.
    """

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined = df.join(broadcast(hot.withColumnRenamed("hot_key", key)), key, "left")
        return joined.select(
            *df.columns, salt_fn(coalesce("salts", lit(1))).alias("salt")
        )

    salted_rows = add_salt(
        rows, lambda num_salts: pmod(F.hash(*rows.columns), num_salts)
    )
    replicated_groups = add_salt(
        groups, lambda num_salts: explode(index_array(num_salts))
    )
    return salted_rows.join(replicated_groups, [key, "salt"], how).drop("salt")


def skew_join(
    rows: DataFrame, groups: DataFrame, key: str, count: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups`` (one row per key), broadcasting hot keys to avoid skew.

    The ``count`` column of ``groups`` holds the number of rows per ``key``. Rows with a hot key are
    not shuffled. Both DataFrames are scanned more than once, so they should be materialized.
    ``how`` must be ``inner`` or ``left``.
    """
    hot = find_hot_keys(groups, count)
    non_skewed = rows.join(hot, key, "left_anti").join(groups, key, how)
    return non_skewed.unionByName(rows.join(hot, key))


def prefiltered_semi_join(rows: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Semi-join to the materialized ``right``, using a Bloom filter to reduce the shuffle."""
    candidates, _ = split_by_keys(rows, right, key)
    return candidates.join(right, key, "left_semi")


def prefiltered_anti_join(rows: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Anti-join to the materialized ``right``, using a Bloom filter to reduce the shuffle."""
    candidates, unmatched = split_by_keys(rows, right, key)
    return unmatched.unionByName(candidates.join(right, key, "left_anti"))


def prefiltered_left_join(rows: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join to the materialized ``right``, using a Bloom filter to reduce the shuffle."""
    candidates, unmatched = split_by_keys(rows, right, key)
    return candidates.join(right, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite misses in the materialized ``keys``."""
    return split_by_bloom_filter(rows, keys, key, cells=_FILTER_CELLS)


def _hot_key_threshold(groups: DataFrame, count: str) -> Column:
    threshold = groups.select(F.sum(count) / _MAX_HOT_KEYS).scalar()
    return greatest(threshold, lit(_MIN_HOT_KEY_ROWS))


def _materialize_at(rows: DataFrame, path: str) -> DataFrame:
    with defaulting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
