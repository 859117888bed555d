"""Entry points for the corpus operators, each with the signature ``query(spark, data_dir)``.

Each query runs an operator with its default settings over a whole table. Large outputs are reduced
to checksums, which can be used to compare runs or implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from hourcast.llm import (
    bpe,
    decontamination,
    line_dedup,
    pii,
    quality,
    sharding,
    simhash,
    token_store,
)
from hourcast.llm.frames import text_or_empty
from hourcast.llm.pii_labelers import PII_KINDS
from hourcast.llm.tokenizing import tokenizer_path
from hourcast.sources.inputs import get_table_path
from hourcast.storage.workspace import Workspace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SHARDS = 24


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def token_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    store_dir = Workspace(spark).path("tokens")
    docs = read_table(spark, data_dir)
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    token_store.write_token_store(docs, store_dir, tokenizer, end_id=0)
    stored = token_store.read_token_store(spark, store_dir, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first, and report removals per document."""
    return line_dedup.line_report(read_table(spark, data_dir))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return quality.evaluate_quality(read_table(spark, data_dir))


def slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes; ``slot`` is the position in the shard."""
    docs = read_table(spark, data_dir)
    slot_map = sharding.update_slot_map(docs, Workspace(spark).path("slot_map"), SHARDS)
    sized_docs = docs.select(
        "doc_id",
        "text",
        sharding.record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(sized_docs, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report where the matches occur."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the always-reported kinds."""

    def filter_spans(kind_name: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind_name)

    def serialize_spans(kind_names: list[str]) -> Column:
        spans = concat(*map(filter_spans, kind_names))
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    always_reported = [name for name, kind in PII_KINDS.items() if kind.certain]
    return pii.detect_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in always_reported
        ),
        sha2(serialize_spans(always_reported), 256).alias("base_sha256"),
        serialize_spans(list(PII_KINDS)).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    )
    return tokenized.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return token count and checksum columns for :func:`hourcast.llm.bpe.round_trip` output."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
