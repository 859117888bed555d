"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hourcast.llm import bpe, decontamination, line_dedup, quality, simhash
from hourcast.llm.frames import WORD_PATTERN, materialize
from hourcast.llm.queries import WORD_TOKENIZER, read_table, token_digests
from hourcast.llm.tokenizing import tokenizer_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive documents, and all documents from low-quality sources."""
    return quality.drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines, drop documents with no words left, and recompute ``n_chars``."""
    deduped_df = line_dedup.drop_repeated_lines(docs).filter(
        col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop only the documents that copy an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` (none for null text) with checksums of the ids and decoded text."""
    encoded_df = bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER))
    return encoded_df.select("doc_id", "ids", *token_digests())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
