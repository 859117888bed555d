"""Clean and tokenize a text corpus. Sources are Parquet tables, and targets are new folders."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from hourcast.cli import build_parser
from hourcast.llm import (
    bpe,
    chat,
    decontamination,
    line_dedup,
    pii,
    quality,
    sharding,
    simhash,
    token_store,
    url_filter,
)
from hourcast.session import build_session


def filter_quality(
    spark: SparkSession, source: str, target: str, *, host: str = "source"
) -> None:
    """Drop low-quality documents and documents from low-quality hosts."""
    quality.drop_low_quality(spark.read.parquet(source), host).write.parquet(target)


def dedup_lines(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    max_edits: int = line_dedup.MAX_EDITS
) -> None:
    """Remove lines within a small edit distance of an earlier line."""
    docs = spark.read.parquet(source)
    line_dedup.drop_repeated_lines(docs, max_edits=max_edits).write.parquet(target)


def dedup_documents(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    max_distance: int = simhash.MAX_DISTANCE
) -> None:
    """Keep one document from each cluster of near duplicates."""
    docs = spark.read.parquet(source)
    simhash.drop_near_duplicates(docs, max_distance=max_distance).write.parquet(target)


def decontaminate(
    spark: SparkSession, source: str, benchmark: str, target: str
) -> None:
    """Drop documents contaminated with benchmark items."""
    docs = spark.read.parquet(source)
    benchmark_df = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(docs, benchmark_df).write.parquet(target)


def redact(spark: SparkSession, source: str, target: str) -> None:
    """Replace personally identifiable information (PII) with placeholders."""
    pii.redact(spark.read.parquet(source)).write.parquet(target)


def judge_urls(
    spark: SparkSession,
    source: str,
    rules: str,
    target: str,
    *,
    redirects: str | None = None
) -> None:
    """Allow or block each page by applying the rules to its URL and aliases."""
    input_dfs = (
        spark.read.parquet(path) for path in (source, rules, redirects) if path
    )
    url_filter.evaluate_page_urls(*input_dfs).write.parquet(target)


def format_chats(spark: SparkSession, source: str, target: str) -> None:
    """Convert a chat event log to training text with a loss mask."""
    chat.format_events(spark.read.parquet(source)).write.parquet(target)


def shard(
    spark: SparkSession, source: str, slot_map: str, shards: int, target: str
) -> None:
    """Update the stored slot map and write the documents by shard."""
    docs = spark.read.parquet(source)
    sharding.write_shards(
        docs, sharding.update_slot_map(docs, slot_map, shards), target
    )


def encode(spark: SparkSession, source: str, tokenizer_file: str, target: str) -> None:
    """Write each document's token ids as a table."""
    bpe.encode_texts(spark.read.parquet(source), tokenizer_file).write.parquet(target)


def decode(spark: SparkSession, source: str, tokenizer_file: str, target: str) -> None:
    """Decode a table of token ids back into text."""
    bpe.decode_ids(spark.read.parquet(source), tokenizer_file).write.parquet(target)


def pack(
    spark: SparkSession, source: str, tokenizer_file: str, end_id: int, target: str
) -> None:
    """Write all token ids to compressed binary files, in document order."""
    token_store.write_token_store(
        spark.read.parquet(source), target, tokenizer_file, end_id=end_id
    )


COMMANDS = {
    "filter-quality": filter_quality,
    "dedup-lines": dedup_lines,
    "dedup-documents": dedup_documents,
    "decontaminate": decontaminate,
    "redact": redact,
    "judge-urls": judge_urls,
    "format-chats": format_chats,
    "shard": shard,
    "encode": encode,
    "decode": decode,
    "pack": pack,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is given."""
    options = vars(build_parser("hourcast.llm", __doc__, COMMANDS).parse_args(argv))
    job = options.pop("job")
    settings = dict(options.pop("conf"))
    job(spark or build_session(settings=settings), **options)
