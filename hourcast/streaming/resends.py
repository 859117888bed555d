"""Deduplicate the bulletin stream, regardless of how often or how late a bulletin is resent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from hourcast.session import defaulting
from hourcast.sources.schemas import BULLETIN_TEXT_COLUMNS, BULLETINS_SCHEMA
from hourcast.streaming.runner import BatchLog, read_inbox, run_stream

# The state has one row per distinct bulletin and never expires, so it must be stored off-heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # With changelog checkpointing, every idle partition keeps its write buffer in memory, and the
    # first task after a restart replays all rows since the last snapshot one at a time.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# State store partitions can't be split, so only the batch size limits the work per task.
BATCH_BYTES_PER_PARTITION = 8 << 20


def pass_first_copies(
    spark: SparkSession,
    inbox: str,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = None
) -> DataFrame:
    """Append bulletins to a table, deduplicated on the eight text columns, and return its rows.

    ``dropDuplicates`` would shuffle all duplicates of a bulletin to one task. An aggregation
    combines them map-side and keeps the same state. In a stream, ``current_timestamp`` identifies
    the batch, so a bulletin is new when its earliest and latest batch times are equal.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    deduplicated_df = (
        read_inbox(
            spark, inbox, BULLETINS_SCHEMA, num_partitions * BATCH_BYTES_PER_PARTITION
        )
        .withColumn("batch_time", current_timestamp())
        .groupBy(*BULLETIN_TEXT_COLUMNS)
        .agg(
            expr("min(seq) AS seq"), expr("min(batch_time) = max(batch_time) AS is_new")
        )
        .filter("is_new")
        .drop("is_new")
    )
    sink = BatchLog(spark, table, deduplicated_df.schema)
    with defaulting(spark, _ROCKSDB_STATE_STORE_CONF):
        run_stream(deduplicated_df, sink.add, checkpoint, interval, [sink.table])
    return sink.read()
