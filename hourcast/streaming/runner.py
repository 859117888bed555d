"""Read an inbox as a stream, run the query, and write each batch's output exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hourcast.session import limit_partition_sizes
from hourcast.sources.feed_files import with_file_metadata
from hourcast.sources.inputs import get_reader_options, require_non_null_id
from hourcast.storage.compaction import compact
from hourcast.storage.folders import Folder
from hourcast.storage.tables import Table

# Process a backlog in batches of this size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 256 << 30

# With one batch every five minutes, a BatchLog starts a new partition about once a day.
BATCHES_PER_GROUP = 256


def read_inbox(
    spark: SparkSession, inbox: str, schema: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream rows from files arriving anywhere under ``inbox``."""
    df = _create_stream_reader(spark, batch_bytes).load(
        inbox, schema=schema, **get_reader_options(inbox)
    )
    return require_non_null_id(df, inbox)


def read_text_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream lines from text files arriving anywhere under ``inbox``, with source file metadata."""
    return with_file_metadata(_create_stream_reader(spark).text(inbox))


class BatchLog:
    """An idempotent table sink that appends each batch's rows with their ``batch_id``.

    Consecutive batches share a partition, which is compacted when the next one starts. This limits
    the number of partitions and small files, and each batch only needs to check its own partition.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str):
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table_schema = (
            StructType(list(data_schema))
            .add("batch_id", "long")
            .add("batch_group", "long")
        )
        self.table = Table.ensure(spark, name, table_schema, "batch_group")
        self._may_be_repeat = True

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, replacing any rows from an earlier attempt at the same batch."""
        group, offset = divmod(batch_id, BATCHES_PER_GROUP)
        if group and not offset:
            compact(self.table, partitions=[group - 1])
        df = df.withColumns({"batch_id": lit(batch_id), "batch_group": lit(group)})
        existing_df = self.table.read([group])
        # Only the first batch after startup can be a retry.
        if (
            self._may_be_repeat
            and not existing_df.filter(col("batch_id") == batch_id).isEmpty()
        ):
            other_batches_df = existing_df.filter(col("batch_id") != batch_id)
            self.table.replace_partitions(other_batches_df.unionByName(df), [group])
        else:
            self.table.append(df, into=[group])
        self._may_be_repeat = False

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.table.read().drop("batch_id", "batch_group")


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
    batch_id_tables: Sequence[Table] = (),
) -> None:
    """Pass the rows that are new or changed since the last run to ``process_batch``.

    Without an ``interval``, this returns once all available data is processed; with one, it runs
    until the query is stopped. After a failure, Spark retries the unfinished batch with the same
    rows and batch ID. A new checkpoint resets batch IDs, so the tables that depend on them
    (``batch_id_tables``) must then be empty.
    """
    if not Folder(stream.sparkSession, checkpoint).names():
        for table in batch_id_tables:
            if table.read().inputFiles():
                raise ValueError(
                    f"{table.name} holds the batches of another checkpoint."
                )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )


def _create_stream_reader(
    spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    limit_partition_sizes(spark)
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        # By default, Spark ignores files more than a week older than the newest file.
        maxFileAge="36500d",
    )
