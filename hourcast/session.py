"""Spark session setup for the CLI, and the checkpoint directory shared by all executors."""

import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These defaults don't affect results, and values set by the deployment take precedence.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Bulletins compress about 10x and are expensive to parse, so small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# In a sort or hash table, these rows take up to 20x their compressed size. Spark's default
# partition sizes (128 MB for file scans, 64 MB for shuffles) would need gigabytes per task.
_PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Each task keeps a writer open per partition, up to this limit, instead of sorting by partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_writes_lock = threading.Lock()
_active_writes: set[object] = set()
_applied_write_settings: list[tuple[SparkSession, str]] = []


def build_session(
    name: str = "hourcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults and any additional Spark ``settings``."""
    spark = (
        SparkSession.builder.appName(name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    apply_conf_defaults(spark, _SQL_DEFAULTS)
    return spark


@contextmanager
def defaulting(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of the block."""
    applied_keys = apply_conf_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def partitioned_write() -> Iterator[None]:
    """Keep the config set by another thread's :func:`unsorted_write` until this block also exits.

    Spark reads it when planning and when executing a write, and fails if it is unset in between.
    """
    write_token = object()
    with _writes_lock:
        _active_writes.add(write_token)
    try:
        yield
    finally:
        with _writes_lock:
            _active_writes.remove(write_token)
            while _applied_write_settings and not _active_writes:
                spark, key = _applied_write_settings.pop()
                spark.conf.unset(key)


@contextmanager
def unsorted_write(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers within the block, so writes to a few partitions skip the sort."""
    with partitioned_write():
        _applied_write_settings.extend(
            (spark, key) for key in apply_conf_defaults(spark, _CONCURRENT_WRITERS_CONF)
        )
        yield


def limit_partition_sizes(spark: SparkSession) -> None:
    """Limit scan and shuffle partition sizes, unless the deployment has already configured them.

    The readers call this, so it applies in any session. It is not reverted, since reads are lazy.
    """
    apply_conf_defaults(spark, _PARTITION_SIZE_CONF)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables: ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder when that is unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourcast-"))
    return sc.getCheckpointDir()


def apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` to unset config keys and return the keys that were set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
