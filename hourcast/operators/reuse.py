"""Caching, checkpointing and optimizer barriers that avoid recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.session import defaulting, get_checkpoint_dir

_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist on exit, even on error."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_adaptively(rows: DataFrame, *, eager: bool = False) -> Iterator[DataFrame]:
    """Like :func:`cached`, but let adaptive query execution size the cached partitions.

    By default, a cached plan keeps the partitioning of its last shuffle: small partitions aren't
    coalesced, and a rebalance doesn't split large ones. ``eager`` materializes the cache
    immediately, so that multiple branches of one query don't each start computing it.
    """
    with defaulting(rows.sparkSession, _ADAPTIVE_CACHE_CONF), cached(rows):
        if eager:
            rows.count()
        yield rows


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if urlparse(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def evaluate_once(rows: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters read the column instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression. It can't push
    a filter below the generator that produces the column.
    """
    return rows.withColumn(col_name, expr).withColumn(
        col_name, F.expr(f"explode(array({col_name}))")
    )


def filter_once(rows: DataFrame, condition: Column) -> DataFrame:
    """Like ``where``, but block predicate pushdown so expensive columns aren't recomputed."""
    return evaluate_once(rows, "_keep", condition).filter("_keep").drop("_keep")
