"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourcast.session import apply_conf_defaults

# Spark's default batch size assumes small rows. Executor and worker each hold several copies.
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}


class WorkerCache:
    """Lazily compute ``factory(*args)`` once per Python worker and cache it across tasks.

    The arguments are broadcast, so they must be of bounded size.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *args: Any):
        pickled_factory = cloudpickle.dumps(partial(factory, *args))
        self._shared = spark.sparkContext.broadcast({"recipe": pickled_factory})

    @classmethod
    def of(cls, spark: SparkSession, value: Any) -> Self:
        """Broadcast a precomputed value."""
        return cls(spark, lambda: value)

    def get(self) -> Any:
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with small batches, releasing unused Arrow memory after each task.

    This caps the session's Arrow batch size, unless the deployment has already configured it.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    apply_conf_defaults(df.sparkSession, _ARROW_DEFAULTS)
    return df.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list array, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of :func:`flatten`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_row_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` row ranges of about ``chunk_size`` elements, given row offsets."""
    starts = np.unique(offsets[:-1] // chunk_size, return_index=True)[1]
    return pairwise([*starts.tolist(), len(offsets) - 1])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``chunk_size`` bytes or list elements of a column, to bound memory."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, stop in chunk_row_ranges(
            lengths_to_offsets(length_func(values).fill_null(0).to_numpy()), chunk_size
        ):
            yield batch.slice(start, stop - start)
