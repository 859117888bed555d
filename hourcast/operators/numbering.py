"""Assign global row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from hourcast.operators.reuse import checkpointed

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Sort by ``order_by`` and add consecutive 1-based row numbers as ``output_col``.

    ``order_by`` must uniquely identify each row, which also lets range partitioning split rows with
    equal leading values. Each partition numbers its own rows, offset by the row count of the
    preceding partitions. The sorted data is checkpointed because range boundaries are sampled, and
    both passes must see the same boundaries.
    """
    sorted_df = checkpointed(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_POSITION_MASK} AS _position",
        )
    )
    # Collects only one count per shuffle partition, regardless of data size.
    counts = dict(sorted_df.groupBy("_range").count().collect())
    partition_sizes = (
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(partition_sizes, initial=1)
    )
    return sorted_df.selectExpr(
        "* EXCEPT (_range, _position)",
        f"array({offsets_sql})[_range] + _position AS {output_col}",
    )
