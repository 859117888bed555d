"""Bloom filter pre-filtering to find the rows that may match a join, without shuffling them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from hourcast.operators.reuse import evaluate_once

FILTER_CELLS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key_col: str,
    *extra_keys: str,
    cells: int = FILTER_CELLS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely isn't.

    The key consists of ``key_col`` and the SQL expressions in ``extra_keys``, and must have the
    same types in both DataFrames. Rows with equal keys always end up in the same output. The filter
    is broadcast and holds at most ``cells`` 64-bit cells. Beyond a few tens of keys per cell nearly
    every row passes, which affects performance but not correctness.
    """
    probed, might_contain = probe_bloom_filter(
        df, keys_df, key_col, *extra_keys, cells=cells
    )
    candidates, unmatched = (
        probed.filter(condition).select(*df.columns)
        for condition in (might_contain, ~might_contain)
    )
    # Prevent Catalyst from moving a downstream join, and its shuffle, ahead of the filter.
    return evaluate_once(candidates, key_col, col(key_col)), unmatched


def probe_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key_col: str,
    *extra_keys: str,
    cells: int = FILTER_CELLS,
) -> tuple[DataFrame, Column]:
    """Return ``df`` joined to a Bloom filter built from ``keys_df``, and a membership predicate."""
    hash_sql = f"xxhash64({', '.join((key_col, *extra_keys))})"
    cell_index = expr(f"pmod({hash_sql}, {cells})")
    key_bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = keys_df.groupBy(cell_index.alias("_cell")).agg(
        bit_or(key_bits).alias("_cell_bits")
    )
    probed = df.withColumn("_cell", cell_index).join(
        broadcast(bloom_filter), "_cell", "left"
    )
    return probed, col("_cell_bits").bitwiseAND(key_bits).eqNullSafe(key_bits)
