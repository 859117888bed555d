"""Dimension lookups for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length
from pyspark.sql.types import StringType

BROADCAST_LIMIT_BYTES = 32 << 20

_FIELD_BYTES = 16


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    *,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    salts: int = 64,
) -> DataFrame:
    """Left-join a flat ``dimension``, using a broadcast or salted join to avoid skew.

    Use this for skewed joins that adaptive query execution can't split, such as those before a
    streaming aggregation. The dimension is broadcast if its estimated size is at most
    ``broadcast_limit`` bytes. Otherwise it is replicated ``salts`` times, and ``rows`` is salted
    with a hash of the ``spread_by`` column.
    """
    if _estimate_size_bytes(dimension) <= broadcast_limit:
        return rows.join(broadcast(dimension), list(keys), "left")
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0, {salts - 1})) AS _salt"
    )
    salted = rows.selectExpr("*", f"pmod(hash({spread_by}), {salts}) AS _salt")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], "left").drop("_salt")


def _estimate_size_bytes(rows: DataFrame) -> int:
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = octet_length(concat_ws("", *string_cols)) + _FIELD_BYTES * len(
        rows.columns
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0
