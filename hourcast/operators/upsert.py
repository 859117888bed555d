"""Upsert rows by key and record each row's change type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], on_match: str
) -> DataFrame:
    """Upsert ``source`` into ``target``, returning the target's columns, which include ``change``.

    Keys must be unique and non-null on both sides. New keys get the change type ``inserted``. For
    matched keys, the SQL expression ``on_match`` can reference the structs ``old`` and ``new``. It
    returns a change type to replace the entire target row, or null to keep it.
    """
    target_cols = [column for column in target.columns if column not in keys]
    source_cols = [column for column in source.columns if column not in keys]
    change_sql = f"CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NOT NULL THEN {on_match} END"
    update_exprs = {column: f"new.{column}" for column in source_cols} | {
        "change": "_change"
    }
    merged_exprs = [
        f"if(_change IS NULL, old.{column}, {update_exprs.get(column, 'NULL')}) AS {column}"
        for column in target_cols
    ]
    return (
        target.select(*keys, struct(*target_cols).alias("old"))
        .join(
            source.select(*keys, struct(*source_cols).alias("new")), list(keys), "full"
        )
        .withColumn("_change", expr(change_sql))
        .selectExpr(*keys, *merged_exprs)
    )
