"""Run the reference SQL on DuckDB and compare Spark's results against it."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hourcast.queries import sql
from tests.made_up import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query on the tables in ``data_dir`` and return its result."""
    with connect(data_dir) as connection:
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding error in doubles."""
    actual_sorted = _normalise_table(actual)
    expected_sorted = _normalise_table(expected)
    assert actual_sorted.column_names == expected_sorted.column_names
    assert actual_sorted.num_rows == expected_sorted.num_rows
    for name in expected_sorted.column_names:
        left = actual_sorted[name]
        right = expected_sorted[name]
        if pa.types.is_nested(right.type):
            assert left.to_pylist() == right.to_pylist(), name
            continue
        assert left.type == right.type, name
        if pa.types.is_float64(right.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left.equals(
                right
            ), f"{name}: {_find_first_difference(actual_sorted, expected_sorted, name)}"


def _normalise_table(table: pa.Table) -> pa.Table:
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            naive_timestamps = table[index].cast(pa.timestamp("us"))
            table = table.set_column(index, field.name, naive_timestamps)
    sort_columns = [
        field.name
        for field in table.schema
        if not pa.types.is_float64(field.type) and not pa.types.is_nested(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _find_first_difference(actual: pa.Table, expected: pa.Table, column: str) -> str:
    row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    return next(
        f"{left} != {right}"
        for left, right in row_pairs
        if left[column] != right[column]
    )
