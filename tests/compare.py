"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floating-point values are compared with a tolerance, and NaN is distinct from null.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            assert next(((a, b) for a, b in pairs if a != b), None) is None, name


def _sort_rows(table: pa.Table) -> pa.Table:
    table = table.flatten()
    table = pa.table({name: _to_sort_key(table[name]) for name in table.column_names})
    exact_cols = [col for col in table.columns if not pa.types.is_floating(col.type)]
    rounded_cols = [
        pc.round(col, 6) for col in table.columns if pa.types.is_floating(col.type)
    ]
    keys = pa.table(
        {str(index): col for index, col in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _to_sort_key(column: pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us", "UTC"))
    if pa.types.is_list(column.type):
        return pa.array(map(repr, column.to_pylist()), pa.string())
    return column
