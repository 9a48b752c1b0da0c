"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the datasets in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to integers and sort rows by all columns, floating-point columns last."""
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_keys = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding error in doubles."""
    actual = _normalize_table(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            tolerance = 1e-9 if actual_col.type == pa.float64() else 0
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as {actual.take(mismatches[:2]).to_pylist()} "
            f"instead of {expected.take(mismatches[:2]).to_pylist()}"
        )
