"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import inspect
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordkin.catalog import all_queries

QUERIES = all_queries()

SQL_STATEMENTS: dict[str, str] = {
    name: statement
    for name, query_fn in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query_fn), f"{name.upper()}_SQL", None))
}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-9, atol: float = 1e-12
) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for field, actual_col, expected_col in zip(
        actual.schema, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_timestamp(field.type):
            expected_col = expected_col.cast(field.type)
        assert expected_col.type == field.type, field.name
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol,
                atol,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{field.name}: {len(mismatches)} values differ, such as {mismatches[:3]}"
            )


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], rtol: float = 1e-9, atol: float = 1e-12
) -> None:
    actual, rows = df.toArrow(), list(expected)
    assert all(len(row) == actual.num_columns for row in rows)
    columns = {
        field.name: pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(actual.schema)
    }
    assert_same_table(actual, pa.table(columns), rtol, atol)
