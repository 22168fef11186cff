"""Compare Spark results against reference SQL evaluated in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util

import duckdb
import numpy as np
import pyarrow as pa

from quotelake.plans.catalog import get_all_queries
from quotelake.sources.inputs import INPUT_SCHEMAS, table_path


def sql_definitions() -> dict[str, str]:
    """Map query names to their SQL, where the sibling ``_sql`` module defines a matching uppercase constant."""
    definitions = {}
    for name, query in get_all_queries().items():
        if importlib.util.find_spec(f"{query.__module__}_sql"):
            module = importlib.import_module(f"{query.__module__}_sql")
            if hasattr(module, name.upper()):
                definitions[name] = getattr(module, name.upper())
    return definitions


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.read_parquet(table_path(tables_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-14, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{name}: {actual_row} != {expected_row}"
