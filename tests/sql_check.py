"""Helpers for comparing a Spark result with a DuckDB query over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    approx_cols = [
        field.name
        for field in actual.schema
        if pa.types.is_floating(field.type)
        or (
            pa.types.is_list(field.type)
            and not pa.types.is_string(field.type.value_type)
        )
    ]
    exact_cols = [name for name in actual.column_names if name not in approx_cols]
    float_cols = [
        name for name in approx_cols if not pa.types.is_list(actual[name].type)
    ]
    sort_keys = [(name, "ascending") for name in [*exact_cols, *float_cols]]
    sort_keys = [key for key in sort_keys if not pa.types.is_list(actual[key[0]].type)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in approx_cols:
        actual_values, expected_values = (
            (table[name] if name in float_cols else pc.list_flatten(table[name])).cast(
                pa.float64()
            )
            for table in (actual, expected)
        )
        assert (
            actual_values.is_null().to_pylist() == expected_values.is_null().to_pylist()
        ), name
        np.testing.assert_allclose(
            actual_values.to_numpy(),
            expected_values.to_numpy(),
            1e-9,
            1e-12,
            err_msg=name,
        )
