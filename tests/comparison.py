"""Helpers for comparing DataFrames with DuckDB query results on the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.plans.queries import sql


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(file / "*.parquet" if file.is_dir() else file)
            ).create_view(file.stem)
        return pa.table(connection.sql(statement))


def run_reference_sql(name: str, folder: str) -> pd.DataFrame:
    """Run one of the library's SQL files and return the result sorted by its first column."""
    table = run_sql(sql.statement(name), folder)
    return table.sort_by(table.column_names[0]).to_pandas()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a relative tolerance of 1e-9."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            actual_col, expected_col = (
                actual_col.drop_null().to_numpy(),
                expected_col.drop_null().to_numpy(),
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=1e-11,
                equal_nan=False,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(differences)} values of {field.name} differ, such as {differences[:3]}"
            )


def collect_as_strings(df: DataFrame, columns: str = "*") -> list[str]:
    """Collect the given columns as sorted, pipe-delimited strings for comparison with hard-coded expected values."""
    return sorted(
        "|".join(map(str, row)) for row in df.select(columns.split()).collect()
    )
