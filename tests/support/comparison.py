"""Helpers for comparing a job's output with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from salesmart.schemas import INPUT_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the input tables in `data_dir` and return the result."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(query).arrow())


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the query result."""
    assert_same_table(actual, run_sql(query, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    columns = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert columns[0] == columns[1], set(columns[0]) ^ set(columns[1])
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*sorted_table.to_pydict().values(), strict=True))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
