"""Helpers for order-insensitive table comparison and for running the library's SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from patronage.statements import sql_for

Table = DataFrame | pa.Table


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``.

    Tables are loaded into memory rather than queried in place, because Parquet statistics exclude
    NaN and DuckDB would wrongly infer from them that a column has no NaN values.
    """
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.register(path.stem, pq.read_table(path))
    return pa.table(connection.sql(sql))


def run_named_sql(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL statement against the tables in ``data_dir``."""
    return run_sql(data_dir, sql_for(name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match. Floats may differ by a relative ``tolerance``."""
    actual, expected = map(_as_arrow, (actual, expected))
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"


def _as_arrow(table: Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-200)
    return actual == expected
