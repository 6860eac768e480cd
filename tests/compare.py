"""Helpers for order-insensitive result comparison and running reference SQL on DuckDB."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[Iterable[Any]]


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_records(data_dir: str, name: str) -> list[dict]:
    """Read an input table as dicts, for computing expected results in plain Python."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_tuples(rows: Rows) -> list[tuple]:
    """Convert rows to hashable tuples in which NaN values compare equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(map(_to_hashable, row)) for row in rows]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that rows are equal as multisets, comparing doubles with a relative tolerance."""
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    missing_by_key = defaultdict(list)
    for row in (expected_counts - actual_counts).elements():
        missing_by_key[_mask_doubles(row)].append(row)
    unexpected = []
    for row in (actual_counts - expected_counts).elements():
        candidates = missing_by_key[_mask_doubles(row)]
        match = next(
            (other for other in candidates if _rows_are_close(row, other, tolerance)),
            None,
        )
        if match is None:
            unexpected.append(row)
        else:
            candidates.remove(match)
    missing = [row for rows in missing_by_key.values() for row in rows]
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected rows such as {sorted(unexpected, key=repr)[:3]}, "
        f"{len(missing)} missing rows such as {sorted(missing, key=repr)[:3]}"
    )


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == schema.simpleString(), (
        actual.dtypes,
        expected.schema,
    )
    assert_same_rows(actual, expected)


def _to_hashable(value: Any) -> Any:
    if isinstance(value, float) and math.isnan(value):
        return ("not a number",)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _mask_doubles(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _rows_are_close(row: tuple, other: tuple, tolerance: float) -> bool:
    doubles = ((a, b) for a, b in zip(row, other) if isinstance(a, float))
    return all(math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) for a, b in doubles)
