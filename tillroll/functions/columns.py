"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, from_json, lit
from pyspark.sql.types import ArrayType, DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def array_literal(json_values: Iterable[str], element_type: DataType) -> Column:
    """Build a typed array literal from JSON records, since ``lit`` does not support structs."""
    return from_json(lit(f"[{','.join(json_values)}]"), ArrayType(element_type))


def array_length(array: ColumnOrName) -> Column:
    """Return the array length as a bigint, or 0 for a null array."""
    return coalesce(array_size(array), lit(0)).cast("bigint")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate with ``sum``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
