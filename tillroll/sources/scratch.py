"""Materialize intermediate results as tables on shared storage.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and has a
measured size, so broadcast decisions do not depend on optimizer estimates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tillroll.functions.columns import ColumnOrName, array_length, sum_or_zero
from tillroll.sources.folders import remove_own_folder, create_scratch_folder


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate table and the metrics collected while writing it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any]
    scratch: str | None = None

    def select(self, *columns: ColumnOrName) -> MaterializedTable:
        """Project or rename columns. The recorded size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> MaterializedTable:
        """Filter rows. The recorded row count and size remain upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def discard(self) -> None:
        """Delete the scratch folder immediately. The table must not be read afterwards."""
        if self.scratch is not None:
            remove_own_folder(self.frame.sparkSession, self.scratch)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch space and return a scan of the result."""
    return _read_materialized(create_scratch_folder(frame.sparkSession), frame)


def store(
    frame: DataFrame,
    write: Callable[[DataFrame], DataFrame] | None = None,
    **metrics: Column,
) -> MaterializedTable:
    """Materialize the DataFrame, collecting its row count, size and ``metrics`` in the same pass.

    Writes to scratch space by default. A custom ``write`` callback must return the written data.
    """
    scratch_dir = None if write else create_scratch_folder(frame.sparkSession)
    write = write or partial(_read_materialized, scratch_dir)
    exprs = {
        "n_rows": count("*"),
        "n_bytes": sum_or_zero(estimate_row_bytes(frame)),
        **metrics,
    }
    observation = Observation()
    aliased_exprs = [expr.alias(name) for name, expr in exprs.items()]
    written_df = write(frame.observe(observation, *aliased_exprs))
    stats = dict(observation.get)
    return MaterializedTable(
        written_df, stats.pop("n_rows"), stats.pop("n_bytes"), stats, scratch_dir
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in frame.schema
    )


def _read_materialized(folder: str, frame: DataFrame) -> DataFrame:
    # Scratch tables are read only after the write job ends, so no _SUCCESS marker is needed.
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    frame.write.mode("append").options(**options).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the uncompressed in-memory size of a value in bytes."""
    if isinstance(dtype, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return 8 * array_length(value) + 8
    if not isinstance(dtype, AtomicType):
        value = to_json(value)
    elif not isinstance(dtype, StringType | BinaryType):
        return lit(8)
    return coalesce(octet_length(value), lit(0)) + 8
