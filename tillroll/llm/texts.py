"""Helpers for passing text to Python UDFs in bounded chunks and identifying the source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.functions.columns import ColumnOrName, as_column

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20
CHUNK_BYTES = 2**19


def text_or_empty(column: ColumnOrName = "text") -> Column:
    """Cast a column to string, replacing null with ``""`` and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def document_key() -> Column:
    """Build a non-null join key from the document's id and a hash of its text."""
    digest = xxhash64(coalesce(col("text").cast("string"), lit("")))
    return struct(col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest"))


def pack_row(frame: DataFrame, **columns: Column) -> DataFrame:
    """Nest the existing columns in a ``row`` struct to avoid name clashes, and add ``columns``."""
    aliased = (column.alias(name) for name, column in columns.items())
    return frame.select(struct("*").alias("row"), *aliased)


def unpack_row(frame: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns nested by ``pack_row``, adding or replacing the given ``columns``."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return frame.select(row.alias("row")).select("row.*")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def make_text_udf(
    spark: SparkSession,
    make_processor: Callable[[], Callable[..., object]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument must be a non-null text column.

    ``make_processor`` runs once per task. The function it returns receives Arrow arrays holding
    about ``chunk_bytes`` of text, or a single longer text, and must return one result per row.
    """
    limit_arrow_batch_size(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        process = make_processor()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, end in _chunk_bounds(columns[0], chunk_bytes):
                yield pa.array(
                    process(*(column[start:end] for column in columns)), arrow_type
                )

    return arrow_udf(process_batches, return_type)


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)])
