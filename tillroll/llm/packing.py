"""Helpers for streaming rows to and from files with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.texts import BATCH_BYTES, limit_arrow_batch_size
from tillroll.sources.folders import exists, make_folder

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]


def map_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable], ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields tuples, emitting size-bounded batches."""
    limit_arrow_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Batches) -> Batches:
        first = next(batches, None)
        rows = func(chain([first], batches)) if first is not None else []
        for chunk in chunk_by_size(rows, BATCH_BYTES // 2, _estimate_row_bytes):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return df.mapInArrow(map_partition, ddl)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of a task's record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def chunk_by_size(
    items: Iterable[Item], limit: int, size_fn: Callable[[Item], int]
) -> Iterator[Iterator[Item]]:
    """Split items into consecutive chunks, ending each once its total size reaches ``limit``.

    The chunks share one iterator, so consume each fully before requesting the next.
    """
    remaining = iter(items)

    def iter_chunk(first: Item) -> Iterator[Item]:
        total = 0
        for item in chain([first], remaining):
            yield item
            total += size_fn(item)
            if total >= limit:
                return

    return map(iter_chunk, remaining)


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory, raising ``FileExistsError`` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    return make_folder(spark, path)


def make_part_filename(file_index: int, extension: str) -> str:
    """Build a part filename that sorts in partition order and is unique to the task attempt."""
    context = TaskContext.get()
    return f"part-{context.partitionId():07d}-{file_index:05d}-{context.taskAttemptId()}.{extension}"


def _estimate_row_bytes(row: tuple) -> int:
    return sum(len(value) if isinstance(value, bytes | str) else 32 for value in row)
