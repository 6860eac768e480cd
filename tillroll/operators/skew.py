"""Hot key detection and skew-tolerant joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tillroll.session import get_broadcast_threshold, get_shuffle_partitions, task_slots
from tillroll.sources.scratch import MaterializedTable, estimate_row_bytes, store

BROADCAST_SETTING = "spark.tillroll.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_ROWS = 100_000
# Table sizes are measured uncompressed; Parquet files are smaller by at least this factor.
COMPRESSION_RATIO = 4

# A key is hot if its row count exceeds both the average partition size and this minimum.
MIN_HOT_ROWS = 10_000
BUCKETS_PER_TASK = 16
SKEW_SPLIT_FACTOR = 4
# Number of rows that a task with modest memory can group or sort without spilling.
ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets that contain a hot key, with the number of splits for each."""

    bucket: Column
    pieces: Mapping[int, int]
    n_rows: int

    @property
    def is_hot(self) -> Column:
        """True for rows with a hot key, or one of the few other keys in the same hash bucket."""
        return self.bucket.isin(*self.pieces)

    @property
    def n_pieces(self) -> Column:
        """The number of tasks to split a row's key across."""
        by_bucket = map_from_arrays(lit([*self.pieces]), lit([*self.pieces.values()]))
        return when(self.is_hot, by_bucket[self.bucket]).otherwise(1)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by counting rows per hash bucket in one pass over the key columns.

    The number of buckets depends on the shuffle partition count, not on the data.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    typed_keys = (col(key).cast(rows.schema[key].dataType) for key in keys)
    bucket = pmod(xxhash64(*typed_keys), lit(n_partitions * BUCKETS_PER_TASK)).cast(
        "int"
    )
    counts = dict(rows.groupBy(bucket).count().collect())
    avg_rows = sum(counts.values()) / n_partitions
    hot_counts = {
        bucket_id: n
        for bucket_id, n in counts.items()
        if n > max(avg_rows, MIN_HOT_ROWS)
    }
    splits = {
        bucket_id: math.ceil(n / avg_rows * SKEW_SPLIT_FACTOR)
        for bucket_id, n in hot_counts.items()
    }
    return HotKeys(bucket, splits, sum(counts.values()))


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by key, scaling the partition count with ``n_rows`` to keep partitions small."""
    n_partitions = max(task_slots(rows.sparkSession), math.ceil(n_rows / ROWS_PER_TASK))
    return rows.repartition(n_partitions, *keys)


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a high-cardinality aggregation that groups by ``keys`` or at a finer grain.

    Spark's map-side partial aggregation would use a large hash table for little reduction, so it
    is used only for hot keys. All other rows are repartitioned into small partitions first.
    The input is scanned more than once.
    """
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys.pieces:
        return aggregate(repartition_by_keys(rows, keys, hot_keys.n_rows))
    non_hot_rows = repartition_by_keys(
        rows.where(~hot_keys.is_hot), keys, hot_keys.n_rows
    )
    return aggregate(non_hot_rows).unionByName(aggregate(rows.where(hot_keys.is_hot)))


def get_broadcast_limit(frame: DataFrame) -> int:
    """Return the maximum broadcast size in uncompressed bytes."""
    return int(
        frame.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def can_broadcast(table: MaterializedTable) -> bool:
    """Return whether the table is within both the library's and Spark's broadcast limits."""
    spark_limit = COMPRESSION_RATIO * get_broadcast_threshold(table.frame.sparkSession)
    return table.n_bytes <= min(get_broadcast_limit(table.frame), spark_limit)


def collect_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return None if it is too large to broadcast.

    For rows over the per-row byte budget, the first pass fetches only their size, so the collected
    data never exceeds the broadcast limit.
    """
    head = frame.limit(max_rows + 1)
    max_bytes = get_broadcast_limit(frame)
    row_bytes = estimate_row_bytes(frame)
    row_if_small = when(row_bytes <= max_bytes // (max_rows + 1), struct("*"))
    sizes, rows = head.select(row_bytes, row_if_small).toArrow().columns
    if len(sizes) > max_rows or sizes.to_numpy().sum() > max_bytes:
        return None
    return (
        head.toArrow()
        if rows.null_count
        else pa.table(rows.flatten(), names=frame.columns)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | MaterializedTable,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table with only a few rows per key.

    The lookup is materialized first to measure its size. A small lookup is broadcast to avoid
    shuffling ``rows``. Otherwise both sides are shuffled, with hot keys salted and their lookup
    rows replicated for each salt value. ``how`` must be inner, left, left_semi or left_anti.
    """
    keys = list(on)
    lookup_table = lookup if isinstance(lookup, MaterializedTable) else store(lookup)
    if can_broadcast(lookup_table):
        return rows.join(broadcast(lookup_table.frame), keys, how)

    hot_keys = find_hot_keys(rows, keys)
    n_rows = max(hot_keys.n_rows, lookup_table.n_rows)
    if not hot_keys.pieces:
        return _merge_join(rows, lookup_table.frame, keys, how, n_rows)

    # Hashing the partition ID spreads even exact duplicates and is stable across task retries.
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    row_hash = when(
        hot_keys.is_hot, F.hash(*atomic_cols, spark_partition_id())
    ).otherwise(0)
    salted = rows.withColumn("_salt", pmod(row_hash, hot_keys.n_pieces))
    replicated = lookup_table.frame.withColumn(
        "_salt", explode(sequence(lit(0), hot_keys.n_pieces - 1))
    )
    return _merge_join(salted, replicated, [*keys, "_salt"], how, n_rows).drop("_salt")


def _merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, n_rows: int
) -> DataFrame:
    """Run a sort-merge join, adding partitions if the session's default would be too few."""
    if n_rows > ROWS_PER_TASK * get_shuffle_partitions(left.sparkSession):
        left, right = (
            repartition_by_keys(side, keys, n_rows) for side in (left, right)
        )
    return left.join(right.hint("merge"), keys, how)
