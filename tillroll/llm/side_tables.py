"""Broadcast lookup tables to avoid shuffling document text."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    explode,
    first,
    lit,
    pmod,
    xxhash64,
)

from tillroll.operators.skew import get_broadcast_limit, lookup_join
from tillroll.sources.folders import remove_own_folder, create_scratch_folder
from tillroll.sources.scratch import MaterializedTable, store

# An index in Python takes several times the memory of the rows that it is built from.
_INDEX_OVERHEAD_FACTOR = 4


def lookup_join_wide_rows(
    df: DataFrame, lookup: MaterializedTable, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a lookup table, broadcasting it if it fits the library's broadcast limit.

    This avoids an expensive shuffle of the wide rows. Larger tables fall back to ``lookup_join``.
    """
    if lookup.n_bytes <= get_broadcast_limit(df):
        return df.join(broadcast(lookup.frame), list(on), how)
    return lookup_join(df, lookup, on, how)


def search_in_blocks(
    df: DataFrame,
    entries: DataFrame,
    search: Callable[[pa.Table], Column],
    *,
    key: Column,
    merge: Callable[[str], Column],
) -> DataFrame:
    """Add a ``found`` column with each row's search result among the distinct ``entries``.

    The entries are split by size into blocks that are safe to broadcast, usually just one.
    ``search`` builds a column expression from a block, which is null where there is no match.

    Multiple blocks are searched sequentially, so a task holds only one at a time. Each pass reads
    only the columns the search needs and writes only its matches, keyed by ``key``. The key must be
    non-null and uniquely identify the search inputs. The ``merge`` aggregate then combines each
    key's results, at most one per block. The input rows are never copied.
    """
    stored = store(entries.distinct())
    required_blocks = math.ceil(
        stored.n_bytes * _INDEX_OVERHEAD_FACTOR / max(get_broadcast_limit(df), 1)
    )
    n_blocks = max(1, min(required_blocks, stored.n_rows))
    block_id = pmod(xxhash64(*entries.columns), lit(n_blocks))
    search_exprs = (
        search(stored.frame.where(block_id == n).toArrow()) for n in range(n_blocks)
    )
    if n_blocks == 1:
        result = df.withColumn("found", next(search_exprs))
    else:
        keyed_df = df.withColumn("key", key)
        result = lookup_join_wide_rows(
            keyed_df, _run_searches(keyed_df, search_exprs, merge), ["key"], "left"
        ).drop("key")
    stored.discard()
    return result


def _run_searches(
    keyed_df: DataFrame, search_exprs: Iterable[Column], merge: Callable[[str], Column]
) -> MaterializedTable:
    """Run each search and return merged ``(key, found)`` rows for keys with at least one match."""
    spark = keyed_df.sparkSession
    scratch_dir = create_scratch_folder(spark)
    for search_expr in search_exprs:
        # Drop nulls with explode, since filtering the result would make Spark run the search twice.
        matches = keyed_df.select(
            "key", explode(array_compact(array(search_expr))).alias("found")
        )
        deduplicated = matches.groupBy("key").agg(first("found").alias("found"))
        deduplicated.write.mode("append").parquet(scratch_dir)
    all_matches = spark.read.schema(deduplicated.schema).parquet(scratch_dir)
    merged = store(all_matches.groupBy("key").agg(merge("found").alias("found")))
    remove_own_folder(spark, scratch_dir)
    return merged
