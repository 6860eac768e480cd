"""Skew-tolerant window operations: running totals, previous values and top-k per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tillroll.functions.columns import ColumnOrName
from tillroll.operators.skew import find_hot_keys
from tillroll.sources.scratch import materialize

NamedColumns = Mapping[str, Column]


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("place", row_number).where(col("place") <= k)


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    running: NamedColumns | None = None,
    totals: NamedColumns | None = None,
    previous: NamedColumns | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order`` ascending.

    * ``running``: the cumulative sum, including the current row;
    * ``totals``: the sum over the whole group;
    * ``previous``: the last non-null value before the current row.

    Summed values must not be null, and ties in ``order`` are broken arbitrarily. If ``keys`` is
    empty, the whole table is one group. The input is scanned more than once, so it should be
    materialized or cheap to recompute.

    A standard window processes each group in one task and is used when there are no hot keys.
    Skewed groups are split into contiguous chunks that are processed in parallel.
    """
    measures = _WindowMeasures(running or {}, totals or {}, previous or {})
    if not keys:
        return _add_window_columns_chunked(df, keys, order, measures)

    window_columns = measures.over(Window.partitionBy(*keys).orderBy(*order))
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys.pieces:
        return df.withColumns(window_columns)
    hot_result = _add_window_columns_chunked(
        df.where(hot_keys.is_hot), keys, order, measures
    )
    return (
        df.where(~hot_keys.is_hot).withColumns(window_columns).unionByName(hot_result)
    )


class _WindowMeasures(NamedTuple):
    running: NamedColumns
    totals: NamedColumns
    previous: NamedColumns

    def over(self, window: WindowSpec) -> dict[str, Column]:
        """Return a window expression for each measure."""
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            **{
                name: F.sum(value).over(running_window)
                for name, value in self.running.items()
            },
            **{
                name: F.sum(value).over(_unbounded_frame(window))
                for name, value in self.totals.items()
            },
            **{
                name: _previous_non_null(value, window)
                for name, value in self.previous.items()
            },
        }

    def of_piece(self, order: Sequence[str]) -> list[Column]:
        """Return the per-chunk partial aggregate for each measure."""
        sums = (
            F.sum(value).alias(name)
            for name, value in {**self.running, **self.totals}.items()
        )
        last_values = (
            max_by(value, when(value.isNotNull(), struct(*order))).alias(name)
            for name, value in self.previous.items()
        )
        return [*sums, *last_values]

    def of_other_pieces(self, window: WindowSpec) -> Column:
        """Build a struct of cross-chunk values from the ``of_piece`` partial aggregates."""
        return struct(
            *(
                F.sum(name).over(_preceding_rows_frame(window)).alias(name)
                for name in self.running
            ),
            *(
                F.sum(name).over(_unbounded_frame(window)).alias(name)
                for name in self.totals
            ),
            *(_previous_non_null(name, window).alias(name) for name in self.previous),
        )

    def completed(self, carry: Column) -> dict[str, Column]:
        """Merge chunk-local measures with the cross-chunk values from ``of_other_pieces``."""
        return {
            **{
                name: col(name) + coalesce(carry[name], lit(0)) for name in self.running
            },
            **{name: coalesce(carry[name], name) for name in self.totals},
            **{name: coalesce(name, carry[name]) for name in self.previous},
        }


def _add_window_columns_chunked(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], measures: _WindowMeasures
) -> DataFrame:
    # Break ties by input partition ID so that even exact duplicates are split across chunks. Range
    # boundaries are sampled, so materialize the chunks before reading them twice.
    partitioned = df.withColumn("_piece", spark_partition_id())
    partitioned = partitioned.repartitionByRange(*keys, *order, "_piece")
    chunks = materialize(partitioned.withColumn("_piece", spark_partition_id()))
    chunks = chunks.withColumn(
        "_group", struct(isnotnull("_piece").alias("_all"), *keys)
    )

    cross_chunk_window = Window.partitionBy("_group").orderBy("_piece")
    summary = chunks.groupBy("_group", "_piece").agg(*measures.of_piece(order))
    summary = summary.select(
        "_group",
        "_piece",
        measures.of_other_pieces(cross_chunk_window).alias("_others"),
        count("*").over(_unbounded_frame(cross_chunk_window)).alias("_n_pieces"),
    )
    # Only a chunk's first and last groups can span chunks: at most two broadcast rows per task.
    carry = broadcast(summary.where(col("_n_pieces") > 1))

    chunk_window = Window.partitionBy("_group", "_piece").orderBy(*order)
    joined = chunks.withColumns(measures.over(chunk_window)).join(
        carry, ["_group", "_piece"], "left"
    )
    final_columns = measures.completed(col("_others"))
    return joined.withColumns(final_columns).select(*df.columns, *final_columns)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _previous_non_null(value: ColumnOrName, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(_preceding_rows_frame(window))
