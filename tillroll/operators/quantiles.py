"""Exact medians and percentiles per group, without holding any group in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillroll.operators.ordered import add_window_columns
from tillroll.sources.scratch import materialize


def rank_and_group_histogram(
    histogram: DataFrame, keys: Sequence[str], order: Sequence[str], weight_col: str
) -> GroupedData:
    """Rank and group a histogram by ``keys`` for ``median``, ``percentile`` and other aggregates.

    The histogram must have one row per combination of ``keys`` and ``order``. The first ``order``
    column is the measured value, and ``weight_col`` holds its frequency. Equal values are therefore
    pre-aggregated before any shuffle, and groups that are still large are ranked in chunks.
    """
    count = col(weight_col)
    ranked = add_window_columns(
        materialize(histogram),
        keys,
        order,
        running={"_last_rank": count},
        totals={"_size": count},
    )
    return ranked.groupBy(*keys)


def percentile(value_col: str, pct: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative percentage reaches ``pct``."""
    return F.min(when(col("_last_rank") * 100 >= col("_size") * pct, col(value_col)))


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values if the count is even."""
    upper_median = F.min(when(col("_last_rank") * 2 > col("_size"), col(value_col)))
    return percentile(value_col, 50) / 2 + upper_median / 2
