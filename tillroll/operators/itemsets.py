"""Frequent itemset mining, optimized for a small number of distinct items."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sort_array

from tillroll.operators.blocks import coalesce_batches
from tillroll.operators.skew import collect_if_small
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import MaterializedTable, materialize

BASKETS_PER_BLOCK = 200_000
MAX_ITEMS = 1_000


def find_frequent_itemsets(baskets: MaterializedTable, min_baskets: int) -> DataFrame:
    """Return ``(items, n_baskets)`` for each sorted itemset in at least ``min_baskets`` baskets.

    ``baskets`` must have an ``items`` array of distinct strings. Itemsets grow by one item per
    pass. Each task counts candidates locally using per-item basket bitmaps, and only the counts
    are shuffled (count distribution; Agrawal and Shafer, 1996), so popular items cause no skew.
    Falls back to Spark's FP-growth if there are too many itemsets or items to send to the tasks.
    """
    counts = baskets.frame.select(explode("items").alias("item")).select(
        array("item").alias("items"), lit(1).alias("n")
    )
    levels: list[DataFrame] = []
    while True:
        totals = counts.groupBy("items").agg(F.sum("n").alias("n_baskets"))
        levels.append(materialize(totals.where(col("n_baskets") >= min_baskets)))
        collected = collect_if_small(levels[-1])
        if (
            collected is None
            or len(pc.unique(pc.list_flatten(collected["items"]))) > MAX_ITEMS
        ):
            return _run_fp_growth(baskets, min_baskets)
        prefix_groups = _group_by_prefix(collected["items"].to_pylist())
        if not prefix_groups:
            return reduce(DataFrame.union, levels)
        count_candidates = partial(_count_candidates, prefix_groups)
        counts = baskets.frame.mapInArrow(
            count_candidates, "items array<string>, n bigint"
        )


def _group_by_prefix(itemsets: list[list[str]]) -> list[tuple[list[str], list[str]]]:
    """Group itemsets that differ only in their last item into ``(prefix, suffixes)`` tuples.

    An itemset at the next level can be frequent only if it is a prefix plus two of its suffixes.
    """
    by_prefix = groupby(sorted(itemsets), key=lambda items: items[:-1])
    prefix_groups = (
        (prefix, [items[-1] for items in group]) for prefix, group in by_prefix
    )
    return [
        (prefix, suffixes) for prefix, suffixes in prefix_groups if len(suffixes) > 1
    ]


def _count_candidates(
    families: list[tuple[list[str], list[str]]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = sorted(
        {item for prefix, suffixes in families for item in prefix + suffixes}
    )
    for block in coalesce_batches(batches, BASKETS_PER_BLOCK):
        bitmaps = dict(
            zip(items, _build_basket_bitmaps(block["items"].combine_chunks(), items))
        )
        candidates, counts = [], []
        for prefix, suffixes in families:
            basket_masks = np.stack([bitmaps[item] for item in suffixes])
            for item in prefix:
                basket_masks &= bitmaps[item]
            for i, item in enumerate(suffixes, start=1):
                candidates += [[*prefix, item, other] for other in suffixes[i:]]
                counts.append(
                    np.bitwise_count(basket_masks[i - 1] & basket_masks[i:]).sum(axis=1)
                )
        yield pa.record_batch(
            {"items": candidates, "n": np.concatenate(counts).astype(np.int64)}
        )


def _build_basket_bitmaps(baskets: pa.ListArray, items: list[str]) -> np.ndarray:
    """Build one row of 64-bit words per item, with a bit set for each basket containing it."""
    rows = pc.index_in(baskets.flatten(), pa.array(items))
    columns = pc.list_parent_indices(baskets).filter(rows.is_valid())
    membership = np.zeros((len(items), -(-len(baskets) // 64) * 64), bool)
    membership[rows.drop_null().to_numpy(), columns.to_numpy()] = True
    return np.packbits(membership, axis=1).view(np.uint64)


def _run_fp_growth(baskets: MaterializedTable, min_baskets: int) -> DataFrame:
    # FPGrowth rounds fractional support up to a count, so subtract 0.5 to get the exact threshold.
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_baskets - 0.5) / max(baskets.n_rows, 1)),
        numPartitions=get_shuffle_partitions(baskets.frame.sparkSession),
    )
    itemsets = fp_growth.fit(baskets.frame).freqItemsets.where(
        col("freq") >= min_baskets
    )
    return itemsets.select(
        sort_array("items").alias("items"), col("freq").alias("n_baskets")
    )
