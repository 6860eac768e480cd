"""Item associations and frequent itemset mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, size

from tillroll.functions.text import all_non_empty, all_not_null
from tillroll.operators.classify import with_best_keyword
from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.operators.lines import BASKET_KEYS
from tillroll.operators.pairs import find_frequent_pairs
from tillroll.operators.skew import aggregate_by_keys
from tillroll.sources.scratch import materialize, store
from tillroll.sources.tables import read_table, read_tables


def get_basket_lines(purchases: DataFrame) -> DataFrame:
    """Return ``(store, purchased_at, item)`` for lines with basket keys and a description."""
    valid_lines = purchases.where(all_not_null(*BASKET_KEYS) & all_non_empty("ds_item"))
    return valid_lines.select(*BASKET_KEYS, col("ds_item").alias("item"))


def get_distinct_basket_items(purchases: DataFrame) -> DataFrame:
    """Return one ``(store, purchased_at, item)`` row per basket and distinct description."""
    return aggregate_by_keys(
        get_basket_lines(purchases), BASKET_KEYS, lambda df: df.distinct()
    )


def compute_item_associations(purchases: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for item pairs found in at least ``min_baskets`` baskets."""
    pairs = find_frequent_pairs(
        materialize(get_distinct_basket_items(purchases)), BASKET_KEYS, min_baskets
    )
    confidence = col("n_both") / col("n_a")
    lift = confidence * col("n_baskets") / col("n_b")
    return pairs.withColumns({"confidence": confidence, "lift": lift}).drop("n_baskets")


def frequent_goods(
    purchases: DataFrame,
    keywords: DataFrame,
    min_baskets: int = 10,
    min_percent: int = 1,
) -> DataFrame:
    """Find itemsets that occur in at least ``min_baskets`` and ``min_percent`` percent of baskets.

    Each line is mapped to its best-matching keyword, so even the largest basket is reduced to at
    most one entry per keyword.
    """
    lines = purchases.where(all_not_null(*BASKET_KEYS)).select(*BASKET_KEYS, "ds_item")
    by_basket = with_best_keyword(lines, keywords, ["keyword"]).groupBy(*BASKET_KEYS)
    baskets = store(
        by_basket.agg(collect_set("keyword").alias("items")).select("items")
    )
    min_support_count = max(min_baskets, -(-baskets.n_rows * min_percent // 100))
    return find_frequent_itemsets(baskets, min_support_count).select(
        array_join("items", "|").alias("goods"),
        size("items").alias("n_goods"),
        "n_baskets",
        (col("n_baskets") / baskets.n_rows).alias("support"),
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that are frequently bought together, with confidence and lift."""
    return compute_item_associations(read_table(spark, data_dir, "purchases"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of any size, with items identified by food keyword."""
    return frequent_goods(*read_tables(spark, data_dir, "purchases", "food_keywords"))
