"""Batch evaluation of saved searches against all purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, when

from tillroll.functions.amounts import is_positive
from tillroll.functions.columns import sum_or_zero
from tillroll.functions.text import all_not_null
from tillroll.operators.skew import repartition_by_keys, lookup_join, aggregate_by_keys
from tillroll.operators.substrings import match_substrings
from tillroll.sources.scratch import MaterializedTable, materialize, store
from tillroll.sources.tables import read_tables


def summarize_searches(purchases: DataFrame, searches: DataFrame) -> DataFrame:
    """Aggregate the purchases that each ``(search_id, item, loja)`` matches by literal substring.

    Both tables grow, so this avoids a cross join. Lines are pre-aggregated by description and store
    in a single scan of ``purchases``. Distinct descriptions and stores are matched separately, and
    each search is joined to the aggregates for its matching stores. Pre-aggregation barely reduces
    the row count, so the number of partitions scales with the number of rows to aggregate.
    """
    pattern_cols = ["item", "loja"]
    normalized = searches.withColumns({name: lower(name) for name in pattern_cols})
    patterns = store(
        normalized.where(all_not_null(*pattern_cols)).select(*pattern_cols).distinct()
    )

    lines = purchases.where(all_not_null("ds_item", "store")).select(
        "ds_item",
        "store",
        lit(1).alias("n_lines"),
        when(is_positive("vl_unit"), col("vl_unit")).alias("min_price"),
        col("purchased_at").alias("last_purchased_at"),
    )
    offer_keys = ["ds_item", "store"]
    join_keys = ["item", "store"]
    offers = materialize(
        aggregate_by_keys(
            materialize(lines),
            offer_keys,
            lambda df: df.groupBy(offer_keys).agg(*_search_aggregates()),
        )
    )

    def find_matches(text_col: str, pattern_col: str) -> MaterializedTable:
        value_counts = offers.groupBy(text_col).count()
        matched = match_substrings(
            value_counts, lower(text_col), patterns.frame.select(pattern_col)
        )
        return store(matched, n_offers=sum_or_zero("count"))

    item_matches = find_matches("ds_item", "item")
    store_matches = find_matches("store", "loja")
    search_stores = store(
        lookup_join(store_matches.frame.drop("count"), patterns, ["loja"])
    )
    n_rows = max(item_matches.metrics["n_offers"], search_stores.n_rows)
    with_items = lookup_join(
        offers, item_matches.select("ds_item", "item"), ["ds_item"]
    )
    store_stats = (
        repartition_by_keys(with_items, join_keys, n_rows)
        .groupBy(join_keys)
        .agg(*_search_aggregates())
    )
    search_stats = (
        repartition_by_keys(search_stores.frame, join_keys, n_rows)
        .join(store_stats.hint("merge"), join_keys)
        .groupBy(*pattern_cols)
        .agg(count("*").alias("n_stores"), *_search_aggregates())
    )
    summary = lookup_join(normalized, search_stats, pattern_cols, "left").fillna(
        {"n_lines": 0, "n_stores": 0}
    )
    return summary.select(
        "search_id", "n_lines", "n_stores", "min_price", "last_purchased_at"
    )


def saved_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count, store count, minimum price and last purchase time per saved search."""
    return summarize_searches(
        *read_tables(spark, data_dir, "purchases", "saved_searches")
    )


def _search_aggregates() -> list[Column]:
    return [
        F.sum("n_lines").alias("n_lines"),
        F.min("min_price").alias("min_price"),
        F.max("last_purchased_at").alias("last_purchased_at"),
    ]
