"""Jobs that match the filter list in Spark: lookups, price trends and a shopping list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    lower,
    when,
)

from tillroll.functions.amounts import is_positive, total_spend
from tillroll.functions.columns import sum_or_zero
from tillroll.functions.dates import truncate_to_month
from tillroll.functions.text import all_non_empty, all_not_null, normalize_unit
from tillroll.operators.filters import (
    Filters,
    filter_list,
    keep_matching,
    match_filters,
    register_lookup_views,
)
from tillroll.operators.lines import flatten_receipts
from tillroll.operators.ordered import top_per_group
from tillroll.sources.bronze import read_receipts
from tillroll.sources.landing import unpack
from tillroll.sources.tables import read_tables


def lookup_in_folder(spark: SparkSession, folder: str, filters: Filters) -> DataFrame:
    """Return the matching raw lines in a Bronze folder, one row per line and matching filter.

    Also registers the lines and filters as the session views ``PURCHASES`` and ``FILTERS`` for
    ad hoc SQL queries.
    """
    lines = flatten_receipts(read_receipts(spark, folder))
    patterns = filter_list(spark, filters).select("item", "loja")
    register_lookup_views(lines, patterns)
    return match_filters(lines, patterns)


def count_filter_hits(purchases: DataFrame, filters: Filters) -> DataFrame:
    """Count the matched lines, exclusively matched lines and distinct stores for each filter."""
    filters = filter_list(purchases.sparkSession, filters)
    matches = match_filters(purchases.groupBy("ds_item", "store").count(), filters)
    # Lines are pre-aggregated, so each window partition has at most one row per filter.
    is_exclusive = count("*").over(Window.partitionBy("ds_item", "store")) == 1
    aggregates = {
        "n_matched": F.sum("count"),
        "n_matched_alone": sum_or_zero(when(col("is_alone"), col("count"))),
        "n_stores": count_distinct("store"),
    }
    by_filter = matches.withColumn("is_alone", is_exclusive).groupBy("filter_id")
    hit_counts = by_filter.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return filters.join(hit_counts, "filter_id", "left").fillna(0, list(aggregates))


def aggregate_monthly_filter_prices(
    purchases: DataFrame, filters: Filters
) -> DataFrame:
    """Compute the minimum, mean and maximum unit price per filter, month and unit."""
    valid_lines = purchases.where(all_not_null("purchased_at") & is_positive("vl_unit"))
    month = truncate_to_month("purchased_at").alias("purchase_month")
    unit = normalize_unit("un").alias("unit")
    return (
        match_filters(valid_lines, filters)
        .groupBy("filter_id", month, unit)
        .agg(
            count("*").alias("n_lines"),
            F.min("vl_unit").alias("min_price"),
            avg("vl_unit").alias("mean_price"),
            F.max("vl_unit").alias("max_price"),
        )
    )


def rank_stores_for_list(
    purchases: DataFrame, shopping_list: DataFrame, n_stores: int = 10
) -> DataFrame:
    """Return each month's top stores, ranked by most ``item`` patterns matched, then lowest cost.

    A store's cost is the sum of its minimum price that month for each matched pattern.
    """
    patterns = (
        shopping_list.where(all_non_empty("item"))
        .select(lower("item").alias("item"))
        .distinct()
    )
    valid_lines = purchases.where(
        all_not_null("store", "purchased_at") & is_positive("vl_unit")
    )
    min_prices = (
        match_filters(valid_lines, patterns.withColumn("loja", lit("")))
        .groupBy(
            truncate_to_month("purchased_at").alias("purchase_month"), "store", "item"
        )
        .agg(F.min("vl_unit").alias("price"))
    )
    store_totals = min_prices.groupBy("purchase_month", "store").agg(
        count("*").alias("n_found"), total_spend("price").alias("cost")
    )
    top_stores = top_per_group(
        store_totals, ["purchase_month"], [desc("n_found"), "cost", "store"], n_stores
    )
    return top_stores.select("purchase_month", "store", "place", "n_found", "cost")


def bronze_filter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items in the receipt files that match the filter list, with the matching filter."""
    files, filters = read_tables(spark, data_dir, "receipt_files", "item_filters")
    return lookup_in_folder(spark, unpack(files), filters)


def purchases_on_filter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase that matches any filter exactly once, without using a database."""
    return keep_matching(*read_tables(spark, data_dir, "purchases", "item_filters"))


def filter_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts per filter to identify unused and redundant filters."""
    return count_filter_hits(*read_tables(spark, data_dir, "purchases", "item_filters"))


def filter_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly price trends for the items on the filter list."""
    return aggregate_monthly_filter_prices(
        *read_tables(spark, data_dir, "purchases", "item_filters")
    )


def shopping_list_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores per month for buying the items on the filter list."""
    return rank_stores_for_list(
        *read_tables(spark, data_dir, "purchases", "item_filters")
    )
