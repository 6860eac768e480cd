"""Monthly price statistics by description and by food type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    exp,
    lag,
    log,
    when,
)

from tillroll.functions.amounts import is_positive
from tillroll.functions.dates import truncate_to_month
from tillroll.functions.text import all_not_null, normalize_unit
from tillroll.operators.classify import with_food_type
from tillroll.operators.lines import PRODUCT_STORE_KEYS
from tillroll.operators.quantiles import median, rank_and_group_histogram
from tillroll.sources.datasets import publish
from tillroll.sources.tables import read_table, read_tables


def compute_price_ranges(purchases: DataFrame) -> DataFrame:
    """Compute the price range, exact median and weighted mean per description, unit and month."""
    keys = ["ds_item", "unit", "purchase_month"]
    is_valid = (
        all_not_null("ds_item", "purchased_at")
        & is_positive("qtde")
        & is_positive("vl_unit")
    )
    lines = purchases.where(is_valid).withColumns(
        {
            "unit": normalize_unit("un"),
            "purchase_month": truncate_to_month("purchased_at"),
        }
    )
    histogram = lines.groupBy(*keys, "vl_unit", "store").agg(
        count("*").alias("n"), F.sum("qtde").alias("quantity")
    )
    return rank_and_group_histogram(histogram, keys, ["vl_unit", "store"], "n").agg(
        F.sum("n").alias("n_lines"),
        count_distinct("store").alias("n_stores"),
        F.min("vl_unit").alias("min_price"),
        median("vl_unit").alias("median_price"),
        F.max("vl_unit").alias("max_price"),
        (F.sum(col("quantity") * col("vl_unit")) / F.sum("quantity")).alias(
            "weighted_price"
        ),
    )


def compute_chained_index(purchases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per food type, with a base of 100.

    Each monthly link is the geometric mean of the price ratios of products also sold in the
    previous month, so changes in product mix are not mistaken for price changes.
    """
    product_keys = [*PRODUCT_STORE_KEYS, "ds_item"]
    monthly_prices = (
        purchases.where(
            all_not_null(*product_keys, "purchased_at") & is_positive("vl_unit")
        )
        .groupBy(
            *product_keys, truncate_to_month("purchased_at").alias("purchase_month")
        )
        .agg(log(avg("vl_unit")).alias("log_price"))
    )
    month_window = Window.partitionBy(*product_keys).orderBy("purchase_month")
    is_consecutive = lag("purchase_month").over(month_window) == add_months(
        "purchase_month", -1
    )
    log_change = when(
        is_consecutive, col("log_price") - lag("log_price").over(month_window)
    )
    changes = monthly_prices.select(
        "ds_item", "purchase_month", log_change.alias("change")
    )
    links = (
        with_food_type(changes.where(all_not_null("change")), keywords)
        .groupBy("food_type", "purchase_month")
        .agg(count("*").alias("n_products"), avg("change").alias("log_link"))
    )
    cumulative_log_link = F.sum("log_link").over(
        Window.partitionBy("food_type").orderBy("purchase_month")
    )
    indexed = links.withColumns(
        {"link": exp("log_link"), "price_index": 100 * exp(cumulative_log_link)}
    )
    return indexed.drop("log_link")


def monthly_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly price statistics for each description across all stores."""
    report = compute_price_ranges(read_table(spark, data_dir, "purchases"))
    return publish(report, "gold/monthly_product_prices")


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inflation for each food type."""
    return compute_chained_index(
        *read_tables(spark, data_dir, "purchases", "food_keywords")
    )
