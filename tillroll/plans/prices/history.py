"""Price and purchase history for each store product.

These jobs first aggregate lines to one row per product and day. This bounds each window partition
by the number of calendar days, regardless of how often a product is purchased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    get,
    lag,
    lead,
    log,
    regr_slope,
    row_number,
    shiftright,
    size,
    sort_array,
    unix_date,
    zip_with,
)

from tillroll.functions.amounts import is_positive
from tillroll.functions.dates import truncate_to_day
from tillroll.functions.text import all_non_empty, all_not_null
from tillroll.operators.lines import PRODUCT_STORE_KEYS, STORE_PRODUCT_KEYS
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table


def get_daily_min_prices(purchases: DataFrame) -> DataFrame:
    """Return each product's minimum valid unit price per day as ``(store, cd_item, day, price)``."""
    is_valid = (
        all_non_empty(*STORE_PRODUCT_KEYS)
        & all_not_null("purchased_at")
        & is_positive("vl_unit")
    )
    return (
        purchases.where(is_valid)
        .groupBy(*STORE_PRODUCT_KEYS, truncate_to_day("purchased_at").alias("day"))
        .agg(F.min("vl_unit").alias("price"))
    )


def build_price_periods(purchases: DataFrame) -> DataFrame:
    """Collapse runs of observed days at one price into periods, each valid until the next starts."""
    product_window = Window.partitionBy(*PRODUCT_STORE_KEYS)
    day_window = product_window.orderBy("day")
    daily_prices = get_daily_min_prices(purchases).select(
        "*",
        lag("price").over(day_window).alias("price_before"),
        row_number().over(day_window).alias("day_no"),
        count("*").over(product_window).alias("all_days"),
    )
    period_starts = daily_prices.where(~col("price").eqNullSafe(col("price_before")))
    next_start = coalesce(lead("day_no").over(day_window), col("all_days") + 1)
    return period_starts.select(
        *STORE_PRODUCT_KEYS,
        col("day").alias("valid_from"),
        lead("day").over(day_window).alias("valid_to"),
        "price",
        (next_start - col("day_no")).alias("n_days"),
    )


def fit_price_trends(
    purchases: DataFrame, min_days: int = 5, min_span: int = 90
) -> DataFrame:
    """Estimate each product's yearly growth factor by linear regression on its daily log prices.

    Products need at least ``min_days`` observed days spanning at least ``min_span`` days.
    """
    x, y = unix_date("day"), log("price")
    trends = (
        get_daily_min_prices(purchases)
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(
            count("*").alias("n_days"),
            (F.max(x) - F.min(x)).alias("span"),
            regr_slope(y, x).alias("slope"),
            avg(y).alias("mean"),
            (F.max(x) - avg(x)).alias("days_to_last"),
        )
    )
    return trends.where((col("n_days") >= min_days) & (col("span") >= min_span)).select(
        *STORE_PRODUCT_KEYS,
        "n_days",
        exp(365 * col("slope")).alias("yearly_factor"),
        exp(col("mean") + col("slope") * col("days_to_last")).alias("fitted_price"),
    )


def compute_purchase_intervals(purchases: DataFrame) -> DataFrame:
    """Compute the median and maximum interval between each product's purchase dates.

    ``days_since_last`` is relative to the store's latest sale date across all products.
    """
    purchase_days = purchases.where(
        all_non_empty(*STORE_PRODUCT_KEYS) & all_not_null("purchased_at")
    ).select(
        *STORE_PRODUCT_KEYS, unix_date(truncate_to_day("purchased_at")).alias("day")
    )
    days_by_product = purchase_days.groupBy(*PRODUCT_STORE_KEYS).agg(
        sort_array(collect_set("day")).alias("days")
    )
    n_gaps = size("days") - 1
    gaps = zip_with(
        F.slice("days", 1, n_gaps),
        F.slice("days", 2, n_gaps),
        lambda start, end: end - start,
    )
    middle_gaps = (
        get("gaps", shiftright(position, 1)) for position in (n_gaps - 1, n_gaps)
    )
    product_stats = materialize(
        days_by_product.withColumn("gaps", sort_array(gaps)).select(
            *STORE_PRODUCT_KEYS,
            size("days").cast("bigint").alias("n_days"),
            (sum(middle_gaps) / 2).alias("median_gap"),
            array_max("gaps").alias("max_gap"),
            array_max("days").alias("last_day"),
        )
    )
    store_last_days = product_stats.groupBy("store").agg(
        F.max("last_day").alias("store_last_day")
    )
    repurchased = lookup_join(
        product_stats.where(col("n_days") > 1), store_last_days, ["store"]
    )
    days_since_last = col("store_last_day") - col("last_day")
    return repurchased.withColumn("days_since_last", days_since_last).drop(
        "last_day", "store_last_day"
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store product's price history as periods of constant price."""
    return build_price_periods(read_table(spark, data_dir, "purchases"))


def product_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly price growth for each regularly purchased store product."""
    return fit_price_trends(read_table(spark, data_dir, "purchases"))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repurchase intervals and days since the last purchase for each store product."""
    return compute_purchase_intervals(read_table(spark, data_dir, "purchases"))
