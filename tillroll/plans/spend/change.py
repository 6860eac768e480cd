"""Year-over-year spend decomposition by food type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, try_divide, when, year

from tillroll.functions.amounts import is_positive
from tillroll.functions.dates import truncate_to_month
from tillroll.functions.text import all_not_null
from tillroll.operators.classify import with_food_type
from tillroll.operators.lines import PRODUCT_STORE_KEYS
from tillroll.sources.tables import read_tables


def decompose_yoy_spend(purchases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Decompose monthly year-over-year spend ratios into quantity, price and assortment factors.

    Quantity and price are measured on products bought in both months: quantity at prior-year prices
    (Laspeyres), then price at current quantities (Paasche). Assortment is the residual.
    """
    product_keys = [*PRODUCT_STORE_KEYS, "ds_item"]
    is_valid = (
        all_not_null(*product_keys, "purchased_at")
        & is_positive("qtde")
        & is_positive("vl_total")
    )
    monthly_totals = (
        purchases.where(is_valid)
        .groupBy(
            *product_keys, truncate_to_month("purchased_at").alias("purchase_month")
        )
        .agg(F.sum("qtde").alias("quantity"), F.sum("vl_total").alias("spend"))
    )
    product_yoy = _with_previous_year(monthly_totals, product_keys, "quantity", "spend")
    previous_price = col("previous_spend") / col("previous_quantity")
    category_totals = (
        with_food_type(product_yoy, keywords)
        .groupBy("food_type", "purchase_month")
        .agg(
            F.sum("spend").alias("spend"),
            F.sum("previous_spend").alias("as_before"),
            F.sum(col("quantity") * previous_price).alias("at_old_prices"),
            F.sum(when(all_not_null("previous_spend"), col("spend"))).alias("as_now"),
        )
    )
    category_yoy = _with_previous_year(category_totals, ["food_type"], "spend").where(
        all_not_null("as_before")
    )
    like_for_like_ratio = col("as_now") / col("as_before")
    factors = {
        "quantity_factor": col("at_old_prices") / col("as_before"),
        "price_factor": try_divide("as_now", "at_old_prices"),
        "assortment_factor": try_divide(
            col("spend") / col("previous_spend"), like_for_like_ratio
        ),
    }
    return category_yoy.withColumns(factors).drop(
        "as_before", "at_old_prices", "as_now"
    )


def spend_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each food type's year-over-year spend change by price, quantity and assortment."""
    return decompose_yoy_spend(
        *read_tables(spark, data_dir, "purchases", "food_keywords")
    )


def _with_previous_year(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    month_index = 12 * year("purchase_month") + month("purchase_month")
    window = Window.partitionBy(*keys).orderBy(month_index).rangeBetween(-12, -12)
    return df.withColumns(
        {f"previous_{name}": F.max(name).over(window) for name in columns}
    )
