"""Product rankings and ABC classification by spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from tillroll.functions.amounts import (
    is_finite,
    to_money_units,
    total_spend,
    units_to_cents,
)
from tillroll.functions.text import all_non_empty, all_not_null
from tillroll.operators.lines import STORE_PRODUCT_KEYS
from tillroll.operators.ordered import add_window_columns, top_per_group
from tillroll.sources.scratch import store
from tillroll.sources.tables import read_table


def find_best_sellers(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` item descriptions by spend for each store."""
    totals = (
        purchases.where(all_not_null("store", "ds_item"))
        .groupBy("store", "ds_item")
        .agg(count("*").alias("n_lines"), total_spend("vl_total").alias("spend"))
    )
    top_products = top_per_group(totals, ["store"], [desc("spend"), "ds_item"], top_n)
    return top_products.select("store", "ds_item", "place", "n_lines", "spend")


def assign_abc_classes(
    purchases: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank store products by spend and classify each by the cumulative share ranked above it.

    The ranking is global but does not shuffle the whole table into a single partition.
    """
    sales = purchases.where(
        all_non_empty(*STORE_PRODUCT_KEYS)
        & is_finite("vl_total")
        & (col("vl_total") >= 0.01)
    )
    cents = units_to_cents(F.sum(to_money_units("vl_total")))
    products = store(
        sales.groupBy(*STORE_PRODUCT_KEYS).agg(
            cents.alias("cents"), (-cents).alias("descending")
        ),
        cents=F.sum("cents"),
    )
    ranked = add_window_columns(
        products.frame,
        keys=[],
        order=["descending", *STORE_PRODUCT_KEYS],
        running={"place": lit(1), "cents_so_far": col("cents")},
    )
    total_cents = lit(products.metrics["cents"]).cast("double")

    def is_prior_share_below(percent: int) -> Column:
        prior_cents = col("cents_so_far") - col("cents")
        exact_type = "decimal(30,0)"
        return (
            prior_cents.try_cast(exact_type) * 100
            < total_cents.try_cast(exact_type) * percent
        )

    abc_class = (
        when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
    )
    return ranked.select(
        *STORE_PRODUCT_KEYS,
        "place",
        (col("cents") / 100).alias("spend"),
        (col("cents_so_far") / total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten item descriptions by spend for each store."""
    return find_best_sellers(read_table(spark, data_dir, "purchases"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to separate the highest-spend store products from the long tail."""
    return assign_abc_classes(read_table(spark, data_dir, "purchases"))
