"""Price comparison across stores and pack sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    inline,
    lit,
    log,
    struct,
    when,
)

from tillroll.functions.amounts import is_positive
from tillroll.functions.text import (
    all_non_empty,
    is_barcode,
    pack_size,
    all_not_null,
    normalize_unit,
)
from tillroll.operators.effects import fit_member_effects
from tillroll.operators.lines import STORE_PRODUCT_KEYS
from tillroll.sources.tables import read_table


def find_cheapest_offers(purchases: DataFrame) -> DataFrame:
    """Return the latest price range and cheapest store for each barcode sold in multiple stores."""
    sort_key = struct("purchased_at", (-col("vl_unit")).alias("negated"))
    latest_prices = (
        _filter_valid_barcode_prices(purchases)
        .where(all_not_null("purchased_at"))
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(F.max(sort_key).alias("latest"))
        .select(
            *STORE_PRODUCT_KEYS,
            (-col("latest.negated")).alias("price"),
            "latest.purchased_at",
        )
    )
    barcode_stats = latest_prices.groupBy("cd_item").agg(
        count("*").alias("n_stores"),
        F.min(struct("price", "store", "purchased_at")).alias("best"),
        F.max("price").alias("max_price"),
    )
    return barcode_stats.where(col("n_stores") > 1).select(
        "cd_item",
        "n_stores",
        col("best.store").alias("cheapest_store"),
        col("best.purchased_at").alias("seen_at"),
        col("best.price").alias("min_price"),
        "max_price",
    )


def compute_standard_unit_prices(purchases: DataFrame) -> DataFrame:
    """Compute each description's price per kilogram or litre from its unit, or else its pack size.

    Prices are pre-aggregated, so the pack size is parsed once per description rather than per line.
    """
    totals = (
        purchases.where(all_not_null("ds_item") & is_positive("vl_unit"))
        .groupBy("ds_item", "un")
        .agg(
            count("*").alias("n"),
            F.min("vl_unit").alias("low"),
            F.sum("vl_unit").alias("sum"),
        )
    )
    one_kg = struct(lit(1.0).alias("size"), lit("kg").alias("base_unit"))
    pack = when(normalize_unit("un") == "KG", one_kg).otherwise(pack_size("ds_item"))
    with_size = totals.select("*", inline(array(pack))).where(col("size") > 0)
    return with_size.groupBy("ds_item", "base_unit").agg(
        F.sum("n").alias("n_lines"),
        F.min(col("low") / col("size")).alias("min_price"),
        (F.sum(col("sum") / col("size")) / F.sum("n")).alias("mean_price"),
    )


def estimate_price_levels(purchases: DataFrame) -> DataFrame:
    """Estimate each store's relative price level, where 1.05 is 5% above comparable stores.

    Log prices are fitted as a store effect plus a barcode effect to control for differences in
    product mix between stores.
    """
    observations = (
        _filter_valid_barcode_prices(purchases)
        .groupBy(col("store").alias("member"), col("cd_item").alias("link"))
        .agg(avg(log("vl_unit")).alias("value"))
    )
    return fit_member_effects(observations).select(
        col("member").alias("store"),
        col("n_links").alias("n_products"),
        exp("effect").alias("price_level"),
    )


def cheapest_store_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the store with the lowest current price for each barcode."""
    return find_cheapest_offers(read_table(spark, data_dir, "purchases"))


def price_per_standard_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices per kilogram or litre for comparison across pack sizes."""
    return compute_standard_unit_prices(read_table(spark, data_dir, "purchases"))


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's price level, adjusted for product mix."""
    return estimate_price_levels(read_table(spark, data_dir, "purchases"))


def _filter_valid_barcode_prices(purchases: DataFrame) -> DataFrame:
    return purchases.where(
        all_non_empty("store") & is_positive("vl_unit") & is_barcode("cd_item")
    )
