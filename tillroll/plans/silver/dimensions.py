"""Silver dimension tables for store branches and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, struct, when

from tillroll.functions.dates import purchase_time
from tillroll.functions.fiscal import normalize_cnpj
from tillroll.functions.text import all_non_empty, all_not_null
from tillroll.operators.lines import STORE_PRODUCT_KEYS
from tillroll.operators.skew import aggregate_by_keys
from tillroll.operators.versions import arrival_sort_key
from tillroll.sources.datasets import publish
from tillroll.sources.tables import read_table


def build_branch_dimension(receipts: DataFrame) -> DataFrame:
    """Return one row per CNPJ (tax ID) with the latest non-empty value of each header field."""

    def latest_non_empty(name: str) -> Column:
        return max_by(name, when(all_non_empty(name), arrival_sort_key())).alias(name)

    headers = receipts.withColumns(
        {"cnpj": normalize_cnpj("cnpj"), "purchased_at": purchase_time("purchase_date")}
    )
    return (
        headers.where(all_not_null("cnpj"))
        .groupBy("cnpj")
        .agg(
            *map(latest_non_empty, ("store", "store_state_code", "store_address")),
            count("*").alias("n_deliveries"),
            F.min("purchased_at").alias("first_purchased_at"),
            F.max("purchased_at").alias("last_purchased_at"),
        )
    )


def products(purchases: DataFrame) -> DataFrame:
    """Return one row per store and product code with its most frequent description and unit."""
    lines = purchases.where(all_non_empty(*STORE_PRODUCT_KEYS))
    return aggregate_by_keys(lines, STORE_PRODUCT_KEYS, _aggregate_product_modes)


def _aggregate_product_modes(lines: DataFrame) -> DataFrame:
    """Aggregate lines for ``products``, with no shuffle if already partitioned by product.

    Descriptions and units are counted in one pass. Rows counting one column have null in the other,
    so each mode uses only its own counts. Grouping sets would be equivalent but add a shuffle.
    """

    def most_frequent(name: str) -> Column:
        sort_key = struct((-col("n")).alias("rarity"), name)
        return F.min(when(all_not_null(name), sort_key))[name].alias(name)

    is_unit = col("is_unit_tally")
    masked_columns = {
        "ds_item": when(~is_unit, col("ds_item")),
        "un": when(is_unit, col("un")),
    }
    value_counts = (
        lines.withColumn("is_unit_tally", explode(lit([False, True])))
        .withColumns(masked_columns)
        .groupBy(*STORE_PRODUCT_KEYS, "is_unit_tally", *masked_columns)
        .agg(
            count("*").alias("n"),
            F.min("purchased_at").alias("first"),
            F.max("purchased_at").alias("last"),
        )
    )
    return value_counts.groupBy(*STORE_PRODUCT_KEYS).agg(
        most_frequent("ds_item"),
        most_frequent("un"),
        count("ds_item").alias("n_descriptions"),
        F.sum(when(is_unit, col("n"))).alias("n_lines"),
        F.min("first").alias("first_purchased_at"),
        F.max("last").alias("last_purchased_at"),
    )


def silver_store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store branches with their current name, state and address."""
    return publish(
        build_branch_dimension(read_table(spark, data_dir, "receipts")),
        "silver/branches",
    )


def silver_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each store's products with their most frequent description and unit."""
    return publish(
        products(read_table(spark, data_dir, "purchases")), "silver/products"
    )
