"""Spend by food type: per month, per store and per receipt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, lag, mode, when

from tillroll.functions.amounts import units_to_amount, to_money_units, total_spend
from tillroll.functions.columns import sum_or_zero
from tillroll.functions.dates import truncate_to_month
from tillroll.functions.text import all_not_null
from tillroll.functions.vocabulary import FOOD_TYPES
from tillroll.operators.classify import classify, with_food_type
from tillroll.operators.lines import clean_lines
from tillroll.sources.datasets import publish
from tillroll.sources.splits import repartition_small_scan
from tillroll.sources.tables import read_tables


def aggregate_spend_by_month(purchases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute monthly line count, line share, spend and month-over-month change per food type."""
    month = truncate_to_month("purchased_at").alias("purchase_month")
    lines = purchases.where(all_not_null("purchased_at")).select(
        month, "ds_item", "vl_total"
    )
    totals = (
        with_food_type(lines, keywords)
        .groupBy("purchase_month", "food_type")
        .agg(count("*").alias("n_lines"), total_spend("vl_total").alias("spend"))
    )
    window = Window.partitionBy("food_type").orderBy("purchase_month")
    is_consecutive = lag("purchase_month").over(window) == add_months(
        "purchase_month", -1
    )
    change = F.round(col("spend") - lag("spend").over(window), 2)
    share = col("n_lines") / F.sum("n_lines").over(Window.partitionBy("purchase_month"))
    return totals.withColumns(
        {"line_share": share, "spend_change": when(is_consecutive, change)}
    )


def aggregate_spend_by_store(purchases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Pivot spend to one row per store, with columns for the nine food types and a total."""
    lines = purchases.where(all_not_null("store")).select(
        "store", "ds_item", "vl_total"
    )
    classified = with_food_type(lines, keywords).withColumn(
        "units", to_money_units("vl_total")
    )
    columns = (
        _sum_spend_if(col("food_type") == food_type).alias(
            food_type.lower().replace("-", "_")
        )
        for food_type in FOOD_TYPES
    )
    return classified.groupBy("store").agg(
        *columns, units_to_amount(F.sum("units")).alias("total")
    )


def aggregate_spend_by_receipt(receipts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute each delivery's line count, total spend, food spend and most frequent food type."""
    lines = clean_lines(
        receipts, "receipt_id", "line_no", "ds_item", "vl_total", keep_empty=True
    )
    is_line_item = col("line_no") > 0
    return (
        classify(lines, keywords)
        .withColumn("units", to_money_units("vl_total"))
        .groupBy("receipt_id")
        .agg(
            count_if(is_line_item).alias("n_lines"),
            units_to_amount(F.sum("units")).alias("spend"),
            _sum_spend_if(col("is_food") == "Yes").alias("food_spend"),
            mode(when(is_line_item, col("food_type")), deterministic=True).alias(
                "main_type"
            ),
        )
    )


def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly spend per food type with its month-over-month change."""
    report = aggregate_spend_by_month(
        *read_tables(spark, data_dir, "purchases", "food_keywords")
    )
    return publish(report, "gold/monthly_category_spend")


def store_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a wide table of spend with stores as rows and food types as columns."""
    report = aggregate_spend_by_store(
        *read_tables(spark, data_dir, "purchases", "food_keywords")
    )
    return publish(report, "gold/store_category_matrix")


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each receipt's total spend, food spend and most frequent food type."""
    receipts, keywords = read_tables(spark, data_dir, "receipts", "food_keywords")
    return aggregate_spend_by_receipt(
        repartition_small_scan(receipts, "receipt_id"), keywords
    )


def _sum_spend_if(condition: Column) -> Column:
    return units_to_amount(sum_or_zero(when(condition, col("units"))))
