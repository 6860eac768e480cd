"""Data quality issues from earlier Silver loads: duplicate baskets and corrupted descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.amounts import units_to_amount, to_money_units
from tillroll.functions.text import all_not_null, repaired_text
from tillroll.operators.classify import with_food_type
from tillroll.operators.lines import (
    BASKET_KEYS,
    SILVER_COLUMNS,
    count_lines_by_description,
)
from tillroll.sources.tables import read_table, read_tables


def find_duplicated_baskets(
    purchases: DataFrame, min_distinct_lines: int = 3
) -> DataFrame:
    """Return baskets in which every line is duplicated, with the resulting surplus spend.

    An item can be scanned twice, but if a basket has at least ``min_distinct_lines`` distinct lines
    and all of them repeat, it was loaded more than once. The minimum count across its lines gives
    the number of loads. Smaller baskets could be either case and are flagged ``is_ambiguous``.
    """
    line_counts = (
        purchases.where(all_not_null(*BASKET_KEYS)).groupBy(*SILVER_COLUMNS).count()
    )
    baskets = line_counts.groupBy(*BASKET_KEYS).agg(
        F.min("count").alias("n_loads"),
        F.sum("count").alias("n_lines"),
        count("*").alias("n_different"),
        F.sum(to_money_units("vl_total") * col("count")).alias("units"),
    )
    surplus = col("units") - col("units") / col("n_loads")
    derived_cols = {
        "surplus_spend": units_to_amount(surplus),
        "is_ambiguous": col("n_different") < min_distinct_lines,
    }
    return baskets.where(col("n_loads") > 1).withColumns(derived_cols).drop("units")


def find_description_repairs(purchases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return descriptions changed by ``repaired_text``, with their food type before and after."""
    repairs = count_lines_by_description(purchases).withColumn(
        "repaired", repaired_text("ds_item")
    )
    changed = repairs.where(col("repaired") != col("ds_item"))
    with_old_type = with_food_type(changed, keywords, name="old_type")
    with_new_type = with_food_type(with_old_type, keywords, "repaired", "new_type")
    return with_new_type.select(
        "ds_item", "repaired", "old_type", "new_type", "n_lines"
    )


def silver_reloaded_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report baskets appended to Silver more than once and the resulting surplus spend."""
    return find_duplicated_baskets(read_table(spark, data_dir, "purchases"))


def repair_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix encoding and whitespace errors in descriptions, and report any food type changes."""
    return find_description_repairs(
        *read_tables(spark, data_dir, "purchases", "food_keywords")
    )
