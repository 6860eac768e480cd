"""Distinct counts, quantiles and frequent items from mergeable sketches.

Each task aggregates its rows into fixed-size sketches, and only those are shuffled. The task count
scales with cluster size rather than data volume, so merging the sketches stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring_index,
    when,
    xxhash64,
)

from tillroll.functions.amounts import is_positive
from tillroll.functions.columns import sum_or_zero
from tillroll.functions.dates import format_month, truncate_to_month
from tillroll.functions.text import all_not_null
from tillroll.operators.classify import with_food_type
from tillroll.sources.datasets import publish
from tillroll.sources.splits import limit_partitions
from tillroll.sources.tables import read_table, read_tables

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# Quantile rank error is at most 1 / 2,000 of the row count.
QUANTILE_ACCURACY = 2_000
# This many counters bounds the frequency error at 0.022% of the row count.
TRACKED_ITEMS = 12_000


def monthly_sketches(purchases: DataFrame) -> DataFrame:
    """Build monthly exact line counts and HyperLogLog sketches of store products and descriptions."""

    def build_sketch(*columns: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        return hll_sketch_agg(
            when(all_not_null(*columns), xxhash64(*columns)), HLL_PRECISION
        )

    return (
        limit_partitions(purchases.where(all_not_null("purchased_at")))
        .groupBy(truncate_to_month("purchased_at").alias("month"))
        .agg(
            count("*").alias("n_lines"),
            build_sketch("store", "cd_item").alias("products"),
            build_sketch("ds_item").alias("descriptions"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts per month, per year and for ``all``."""
    estimates = [
        sum_or_zero("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("products")).alias("n_products"),
        hll_sketch_estimate(hll_union_agg("descriptions")).alias("n_descriptions"),
    ]
    month = format_month("month")
    periods = explode(array(month, substring_index(month, "-", 1)))
    by_period = sketches.withColumn("period", periods).groupBy("period").agg(*estimates)
    return by_period.union(sketches.agg(lit("all"), *estimates))


def estimate_price_percentiles(
    purchases: DataFrame,
    keywords: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate unit price percentiles per food type; each result is an observed price."""
    lines = limit_partitions(
        purchases.where(is_positive("vl_unit")).select("ds_item", "vl_unit")
    )
    quantiles = percentile_approx(
        "vl_unit", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    summaries = (
        with_food_type(lines, keywords)
        .groupBy("food_type")
        .agg(count("*").alias("n_lines"), quantiles.alias("price"))
        .withColumn("pct", lit(list(percentiles)))
    )
    exploded = summaries.select(
        "food_type", "n_lines", inline(arrays_zip("pct", "price"))
    )
    return exploded.select("food_type", "pct", "n_lines", "price")


def find_heavy_hitters(purchases: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return descriptions estimated to make up at least ``min_share`` of the non-null values."""
    # Fewer than this many items can reach the threshold, even if every count is overestimated.
    k = lit(min(TRACKED_ITEMS, int(2 / min_share)))
    top_k = call_function("approx_top_k", col("ds_item"), k, lit(TRACKED_ITEMS))
    summary = limit_partitions(purchases.where(all_not_null("ds_item"))).agg(
        top_k.alias("leaders"), count("*").alias("total_lines")
    )
    candidates = summary.select(
        inline("leaders").alias("ds_item", "estimated_lines"), "total_lines"
    )
    return candidates.where(col("estimated_lines") >= col("total_lines") * min_share)


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct products and descriptions."""
    sketches = monthly_sketches(read_table(spark, data_dir, "purchases"))
    return estimate_distinct_counts(publish(sketches, "gold/monthly_sketches"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate unit price quantiles for each food type."""
    return estimate_price_percentiles(
        *read_tables(spark, data_dir, "purchases", "food_keywords")
    )


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent descriptions: all with at least 0.2% of lines, and none below 0.1%."""
    return find_heavy_hitters(read_table(spark, data_dir, "purchases"))
