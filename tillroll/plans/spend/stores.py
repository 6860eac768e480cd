"""Store spend aggregations: regional rollups and rolling totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    count,
    grouping_id,
    lit,
    transform,
    unix_date,
    when,
    year,
)

from tillroll.functions.amounts import comma_decimal, units_to_amount, to_money_units
from tillroll.functions.columns import array_length, sum_or_zero
from tillroll.functions.dates import truncate_to_day
from tillroll.functions.fiscal import extract_digits
from tillroll.functions.text import all_non_empty, all_not_null
from tillroll.operators.versions import ARRIVAL_ORDER, get_latest_versions
from tillroll.sources.datasets import publish
from tillroll.sources.splits import repartition_small_scan
from tillroll.sources.tables import read_table

_ROLLUP_COLUMNS = ("store_state_code", "store", "cnpj")


def roll_up_spend(receipts: DataFrame) -> DataFrame:
    """Roll up receipts, line items and spend by branch (depth 3), store, state and total (depth 0).

    Receipts are deduplicated to their latest version. Line items are summed before any shuffle.
    """

    def fill_unknown(column: Column) -> Column:
        return when(all_non_empty(column), column).otherwise("unknown")

    def add_line_total(acc: Column, line_total: Column) -> Column:
        return acc + to_money_units(line_total)

    line_totals = transform("purchase.vl_total", comma_decimal)
    receipt_versions = receipts.withColumn("cnpj", extract_digits("cnpj")).select(
        "access_key",
        *ARRIVAL_ORDER,
        *(fill_unknown(col(level)).alias(level) for level in _ROLLUP_COLUMNS),
        array_length("purchase.vl_total").alias("n_lines"),
        aggregate(line_totals, lit(0.0), add_line_total).alias("units"),
    )
    # A rollup of empty input has no grand total, so add an all-null row that affects no aggregate.
    placeholder_df = receipts.sparkSession.range(1, numPartitions=1).select()
    totals = (
        get_latest_versions(receipt_versions)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            (len(_ROLLUP_COLUMNS) - bit_count(grouping_id())).alias("depth"),
            count("receipt_id").alias("n_receipts"),
            sum_or_zero("n_lines").alias("n_lines"),
            units_to_amount(sum_or_zero("units")).alias("spend"),
        )
    )
    valid_totals = totals.where((col("n_receipts") > 0) | (col("depth") == 0))
    return valid_totals.select(
        "depth", *_ROLLUP_COLUMNS, "n_receipts", "n_lines", "spend"
    )


def compute_rolling_spend(purchases: DataFrame) -> DataFrame:
    """Compute daily, trailing 30-day and year-to-date spend for each store.

    The windows run over daily aggregates, so even the largest store has at most one row per day.
    """
    daily_spend = (
        purchases.where(all_not_null("store", "purchased_at"))
        .groupBy("store", truncate_to_day("purchased_at").alias("purchase_day"))
        .agg(F.sum(to_money_units("vl_total")).alias("units"))
    )
    last_30d = (
        Window.partitionBy("store")
        .orderBy(unix_date("purchase_day"))
        .rangeBetween(-29, 0)
    )
    year_to_date = Window.partitionBy("store", year("purchase_day")).orderBy(
        "purchase_day"
    )
    return daily_spend.select(
        "store",
        "purchase_day",
        units_to_amount("units").alias("spend"),
        units_to_amount(F.sum("units").over(last_30d)).alias("spend_30d"),
        units_to_amount(F.sum("units").over(year_to_date)).alias("spend_ytd"),
        count("*").over(last_30d).alias("active_days_30d"),
    )


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spend by state, store and branch, with subtotals and a grand total."""
    receipts = repartition_small_scan(
        read_table(spark, data_dir, "receipts"), "receipt_id"
    )
    return publish(roll_up_spend(receipts), "gold/spend_rollup")


def rolling_store_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily spend with its 30-day and year-to-date totals."""
    return compute_rolling_spend(read_table(spark, data_dir, "purchases"))
