"""Monthly totals per store, refreshed incrementally for months with late-arriving receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, lit

from tillroll.functions.amounts import units_to_amount, to_money_units
from tillroll.functions.dates import format_month
from tillroll.functions.text import all_not_null
from tillroll.operators.lines import clean_lines
from tillroll.sources.datasets import read_parquet, replace_parquet, replace_partitions
from tillroll.sources.folders import get_output_path
from tillroll.sources.scratch import store
from tillroll.sources.tables import read_tables

# Store the exact sum alongside the spend rounded to cents, so increments match a full rebuild.
# Each month partition stores its last applied batch id, so the id and totals are updated together.
_SCHEMA = "month string, store string, n_lines bigint, units double, last_batch bigint, spend double"


def build_monthly_totals(lines: DataFrame, path: str) -> None:
    """Overwrite the dataset with monthly totals computed from ``lines``."""
    replace_parquet(
        _aggregate_totals(_prepare_monthly_rows(lines), None), path, ["month"]
    )


def add_to_monthly_totals(lines: DataFrame, path: str, batch_id: int) -> None:
    """Merge a batch of new lines, reading and writing only the affected month partitions.

    Batch ids must increase. Months already updated by this batch or a later one are skipped, so
    the refresh is idempotent and safe to retry after a failure between partitions.
    """
    batch_totals = store(
        _aggregate_totals(_prepare_monthly_rows(lines), batch_id),
        months=collect_set("month"),
    )
    existing = read_parquet(lines.sparkSession, path, _SCHEMA)
    month = col("month")
    already_applied = existing.where(
        month.isin(batch_totals.metrics["months"]) & (col("last_batch") >= batch_id)
    )
    pending_months = set(batch_totals.metrics["months"]) - set(
        already_applied.agg(collect_set(month)).first()[0]
    )
    if pending_months:
        partial_totals = existing.unionByName(batch_totals.frame).where(
            month.isin(pending_months)
        )
        replace_partitions(_aggregate_totals(partial_totals, batch_id), path, ["month"])


def read_monthly_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the totals, with ``refreshed`` true for months updated since the last full build."""
    totals = read_parquet(spark, path, _SCHEMA)
    month = col("month").cast("date").alias("purchase_month")
    refreshed = isnotnull("last_batch").alias("refreshed")
    return totals.select(month, "store", "n_lines", "spend", refreshed)


def gold_late_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly totals from Silver, then merge in new and late-arriving receipts."""
    purchases, receipts = read_tables(spark, data_dir, "purchases", "receipts")
    path = get_output_path(spark, "gold/monthly_store_totals")
    build_monthly_totals(purchases, path)
    new_lines = clean_lines(receipts, "store", "purchased_at", "vl_total")
    add_to_monthly_totals(new_lines, path, batch_id=1)
    return read_monthly_totals(spark, path)


def _prepare_monthly_rows(lines: DataFrame) -> DataFrame:
    return lines.where(all_not_null("store", "purchased_at")).select(
        format_month("purchased_at").alias("month"),
        "store",
        lit(1).alias("n_lines"),
        to_money_units("vl_total").alias("units"),
    )


def _aggregate_totals(partial_totals: DataFrame, batch_id: int | None) -> DataFrame:
    totals = partial_totals.groupBy("month", "store").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units")
    )
    derived_columns = {
        "last_batch": lit(batch_id).cast("bigint"),
        "spend": units_to_amount("units"),
    }
    return totals.withColumns(derived_columns).hint("rebalance", "month")
